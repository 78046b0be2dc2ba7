"""Scheduled refreshes into one location, and stored results with versions."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import DEBT, POOL, USER, event, frames, position_data, transaction, w
from ledgerflow.plans import refresh
from ledgerflow.plans.lending import daily_user_balances
from ledgerflow.schemas import BALANCES_MART, DAILY_USER_BALANCES
from ledgerflow.session import work_dir
from ledgerflow.sources.sinks import materialize_result, read_partitioned, save_result, saved_result


def test_each_run_tells_what_it_restated(spark, tmp_path):
    """Made-up events: the second run sees a late deposit for a stored day and a new day."""
    second = dt.datetime(2024, 7, 3, 12)
    first = [event(1), event(2, user=w(1002), pool=POOL, debt=DEBT)]
    later = [*first, event(3, data=position_data(deposit=5)), event(4, when=second)]
    senders = [transaction(1), transaction(2, sender=w(2002)), transaction(3), transaction(4, when=second)]
    daily = lambda events: daily_user_balances(*frames(spark, events, senders))
    place = str(tmp_path / "refresh")
    times = [dt.datetime(2024, 7, day, 12) for day in (4, 5, 6)]
    for events, at in zip([first, later, later], times, strict=True):
        report = refresh.refresh_mart(spark, daily(events), place, at)
    d2, d3 = dt.date(2024, 7, 2), dt.date(2024, 7, 3)
    assert {tuple(r) for r in refresh.read_restated_days(spark, place).collect()} == {
        (times[0], d2, 2, 0, 0), (times[1], d2, 0, 1, 1), (times[1], d3, 1, 0, 0), (times[2], d2, 0, 0, 2), (times[2], d3, 0, 0, 1),
    }
    assert report.rows == read_partitioned(spark, f"{place}/mart", BALANCES_MART).count() == 3
    tests = refresh.read_mart_tests(spark, place).collect()
    assert len(tests) == 12 and all(t.passed for t in tests)
    assert saved_result(spark, f"{place}/balances", DAILY_USER_BALANCES).count() == 3


def test_a_saved_result_is_the_newest_complete_version(spark):
    place = work_dir(spark, "saved")
    numbers = lambda n: spark.range(n).selectExpr("id")
    with pytest.raises(FileNotFoundError):
        saved_result(spark, place, numbers(1).schema)
    assert save_result(numbers(3), place) == 3
    assert save_result(numbers(5), place) == 5
    materialize_result(numbers(9), f"{place}/99999999999999999999-stopped")  # a write that never completed
    assert saved_result(spark, place, numbers(1).schema).count() == 5
