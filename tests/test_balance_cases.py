"""Hand-computed daily balance cases: gross flows, fan-outs, fallbacks and filters.

Base: one position event on 2024-07-02 in a named pool with its transaction
row; collateral has 6 decimals and debt 18; deposit 2,000,000, shares delta
100, borrow 5e17, nominal debt delta 40, both sign flags 0, no accumulator.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.config import DEFAULT_CONFIG as CFG
from ledgerflow.plans.lending import daily_user_balances, enriched_lending_log
from tests.builders import (
    DEBT2, POOL2, UNNAMED_POOL, USER, accumulator, event, frames, position_data, transaction, w,
)

NEXT_DAY = dt.datetime(2024, 7, 3, 12)


def run(spark, events, txs=None, **kw):
    txs = txs if txs is not None else [transaction(1)]
    return daily_user_balances(*frames(spark, events, txs, **kw), CFG).collect()


def only(rows):
    assert len(rows) == 1, rows
    return rows[0]


def test_sign_flags_are_not_applied(spark):
    r = only(run(spark, [event(1, data=position_data(csign=1, dsign=1))]))
    assert (r.total_supplied_adjusted, r.total_borrowed_adjusted, r.adjusted_amount_deposit) == (100.0, 40.0, 2.0)


def test_days_do_not_accumulate(spark):
    rows = run(spark, [event(1), event(2, when=NEXT_DAY)], [transaction(1), transaction(2, when=NEXT_DAY)])
    assert sorted((r.date, r.total_supplied_adjusted) for r in rows) == [
        (dt.date(2024, 7, 2), 100.0), (dt.date(2024, 7, 3), 100.0)
    ]


def test_pools_are_summed_together(spark):
    r = only(run(spark, [event(1), event(1, idx=1, pool=POOL2)]))
    assert (r.total_supplied_adjusted, r.total_borrowed_adjusted, r.adjusted_amount_deposit) == (200.0, 80.0, 4.0)


def test_one_accumulator_weights_totals(spark):
    r = only(run(spark, [event(1), accumulator(50, 1.25)]))
    assert (r.total_supplied_adjusted, r.total_borrowed_adjusted, r.adjusted_amount_deposit) == (125.0, 50.0, 2.0)
    assert r.latest_accumulator == 1.25


def test_two_accumulators_count_each_event_twice(spark):
    r = only(run(spark, [event(1), accumulator(50, 1.5), accumulator(51, 1.25)]))
    assert (r.total_supplied_adjusted, r.total_borrowed_adjusted, r.adjusted_amount_deposit) == (275.0, 110.0, 4.0)
    assert r.latest_accumulator == 1.5


@pytest.mark.parametrize("acc", [accumulator(50, 1.5, when=dt.datetime(2024, 7, 1, 6)), accumulator(50, 1.5, asset=w(202))])
def test_accumulator_of_other_day_or_debt_token_is_ignored(spark, acc):
    r = only(run(spark, [event(1), acc]))
    assert (r.total_supplied_adjusted, r.total_borrowed_adjusted, r.latest_accumulator) == (100.0, 40.0, None)


def test_liquidation_is_attributed_to_liquidated_user(spark):
    r = only(run(spark, [event(1, selector=CFG.liquidation_selector, liquidator=w(7))]))
    assert r.user == USER and r.total_supplied_adjusted == 100.0


def test_two_liquidators_multiply_every_event(spark):
    liq = CFG.liquidation_selector
    r = only(run(spark, [event(1, selector=liq, liquidator=w(7)), event(1, idx=1, selector=liq, liquidator=w(8))]))
    assert (r.total_supplied_adjusted, r.total_borrowed_adjusted, r.adjusted_amount_deposit) == (400.0, 160.0, 8.0)


def test_fallback_uses_newest_price_row(spark):
    prices = [(dt.date(2024, 7, 9), w(201), "COL", 1.0, 6), (dt.date(2024, 7, 9), w(202), "DBT", 3.0, 18)]
    r = only(run(spark, [event(1)], prices=prices))
    assert (r.asset_symbol, r.asset_decimals, r.adjusted_amount_deposit) == ("COL", 6, 2.0)
    log = enriched_lending_log(*frames(spark, [event(1)], [transaction(1)], prices=prices), CFG).first()
    assert log.debt_token_price == 3.0


def test_other_debt_token_gives_two_rows(spark):
    rows = run(spark, [event(1), event(1, idx=1, debt=DEBT2)])
    assert len(rows) == 2


@pytest.mark.parametrize(
    "ev,txs",
    [
        (event(1, data=position_data(n=3)), None),
        (event(1)[:5] + ([],) + event(1)[6:], None),
        (event(1, contract=w(999)), None),
        (event(1, when=dt.datetime(2024, 6, 30, 23, 59, 59)), [transaction(1, when=dt.datetime(2024, 7, 1, 0, 0))]),
        (event(1, pool=w(555)), None),
        (event(1, pool=UNNAMED_POOL), None),
        (event(1, selector=CFG.liquidation_selector, liquidator=w(7), data=position_data(csign=2)), None),
        (event(1), [transaction(2)]),
        (event(1, selector=CFG.liquidation_selector, liquidator=w(7)), [transaction(2)]),
    ],
    ids=["data-3", "empty-keys", "foreign", "before-start", "unknown-pool", "unnamed-pool", "bad-sign", "no-tx", "liq-no-tx"],
)
def test_no_output_row(spark, ev, txs):
    assert run(spark, [ev], txs) == []


def test_repeated_transaction_row_doubles_event(spark):
    r = only(run(spark, [event(1)], [transaction(1), transaction(1)]))
    assert r.total_supplied_adjusted == 200.0 and int(r.raw_amount_deposit) == 4_000_000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reduced_sides_equal_row_level_join(spark, scale):
    """The balance job equals grouping the row-level log restricted to named pools and valid liquidations."""
    from ledgerflow.jobs import _balance_inputs
    from ledgerflow.operators.aggregates import aggregate_lending_log
    from ledgerflow.operators.filters import filter_known_pool, filter_valid_liquidation
    from tests.compare import assert_same_rows
    from tests.conftest import data_folder

    inputs = _balance_inputs(spark, data_folder(scale))
    log = filter_valid_liquidation(filter_known_pool(enriched_lending_log(*inputs, CFG)))
    brute = aggregate_lending_log(log).collect()
    fast = daily_user_balances(*inputs, CFG)
    assert_same_rows([tuple(r) for r in fast.collect()], [tuple(r) for r in brute], fast.columns)


def test_updates_of_a_busy_day_are_paired_in_several_tasks(spark):
    """Each row meets every update of its day, NULL ones too, although all rows come from one task."""
    from pyspark.sql import functions as F

    from ledgerflow.operators.joins import join_accumulator

    days = "date date, pool_address string, {} string, {}"
    rows = [(NEXT_DAY.date(), "p", "c", i) for i in range(40)] + [(NEXT_DAY.date(), "p", None, 40), (None, "p", "c", 41)]
    updates = [(NEXT_DAY.date(), "p", "c", x) for x in [None, 1.0, 1.0, *map(float, range(2, 30))]] + [(None, "p", "c", 5.0)]
    left = spark.createDataFrame(rows, days.format("collateral_token", "row int")).coalesce(1)
    joined = join_accumulator(left, spark.createDataFrame(updates, days.format("asset", "last_rate_accumulator double")))
    assert joined.columns == [*left.columns, "last_rate_accumulator"]
    found = joined.withColumn("task", F.spark_partition_id()).collect()
    wanted = [(i, u[3]) for i in range(40) for u in updates[:-1]] + [(40, None), (41, None)]
    assert sorted(((r.row, r.last_rate_accumulator) for r in found), key=str) == sorted(wanted, key=str)
    assert len({r.task for r in found}) > 1
