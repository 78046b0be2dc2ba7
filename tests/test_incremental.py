"""Incremental refresh on hand-built rows: late transaction rows update earlier dates, and a stopped run resumes.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerflow.config import DEFAULT_CONFIG as CFG
from ledgerflow.plans import incremental
from ledgerflow.plans.lending import daily_user_balances
from tests.builders import accumulator, event, frames, transaction
from tests.compare import assert_same_rows

DAY = dt.datetime(2024, 7, 2, 12)


def _tx_ingested(tx: int, when: dt.datetime, ingested: dt.datetime):
    row = list(transaction(tx, when=when))
    row[-1] = ingested
    return tuple(row)


def test_late_transaction_updates_earlier_date_and_resume(spark):
    events = [
        event(1, when=DAY),
        event(2, when=DAY + dt.timedelta(days=1)),
        accumulator(9, 1.5, when=DAY - dt.timedelta(hours=2)),
    ]
    txs = [
        _tx_ingested(1, DAY, DAY + dt.timedelta(days=3)),
        _tx_ingested(2, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=1, minutes=5)),
    ]
    ev, tx, prices, pools = frames(spark, events, txs)
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerflow-incr-"), "daily")
    last = incremental.refresh_daily_balances(spark, ev, tx, prices, pools, out, CFG, until=dt.date(2024, 7, 3))
    assert last == dt.date(2024, 7, 3)
    partial = incremental.read_daily_balances(spark, out).collect()
    assert [r.date for r in partial] == [dt.date(2024, 7, 3)]
    assert incremental.last_committed(spark, out) == dt.date(2024, 7, 3)
    last = incremental.refresh_daily_balances(spark, ev, tx, prices, pools, out, CFG)
    assert last == dt.date(2024, 7, 5)
    final = incremental.read_daily_balances(spark, out)
    batch = daily_user_balances(ev, tx, prices, pools, CFG)
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in batch.collect()], final.columns)
    assert {r.date: r.total_supplied_adjusted for r in final.collect()} == {dt.date(2024, 7, 2): 150.0, dt.date(2024, 7, 3): 100.0}
    assert incremental.refresh_daily_balances(spark, ev, tx, prices, pools, out, CFG) == dt.date(2024, 7, 5)
