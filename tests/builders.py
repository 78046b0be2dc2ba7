"""Small hand-built log tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow.config import DEFAULT_CONFIG as CFG
from ledgerflow.schemas import CHAIN_EVENTS, CHAIN_TRANSACTIONS, POOLS, TOKEN_PRICES


def w(n: int) -> bytes:
    return n.to_bytes(32, "big")


POOL, POOL2, UNNAMED_POOL = w(101), w(102), w(103)
COLL, DEBT, DEBT2 = w(201), w(202), w(203)
USER, SENDER = w(1001), w(2001)
A = CFG.lending_contracts[0]


def position_data(deposit=2_000_000, shares=100, borrow=5 * 10**17, nominal=40, csign=0, dsign=0, bad=0, bad_sign=0, n=14):
    words = [w(0)] * 15
    words[0], words[2], words[3] = w(deposit), w(csign), w(shares)
    words[6], words[8], words[9] = w(borrow), w(dsign), w(nominal)
    words[12], words[13] = w(bad), w(bad_sign)
    return words[:n]


def event(tx: int, idx: int = 0, when=dt.datetime(2024, 7, 2, 12), selector=CFG.position_selector, pool=POOL,
          coll=COLL, debt=DEBT, user=USER, liquidator=None, data=None, contract=A, ingested=None):
    keys = [selector, pool, coll, debt, user] + ([liquidator] if liquidator is not None else [])
    return (when, 1, w(tx), idx, contract, keys, data if data is not None else position_data(),
            ingested or when + dt.timedelta(minutes=1))


def accumulator(tx: int, value: float, when=dt.datetime(2024, 7, 2, 6), pool=POOL, asset=COLL, idx=0):
    data = [w(0)] * 14 + [w(int(Decimal(str(value)) * 10**18))]
    return (when, 1, w(tx), idx, A, [CFG.accumulator_selector, pool, asset], data, when)


def transaction(tx: int, when=dt.datetime(2024, 7, 2, 12), sender=SENDER):
    return (w(tx), 1, when, "INVOKE", "SUCCEEDED", sender, A, 0, Decimal(0), Decimal(0), when)


def frames(spark, events, txs, prices=None, pools=None):
    prices = prices if prices is not None else [
        (dt.date(2024, 7, 2), COLL, "COL", 1.0, 6),
        (dt.date(2024, 7, 2), DEBT, "DBT", 2.0, 18),
        (dt.date(2024, 7, 3), COLL, "COL", 1.0, 6),
        (dt.date(2024, 7, 3), DEBT, "DBT", 2.0, 18),
    ]
    pools = pools if pools is not None else [(POOL, "Main", w(9)), (POOL2, "Second", w(9)), (UNNAMED_POOL, None, w(9))]
    return (
        spark.createDataFrame(events, CHAIN_EVENTS),
        spark.createDataFrame(txs, CHAIN_TRANSACTIONS),
        spark.createDataFrame(prices, TOKEN_PRICES),
        spark.createDataFrame(pools, POOLS),
    )
