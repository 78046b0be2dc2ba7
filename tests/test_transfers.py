"""First funders against a plain walk from funder to funder, over made-up transfers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from ledgerflow.plans.transfers import funding_origins
from ledgerflow.schemas import CHAIN_EVENTS
from tests.builders import CFG, event, w


def transfer(n: int, src: bytes | None, dst: bytes | None, when: dt.datetime, amount: int = 5):
    """A row of the layout with both parties among its keys."""
    row = event(n, when=when, data=[w(amount), w(0)])
    return row[:5] + ([CFG.transfer_selector, src, dst],) + row[6:]


def test_origins_equal_a_plain_walk(spark):
    draw = random.Random(11)
    noon = dt.datetime(2024, 7, 2, 12)
    minute = dt.timedelta(minutes=1)
    # Random transfers at few different times, an account with many children, and a chain of 40 steps.
    moves = [(w(draw.randrange(1, 60)), w(draw.randrange(1, 60)), noon + draw.randrange(25) * minute) for _ in range(70)]
    moves += [(w(500), w(600 + i), noon) for i in range(30)] + [(w(700 + i), w(701 + i), noon + i * minute) for i in range(40)]
    rows = [transfer(n, *move) for n, move in enumerate(moves)]
    rows += rows[:10] + [transfer(900, w(1), w(800), noon, amount=0), transfer(901, None, w(801), noon), transfer(902, w(500), w(500), noon - minute)]

    real = [m for m in moves if m[0] != m[1]]
    funding, sent = {}, {}
    for src, dst, at in real:
        funding[dst] = min(funding.get(dst, (at, src)), (at, src))
        sent[src] = min(sent.get(src, at), at)
    funded = {a: f for a, f in funding.items() if a not in sent or sent[a] > f[0]}
    expected = {}
    for address in {*funding, *sent}:
        origin, steps = address, 0
        while origin in funded:
            origin, steps = funded[origin][1], steps + 1
        at, funder = funded.get(address, (None, None))
        expected[address] = (funder, at, origin, steps)
    family = Counter(x[2] for x in expected.values())

    binary = lambda x: None if x is None else bytes(x)
    found = funding_origins(spark.createDataFrame(rows, CHAIN_EVENTS), CFG).collect()
    got = {bytes(r.address): (binary(r.funder), r.funded_at, bytes(r.origin), r.steps, r.family_size) for r in found}
    assert got == {a: (*x, family[x[2]]) for a, x in expected.items()} and len(found) == len(got)
    assert max(x[3] for x in expected.values()) == 40


def test_no_transfers_give_no_origins(spark):
    assert funding_origins(spark.createDataFrame([], CHAIN_EVENTS), CFG).collect() == []
