"""Approximate aggregates against their exact counterparts and stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.config import DEFAULT_CONFIG as CFG
from ledgerflow.functions.words import scale_by_decimals
from ledgerflow.plans.activity import lending_event_rows
from ledgerflow.sources.tables import read_table
from tests.conftest import data_folder

SCALES = ["sf0.01", "odd"]


def _within(approx: float, exact: int) -> bool:
    return abs(approx - exact) <= 2 if exact < 40 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_daily_active_users_within_bounds(spark, scale):
    f = data_folder(scale)
    exact = {r.date: r.active_users for r in jobs.daily_active_users(spark, f).collect()}
    approx = {r.date: r.approx_active_users for r in jobs.approx_daily_active_users(spark, f).collect()}
    assert set(exact) == set(approx)
    assert all(_within(approx[d], exact[d]) for d in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_senders_within_bounds(spark, scale):
    f = data_folder(scale)
    tx = read_table(spark, f, "chain_transactions").where("contract_address IS NOT NULL AND sender_address IS NOT NULL")
    exact = {bytes(r[0]): r[1] for r in tx.groupBy("contract_address").agg(F.countDistinct("sender_address")).collect()}
    approx = {bytes(r.contract_address): r.approx_senders for r in jobs.approx_distinct_senders(spark, f).collect()}
    assert set(exact) == set(approx) and all(_within(approx[k], exact[k]) for k in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_top_contracts_threshold(spark, scale):
    f = data_folder(scale)
    ev = read_table(spark, f, "chain_events")
    total = ev.count()
    counts = {bytes(r[0]): r[1] for r in ev.groupBy("from_address").count().collect()}
    got = {bytes(r.from_address): r for r in jobs.approx_top_contracts(spark, f).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert not {k for k in got if counts[k] < 0.009 * total}
    assert all(abs(r.approx_rows - counts[k]) <= 0.01 * counts[k] for k, r in got.items())


@pytest.mark.parametrize("scale", SCALES)
def test_deposit_quantiles_rank_bounds(spark, scale):
    f = data_folder(scale)
    tokens = read_table(spark, f, "tokens").select(F.col("contract_address").alias("t"), "decimals")
    dep = lending_event_rows(read_table(spark, f, "chain_events"), CFG, [CFG.position_selector]).where(
        (F.col("collateral_sign") == 0) & (F.col("collateral_amount") > 0)
    )
    sized = dep.join(tokens, dep.collateral_token == tokens.t).where("decimals IS NOT NULL").select(
        "collateral_token", scale_by_decimals("collateral_amount", "decimals").alias("size")
    )
    sizes: dict = {}
    for r in sized.collect():
        sizes.setdefault(bytes(r.collateral_token), []).append(r.size)
    got = {bytes(r.token): r for r in jobs.approx_deposit_quantiles(spark, f).collect()}
    assert set(got) == set(sizes)
    for tok, values in sizes.items():
        v = np.sort(np.array(values))
        assert got[tok].deposits == len(v)
        for q, est in ((0.5, got[tok].p50), (0.9, got[tok].p90), (0.99, got[tok].p99)):
            lo = np.quantile(v, max(q - 0.01, 0.0), method="inverted_cdf")
            hi = np.quantile(v, min(q + 0.01, 1.0), method="inverted_cdf")
            assert lo <= est <= hi
