"""Physical plans: no Python UDF, no cartesian or nested-loop join, filters pushed to the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerflow import jobs
from tests.conftest import data_folder

PURE_JOBS = [
    "daily_user_balances", "position_events", "accumulator_events", "enriched_lending_log", "leverage_transactions",
    "transaction_liquidators", "lending_transactions", "event_log_repeats", "late_arrival_report",
    "selector_contract_counts", "decode_payload_words", "payload_overflow_report", "short_payload_report",
    "foreign_selector_events", "pool_reference_check", "missing_transaction_report", "input_uniqueness_checks",
    "price_table_checks", "tx_fees_daily", "block_production_daily", "replaced_blocks", "block_reference_check",
    "transaction_event_consistency", "sender_activity", "pool_daily_activity", "asset_daily_flows",
    "user_running_positions", "protocol_daily_totals", "liquidation_events", "liquidation_daily_summary",
    "top_liquidators", "bad_debt_by_pool", "leverage_daily_activity", "accumulator_daily_close",
    "implied_interest_rates", "accumulator_match_counts", "daily_active_users", "new_users_daily",
    "user_retention_weekly", "unpriced_token_report", "transfer_daily_volume", "address_net_token_flows",
    "approx_daily_active_users", "approx_deposit_quantiles", "approx_top_contracts", "approx_distinct_senders",
    "pool_utilisation_daily",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_udf_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_folder("sf0.001")))
    assert not [op for op in FORBIDDEN if op in text]


def test_flagship_pushes_contract_and_date_filters(spark):
    from ledgerflow.config import DEFAULT_CONFIG
    from ledgerflow.plans.lending import daily_user_balances

    inputs = jobs._balance_inputs(spark, data_folder("sf0.001"))
    text = plan_text(daily_user_balances(*inputs, DEFAULT_CONFIG, store_slice=False))
    assert "In(from_address" in text
    assert "GreaterThanOrEqual(block_time,2024-07-01T00:00)" in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert scans and all("ingested_at" not in s for s in scans)


def test_stored_slice_reads_only_the_lending_contracts(spark):
    from ledgerflow.plans.lending import lending_slice

    text = plan_text(lending_slice(jobs._balance_inputs(spark, data_folder("sf0.001"))[0]))
    assert "In(from_address" in text.split("PushedFilters:")[1].splitlines()[0]


def test_merge_reads_only_the_dates_of_its_source(spark, tmp_path):
    from ledgerflow.sources.sinks import merge_upsert, read_partitioned

    schema = spark.createDataFrame([], "id int, date date").schema
    rows = lambda *days: spark.sql(" UNION ALL ".join(f"SELECT 1 AS id, DATE'2024-07-0{d}' AS date" for d in days))
    path = str(tmp_path / "table")
    merge_upsert(spark, rows(1, 2, 3), path, ["id", "date"], schema)
    third = next((tmp_path / "table" / "date=2024-07-03").glob("*.parquet"))
    third.write_bytes(b"unreadable on purpose: a merge of other dates must not open this file")
    merge_upsert(spark, rows(2, 4), path, ["id", "date"], schema)
    stored = read_partitioned(spark, path, schema).where("date <> DATE'2024-07-03'")
    assert sorted(r.date.day for r in stored.collect()) == [1, 2, 4]


def test_equal_values_are_counted_before_they_are_sorted(spark):
    from ledgerflow.operators.profile import exact_quantiles

    values = spark.range(5000).selectExpr("'c' AS column_name", "CAST(if(id < 4000, 7, id) AS double) AS value")
    got = {r.q: r.value for r in exact_quantiles(values, [0.0, 0.5, 0.8, 1.0]).collect()}
    assert got == {0.0: 7.0, 0.5: 7.0, 0.8: 7.0 + (4000 - 7) * (0.8 * 4999 - 3999), 1.0: 4999.0}
