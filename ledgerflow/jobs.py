"""Runnable jobs over a folder of input tables.

Every function here takes a Spark session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame. Jobs that decode protocol events take the deployment's config as
``cfg``. Jobs that keep a table take its location as ``table`` and go on with
what is stored there; without one they start a new table in the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, ProtocolConfig
from ledgerflow.operators import profile
from ledgerflow.operators.quality import column_tests
from ledgerflow.plans import activity, approx, chain, eventlog, extracts, incremental, lending, loans, mart, refresh, statements, transfers
from ledgerflow.plans.mart import build_balances_mart
from ledgerflow.schemas import BALANCES_MART, CHAIN_EVENTS, CHAIN_TRANSACTIONS, DAILY_USER_BALANCES_KEY
from ledgerflow.session import checkpoint_root, work_dir
from ledgerflow.sources.sinks import materialize_result, read_partitioned
from ledgerflow.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def position_events(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return lending.position_events(_t(spark, folder, "chain_events"), cfg)


def accumulator_events(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return lending.accumulator_events(_t(spark, folder, "chain_events"), cfg)


def leverage_transactions(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return lending.leverage_transactions(_t(spark, folder, "chain_events"), cfg)


def transaction_liquidators(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return lending.transaction_liquidators(_t(spark, folder, "chain_events"), cfg)


def latest_token_prices(spark: SparkSession, folder: str) -> DataFrame:
    return lending.latest_token_prices(_t(spark, folder, "token_prices"))


def lending_transactions(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return lending.lending_transactions(
        _t(spark, folder, "chain_events"), _t(spark, folder, "chain_transactions"), cfg
    )


def _balance_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        _t(spark, folder, "chain_events"),
        _t(spark, folder, "chain_transactions"),
        _t(spark, folder, "token_prices"),
        _t(spark, folder, "pools"),
    )


def enriched_lending_log(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return lending.enriched_lending_log(*_balance_inputs(spark, folder), cfg)


def daily_user_balances(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily balances, scanning the event log once (the lending slice is stored in the checkpoint folder)."""
    checkpoint_root(spark)
    return lending.daily_user_balances(*_balance_inputs(spark, folder), cfg, store_slice=True)


def balances_mart(
    spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG, table: str | None = None
) -> DataFrame:
    """Build the mart, merge it into ``table`` and return the stored rows."""
    table = table or work_dir(spark, "balances_mart")
    started = dt.datetime.now(dt.timezone.utc)
    build_balances_mart(spark, daily_user_balances(spark, folder, cfg), table, started)
    return read_partitioned(spark, table, BALANCES_MART)


def materialize_daily_balances(
    spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG, table: str | None = None
) -> DataFrame:
    """Store the daily balances as ``table``, replacing its rows, and return the written row count."""
    table = table or work_dir(spark, "daily_user_balances")
    rows = materialize_result(daily_user_balances(spark, folder, cfg), table, partition_col="date")
    return spark.createDataFrame([(rows,)], "row_count bigint")


def mart_column_tests(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Declared not-null tests of the staging result and of the mart."""
    daily = daily_user_balances(spark, folder, cfg)
    mart_rows = mart.balances_mart(daily, dt.datetime(1970, 1, 1))
    return column_tests(spark, "staging", daily, ["date", "user", "asset"]).unionByName(
        column_tests(spark, "mart", mart_rows, list(mart.MART_NOT_NULL))
    )


def incremental_daily_balances(
    spark: SparkSession,
    folder: str,
    cfg: ProtocolConfig = DEFAULT_CONFIG,
    table: str | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Bring the daily balances in ``table`` up to date, one ingestion day at a time, and return them.

    Days that an earlier run has committed are not repeated; ``until`` is the last day to process.
    """
    table = table or work_dir(spark, "incremental_daily_balances")
    incremental.refresh_daily_balances(spark, *_balance_inputs(spark, folder), table, cfg, until=until)
    return incremental.read_daily_balances(spark, table)


def mart_refresh(
    spark: SparkSession,
    folder: str,
    cfg: ProtocolConfig = DEFAULT_CONFIG,
    table: str | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """One scheduled run of the whole chain into the location ``table``; returns the log of restated days of all its runs.

    The run sees the events and transactions that were ingested before ``run_time`` (now, in UTC, by default).
    """
    table = table or work_dir(spark, "mart-refresh")
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    checkpoint_root(spark)
    events, transactions, prices, pools = _balance_inputs(spark, folder)
    seen = F.col("ingested_at") < F.lit(run_time).cast("timestamp_ntz")
    daily = lending.daily_user_balances(events.where(seen), transactions.where(seen), prices, pools, cfg, store_slice=True)
    refresh.refresh_mart(spark, daily, table, run_time)
    return refresh.read_restated_days(spark, table)


# Event-log quality -------------------------------------------------------------

def _events(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "chain_events")


def _txs(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "chain_transactions")


def event_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the log into a table partitioned by event date and return the stored rows."""
    out = work_dir(spark, "event_log_dedup")
    eventlog.write_event_log_dedup(_events(spark, folder), out)
    return read_partitioned(spark, out, CHAIN_EVENTS)


def event_log_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return eventlog.event_log_repeats(_events(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return eventlog.late_arrival_report(_events(spark, folder))


def event_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log into clean and quarantine tables; return the quarantined rows."""
    base = work_dir(spark, "event_log_validation")
    return eventlog.validate_event_log(spark, _events(spark, folder), f"{base}/clean", f"{base}/quarantine")


def selector_contract_counts(spark: SparkSession, folder: str) -> DataFrame:
    return eventlog.selector_contract_counts(_events(spark, folder))


def decode_payload_words(spark: SparkSession, folder: str) -> DataFrame:
    return eventlog.decode_payload_words(_events(spark, folder))


def payload_overflow_report(spark: SparkSession, folder: str) -> DataFrame:
    return eventlog.payload_overflow_report(_events(spark, folder))


def short_payload_report(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return eventlog.short_payload_report(_events(spark, folder), cfg)


def foreign_selector_events(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return eventlog.foreign_selector_events(_events(spark, folder), _t(spark, folder, "protocol_contracts"), cfg)


def pool_reference_check(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return eventlog.pool_reference_check(_events(spark, folder), _t(spark, folder, "pools"), cfg)


def missing_transaction_report(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return eventlog.missing_transaction_report(_events(spark, folder), _txs(spark, folder), cfg)


def input_uniqueness_checks(spark: SparkSession, folder: str) -> DataFrame:
    return eventlog.input_uniqueness_checks(
        _txs(spark, folder), _t(spark, folder, "pools"), _t(spark, folder, "token_prices"), _events(spark, folder)
    )


def price_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    return eventlog.price_table_checks(_t(spark, folder, "token_prices"))


# Chain-level reports -----------------------------------------------------------

def transaction_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate transaction rows into a table and return the stored rows."""
    out = work_dir(spark, "transaction_dedup")
    chain.transaction_dedup(_txs(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.schema(CHAIN_TRANSACTIONS).parquet(out)


def tx_fees_daily(spark: SparkSession, folder: str) -> DataFrame:
    return chain.tx_fees_daily(_txs(spark, folder))


def block_production_daily(spark: SparkSession, folder: str) -> DataFrame:
    return chain.block_production_daily(_t(spark, folder, "blocks"))


def replaced_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return chain.replaced_blocks(_t(spark, folder, "blocks"))


def block_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    return chain.block_reference_check(_events(spark, folder), _txs(spark, folder), _t(spark, folder, "blocks"))


def transaction_event_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return chain.transaction_event_consistency(_events(spark, folder), _txs(spark, folder))


def sender_activity(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return chain.sender_activity(_txs(spark, folder), _events(spark, folder), cfg)


# Lending activity --------------------------------------------------------------

def pool_daily_activity(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.pool_daily_activity(_events(spark, folder), _t(spark, folder, "pools"), cfg)


def asset_daily_flows(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.asset_daily_flows(_events(spark, folder), _t(spark, folder, "tokens"), cfg)


def user_running_positions(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.user_running_positions(_events(spark, folder), cfg)


def protocol_daily_totals(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.protocol_daily_totals(
        _events(spark, folder), _t(spark, folder, "tokens"), _t(spark, folder, "token_prices"), cfg
    )


def liquidation_events(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.liquidation_events(_events(spark, folder), _t(spark, folder, "pools"), cfg)


def liquidation_daily_summary(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.liquidation_daily_summary(_events(spark, folder), cfg)


def top_liquidators(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.top_liquidators(_events(spark, folder), cfg)


def bad_debt_by_pool(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.bad_debt_by_pool(_events(spark, folder), _t(spark, folder, "pools"), cfg)


def leverage_daily_activity(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.leverage_daily_activity(_events(spark, folder), cfg)


def accumulator_daily_close(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.accumulator_daily_close(_events(spark, folder), cfg)


def implied_interest_rates(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.implied_interest_rates(_events(spark, folder), cfg)


def accumulator_match_counts(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.accumulator_match_counts(_events(spark, folder), cfg)


def daily_active_users(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.daily_active_users(_events(spark, folder), cfg)


def new_users_daily(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.new_users_daily(_events(spark, folder), cfg)


def user_retention_weekly(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.user_retention_weekly(_events(spark, folder), cfg)


def unpriced_token_report(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.unpriced_token_report(_events(spark, folder), _t(spark, folder, "token_prices"), cfg)


def user_health_daily(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return statements.user_health_daily(_events(spark, folder), _t(spark, folder, "tokens"), _t(spark, folder, "token_prices"), cfg)


def user_interest_daily(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return statements.user_interest_daily(_events(spark, folder), _t(spark, folder, "tokens"), cfg)


def collateral_price_shock(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """The price shock over the log of followed loans."""
    return statements.collateral_price_shock(
        _t(spark, folder, "loan_events"), _t(spark, folder, "tokens"), _t(spark, folder, "token_prices"), cfg
    )


def reward_payouts(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """The payout list of a reward season over the log of followed loans."""
    checkpoint_root(spark)
    return statements.reward_payouts(_t(spark, folder, "loan_events"), _t(spark, folder, "tokens"), _t(spark, folder, "token_prices"), cfg)


def deposit_holding_times(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Holding times over the log of followed loans."""
    return loans.deposit_holding_times(_t(spark, folder, "loan_events"), cfg)


def leverage_loops(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leverage loops over the event log and the log of followed loans, which share no transactions."""
    return loans.leverage_loops(_events(spark, folder).unionByName(_t(spark, folder, "loan_events")), cfg)


# Transfers ---------------------------------------------------------------------

def transfer_daily_volume(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return transfers.transfer_daily_volume(_events(spark, folder), _t(spark, folder, "tokens"), cfg)


def bad_debt_money_trace(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    checkpoint_root(spark)
    return transfers.bad_debt_money_trace(_events(spark, folder), cfg)


def funding_origins(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    checkpoint_root(spark)
    return transfers.funding_origins(_events(spark, folder), cfg)


def address_net_token_flows(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return transfers.address_net_token_flows(_events(spark, folder), cfg)


def transfer_graph_components(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return transfers.transfer_graph_components(_events(spark, folder), cfg)


# Extracts ----------------------------------------------------------------------

def _recent(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "blocks": extracts.recent_blocks(_t(spark, folder, "blocks")),
        "token_transfers": extracts.recent_token_transfers(_events(spark, folder), _t(spark, folder, "tokens")),
        "defi_transactions": extracts.recent_defi_transactions(_txs(spark, folder), _t(spark, folder, "protocol_contracts")),
    }


def _stored_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = _recent(spark, folder)[name]
    return extracts.write_extract(df, work_dir(spark, f"extract_{name}"), relation=name)


def recent_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_extract(spark, folder, "blocks")


def recent_token_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_extract(spark, folder, "token_transfers")


def recent_defi_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_extract(spark, folder, "defi_transactions")


def extract_column_tests(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.extract_column_tests(spark, _recent(spark, folder))


# Approximate aggregates ---------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return approx.approx_daily_active_users(_events(spark, folder), cfg)


def approx_deposit_quantiles(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return approx.approx_deposit_quantiles(_events(spark, folder), _t(spark, folder, "tokens"), cfg)


def approx_top_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_contracts(_events(spark, folder))


def approx_distinct_senders(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_senders(_txs(spark, folder))


# Previews and profiles ----------------------------------------------------------

def query_preview(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return profile.preview(daily_user_balances(spark, folder, cfg), 20, DAILY_USER_BALANCES_KEY)


def describe_numeric_columns(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return profile.describe_numeric(daily_user_balances(spark, folder, cfg))


def profile_columns(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return profile.profile_columns(daily_user_balances(spark, folder, cfg))


# Risk --------------------------------------------------------------------------

def liquidation_risk_model(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    from ledgerflow.plans import risk

    return risk.liquidation_risk_model(_events(spark, folder), _txs(spark, folder), _t(spark, folder, "token_prices"), cfg)


def pool_utilisation_daily(spark: SparkSession, folder: str, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    return activity.pool_utilisation_daily(_events(spark, folder), cfg)
