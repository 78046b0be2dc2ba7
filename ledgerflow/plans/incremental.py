"""Incremental upkeep of the daily balances table, one ingestion day at a time.

Both logs are split into increments by the date rows reached the log
(``ingested_at``). After an increment, every event date it touches is
recomputed from everything ingested so far and replaces that date in the
output table. The last committed increment is recorded next to the table,
so a stopped run resumes with the next increment and a repeated increment
rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, ProtocolConfig
from ledgerflow.operators.filters import filter_from_date
from ledgerflow.plans.lending import balance_dimensions, daily_balances_from_slice, lending_slice
from ledgerflow.schemas import DAILY_USER_BALANCES
from ledgerflow.sources.sinks import clustered_by, list_names, path_exists, read_partitioned, write_partitioned, write_text


def _state_dir(output: str) -> str:
    return f"{output.rstrip('/')}/_state/committed"


def _ts(day: dt.date):
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def ingestion_days(events: DataFrame, transactions: DataFrame) -> list[dt.date]:
    """Distinct ingestion dates of both logs, in order (one entry per day)."""
    days = (
        events.select(F.to_date("ingested_at").alias("d"))
        .unionByName(transactions.select(F.to_date("ingested_at").alias("d")))
        .distinct()
        .collect()
    )
    return sorted(r.d for r in days if r.d is not None)


def last_committed(spark: SparkSession, output: str) -> dt.date | None:
    """The latest increment with a commit marker (one small file per committed increment)."""
    days = [dt.date.fromisoformat(n) for n in list_names(spark, _state_dir(output)) if len(n) == 10]
    return max(days) if days else None


def _commit(spark: SparkSession, output: str, day: dt.date) -> None:
    path = f"{_state_dir(output)}/{day.isoformat()}"
    if not path_exists(spark, path):
        write_text(spark, path, day.isoformat())


def touched_dates_by_increment(slice_: DataFrame, senders: DataFrame, cfg: ProtocolConfig) -> dict[dt.date, list[dt.date]]:
    """For every increment, the event dates whose balances it can change.

    An increment touches the dates of its own lending events and accumulator
    updates, and the dates of position events ingested up to then that share
    a transaction with any of its event or transaction rows (a late sender or
    liquidation). All increments are resolved in one job; the
    result has one row per (increment, date) pair.
    """
    inc = F.to_date("ingested_at").alias("increment")
    direct = slice_.select(inc, "date")
    arrivals = slice_.select("transaction_hash", inc).unionByName(senders.select("transaction_hash", inc)).distinct()
    positions = slice_.where(F.col("kind").isin("position", "liquidation")).select(
        F.col("transaction_hash").alias("p_hash"), F.col("date").alias("p_date"), F.to_date("ingested_at").alias("p_inc")
    ).distinct()
    related = arrivals.join(
        positions, (arrivals["transaction_hash"] == positions["p_hash"]) & (positions["p_inc"] <= arrivals["increment"])
    ).select("increment", F.col("p_date").alias("date"))
    pairs = direct.unionByName(related).where(F.col("date") >= F.lit(cfg.start_date)).distinct().collect()
    out: dict[dt.date, list[dt.date]] = {}
    for r in pairs:
        out.setdefault(r.increment, []).append(r.date)
    return {k: sorted(v) for k, v in out.items()}


def refresh_daily_balances(
    spark: SparkSession,
    events: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    pools: DataFrame,
    output: str,
    cfg: ProtocolConfig = DEFAULT_CONFIG,
    until: dt.date | None = None,
) -> dt.date | None:
    """Process the increments after the last committed one, up to ``until``.

    The lending slice of the log is decoded once into a table partitioned by
    event date (next to the output), and the transaction senders are stored
    in the shared checkpoint folder; each increment filters them by ingestion
    time, and its recompute reads only the partitions of the dates it
    touches. Returns the last committed increment.
    """
    last = last_committed(spark, output)
    days = [d for d in ingestion_days(events, transactions) if last is None or d > last]
    if until is not None:
        days = [d for d in days if d <= until]
    if not days:
        return last
    slice_path = f"{output.rstrip('/')}/_state/lending_slice"
    clustered_by(lending_slice(events, cfg), "date").write.mode("overwrite").partitionBy("date").parquet(slice_path)
    slice_all = spark.read.parquet(slice_path)
    senders_all = sender_rows(transactions, cfg).checkpoint(eager=True)
    touched = touched_dates_by_increment(slice_all, senders_all, cfg)
    dims = balance_dimensions(prices, pools)
    for day in days:
        dates = touched.get(day, [])
        if dates:
            bound = _ts(day + dt.timedelta(days=1))
            slice_so_far = slice_all.where(F.col("ingested_at") < bound)
            senders_so_far = senders_all.where(F.col("ingested_at") < bound).select("transaction_hash", "sender_address")
            fresh = daily_balances_from_slice(slice_so_far, senders_so_far, dims, cfg).where(F.col("date").isin(dates))
            write_partitioned(fresh, output, "date", replace="partitions")
        _commit(spark, output, day)
        last = day
    return last


def sender_rows(transactions: DataFrame, cfg: ProtocolConfig) -> DataFrame:
    """Transaction rows from the start date on, with their ingestion time."""
    return filter_from_date(transactions, "block_time", cfg.start_date).select(
        "transaction_hash", "sender_address", "ingested_at"
    )


def read_daily_balances(spark: SparkSession, output: str) -> DataFrame:
    return read_partitioned(spark, output, DAILY_USER_BALANCES)
