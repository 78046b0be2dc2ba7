"""Lookback extracts: recent blocks, token transfers and DeFi transactions, with their column tests.

Each extract keeps ``as_of - days <= time < as_of`` and is stored as a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, ProtocolConfig
from ledgerflow.operators.filters import filter_time_window
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.quality import column_tests
from ledgerflow.plans.transfers import decode_transfers, with_token_amount

AS_OF = dt.datetime(2024, 8, 10)

# Declared column tests of each extract: (not_null columns, unique columns).
EXTRACT_TESTS = {
    "blocks": (["block_number", "block_timestamp", "block_hash"], ["block_number", "block_hash"]),
    "token_transfers": (["evt_block_time", "evt_tx_hash", "contract_address"], []),
    "defi_transactions": (["block_time", "tx_hash"], []),
}


def recent_blocks(blocks: DataFrame, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Blocks of the lookback window with gas and producer; replaced blocks keep both rows."""
    return filter_time_window(blocks, "block_time", as_of, days).select(
        "block_number",
        F.col("block_time").alias("block_timestamp"),
        "block_hash",
        "gas_used",
        "gas_limit",
        F.col("sequencer_address").alias("miner"),
    )


def recent_token_transfers(
    events: DataFrame, tokens: DataFrame, as_of: dt.datetime = AS_OF, days: int = 1, cfg: ProtocolConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Transfer events of the lookback window, with raw and decimal-adjusted amounts; repeats kept."""
    t = decode_transfers(filter_time_window(events, "block_time", as_of, days), cfg)
    return with_token_amount(t, tokens).select(
        F.col("block_time").alias("evt_block_time"),
        F.col("transaction_hash").alias("evt_tx_hash"),
        F.col("event_index").alias("evt_index"),
        F.col("from_address").alias("contract_address"),
        "from",
        "to",
        "raw_amount",
        "amount",
    )


def recent_defi_transactions(
    transactions: DataFrame, protocols: DataFrame, as_of: dt.datetime = AS_OF, days: int = 1
) -> DataFrame:
    """Transactions of the window sent to a known protocol contract, with value and fee in whole units."""
    tx = filter_time_window(transactions, "block_time", as_of, days)
    known = broadcast_if_small(protocols.select(F.col("contract_address").alias("pc_addr"), "protocol"))
    j = tx.join(known, tx["contract_address"] == known["pc_addr"], "inner")
    return j.select(
        "block_time",
        F.col("transaction_hash").alias("tx_hash"),
        F.col("sender_address").alias("user_address"),
        "contract_address",
        "protocol",
        (F.col("value").cast("double") / F.lit(1e18)).alias("eth_value"),
        (F.col("actual_fee").cast("double") / F.lit(1e18)).alias("tx_fee_eth"),
    )


def extract_column_tests(spark: SparkSession, extracts: dict[str, DataFrame]) -> DataFrame:
    """The declared not-null and unique tests of the three extracts, one row per test."""
    out = None
    for relation, (not_null, unique) in EXTRACT_TESTS.items():
        part = column_tests(spark, relation, extracts[relation], not_null, unique)
        out = part if out is None else out.unionByName(part)
    return out


def write_extract(df: DataFrame, path: str, relation: str | None = None) -> DataFrame:
    """Store an extract as a table (replacing an earlier one) and return the stored rows.

    With ``relation`` the extract's declared column tests run on the stored
    rows and their results are stored beside it, in ``<path>_tests``.
    """
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    if relation is not None:
        not_null, unique = EXTRACT_TESTS[relation]
        column_tests(df.sparkSession, relation, stored, not_null, unique).write.mode("overwrite").parquet(f"{path}_tests")
    return stored
