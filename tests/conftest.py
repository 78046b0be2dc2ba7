"""Shared fixtures: a local Spark session and DuckDB views over the bundled tables.

The folder holding the scale-factor folders (sf0.001, sf0.01, sf0.1, odd)
comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "chain_events", "chain_transactions", "blocks", "token_prices", "pools",
    "tokens", "protocol_contracts", "upload_files",
]


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="ledgerflow-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


def duck_views(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    folder = data_folder(scale)
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
