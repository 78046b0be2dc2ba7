"""Declared-schema scans of the input tables.

Each table lives in ``<folder>/<name>.parquet`` (a file or a folder of part
files). Reading with the declared schema lets Parquet prune columns and push
filters, and rejects type drift up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))
