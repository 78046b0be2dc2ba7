"""Key-level merge: replace, insert, keep; idempotent; refuses repeated keys; untouched dates stay on storage."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from ledgerflow.sources.sinks import DuplicateKeyError, materialize_result, merge_upsert, read_partitioned

SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("k", T.StringType()),
        T.StructField("v", T.LongType()),
    ]
)
KEYS = ["date", "k"]
D1, D2, D3 = dt.date(2024, 7, 1), dt.date(2024, 7, 2), dt.date(2024, 7, 3)


def fresh_path() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ledgerflow-merge-"), "table")


def rows(spark, path):
    return sorted((tuple(r) for r in read_partitioned(spark, path, SCHEMA).collect()), key=str)


def test_first_merge_creates_then_upserts(spark):
    path = fresh_path()
    merge_upsert(spark, spark.createDataFrame([(D1, "a", 1), (D1, None, 2), (D2, "b", 3)], SCHEMA), path, KEYS, SCHEMA)
    d1_files = sorted(os.listdir(os.path.join(path, "date=2024-07-01")))
    source = spark.createDataFrame([(D2, "b", 30), (D2, "c", 4), (D3, None, 5)], SCHEMA)
    merge_upsert(spark, source, path, KEYS, SCHEMA)
    assert rows(spark, path) == sorted([(D1, "a", 1), (D1, None, 2), (D2, "b", 30), (D2, "c", 4), (D3, None, 5)], key=str)
    assert sorted(os.listdir(os.path.join(path, "date=2024-07-01"))) == d1_files
    before = rows(spark, path)
    merge_upsert(spark, source, path, KEYS, SCHEMA)
    assert rows(spark, path) == before


def test_null_key_matches_null(spark):
    path = fresh_path()
    merge_upsert(spark, spark.createDataFrame([(D1, None, 1)], SCHEMA), path, KEYS, SCHEMA)
    merge_upsert(spark, spark.createDataFrame([(D1, None, 9)], SCHEMA), path, KEYS, SCHEMA)
    assert rows(spark, path) == [(D1, None, 9)]


def test_repeated_source_key_is_refused_and_table_unchanged(spark):
    path = fresh_path()
    merge_upsert(spark, spark.createDataFrame([(D1, "a", 1)], SCHEMA), path, KEYS, SCHEMA)
    with pytest.raises(DuplicateKeyError):
        merge_upsert(spark, spark.createDataFrame([(D1, "a", 2), (D1, "a", 3)], SCHEMA), path, KEYS, SCHEMA)
    assert rows(spark, path) == [(D1, "a", 1)]


def test_replace_dates_drops_stale_rows_of_recomputed_day(spark):
    path = fresh_path()
    merge_upsert(spark, spark.createDataFrame([(D1, "a", 1), (D1, "old", 2), (D2, "b", 3)], SCHEMA), path, KEYS, SCHEMA)
    merge_upsert(spark, spark.createDataFrame([(D1, "a", 10)], SCHEMA), path, KEYS, SCHEMA, replace_dates=True)
    assert rows(spark, path) == sorted([(D1, "a", 10), (D2, "b", 3)], key=str)


def test_materialize_counts_written_rows(spark):
    path = fresh_path()
    df = spark.range(0, 1234).selectExpr("id", "id % 7 AS g")
    assert materialize_result(df, path) == 1234
    assert materialize_result(df.limit(10), path) == 10
    assert spark.read.parquet(path).count() == 10
