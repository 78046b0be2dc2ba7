"""CSV upload folders: every ``.csv`` file becomes a stored table.

A file is ingested when its name ends in ``.csv`` exactly (case-sensitive);
anything else is skipped. The table is named ``dataset_`` plus the text
before the first dot, lower-cased, with spaces turned into underscores. An
ingested table replaces an earlier one of the same name.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import work_dir
from ledgerflow.sources.sinks import _fs_path


def table_name_for(file_name: str) -> str:
    return "dataset_" + file_name.split(".", 1)[0].lower().replace(" ", "_")


def list_upload_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(file name, path) of the files directly in ``folder`` (names only, read from the file system)."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(
        (st.getPath().getName(), st.getPath().toString()) for st in fs.listStatus(hpath) if st.isFile()
    )


@dataclass(frozen=True)
class IngestedTable:
    table_name: str
    file_name: str
    row_count: int
    column_names: list[str]
    path: str


def _staged(spark: SparkSession, path: str) -> str:
    """A copy under a plain name: Spark skips names that begin with ``_`` or ``.`` and takes brackets for patterns."""
    staged = f"{work_dir(spark, 'upload')}/upload.csv"
    fs, source = _fs_path(spark, path)
    target_fs, target = _fs_path(spark, staged)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, source, target_fs, target, False, spark.sparkContext._jsc.hadoopConfiguration())
    return staged


def _header(spark: SparkSession, path: str) -> list[str]:
    """The fields of the first line, as written."""
    line = spark.read.text(path).first()
    return next(csv.reader([line[0].removeprefix("\ufeff")]), []) if line else []


def ingest_csv(spark: SparkSession, folder: str, out_root: str, infer_types: bool = True) -> list[IngestedTable]:
    """Ingest every CSV file of ``folder`` into ``out_root/<table name>``; returns what was written."""
    done = []
    for name, path in list_upload_files(spark, folder):
        if not name.endswith(".csv"):
            continue
        table = table_name_for(name)
        staged = _staged(spark, path)
        df = spark.read.options(header=True, inferSchema=infer_types, escape='"').csv(staged)
        obs = Observation(table)
        target = f"{out_root.rstrip('/')}/{table}"
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
        done.append(IngestedTable(table, name, int(obs.get.get("rows", 0)), _header(spark, staged), target))
    return done


def ingest_report(spark: SparkSession, tables: list[IngestedTable]) -> DataFrame:
    return spark.createDataFrame(
        [(t.table_name, t.file_name, t.row_count, t.column_names) for t in tables],
        "table_name string, file_name string, row_count bigint, column_names array<string>",
    )
