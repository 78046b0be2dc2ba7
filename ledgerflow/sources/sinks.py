"""Table sinks: stored results, key-level merges and date-partition replacement.

Tables are folders of Parquet files partitioned by a date column. Writes go
through Spark's file commit protocol, so output of a write that stopped
part-way stays in hidden staging folders that readers ignore; replacing a
date partition swaps in the whole new partition.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DuplicateKeyError(ValueError):
    """A merge source holds the same key more than once."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small text file, writing a sibling first and renaming it into place.

    The file must not exist yet; nothing is overwritten or removed.
    """
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".writing")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.rename(tmp, hpath)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly in ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema (empty when nothing is stored yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def clustered_by(df: DataFrame, col: str) -> DataFrame:
    """Group rows by ``col`` ahead of a partitioned write.

    The rebalance hint lets adaptive execution place each value's rows in as
    few tasks as possible while splitting oversized values and merging small
    ones, so the table gets a few files per partition instead of one per
    task and partition.
    """
    return df.hint("rebalance", col)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "date", replace: str = "partitions") -> None:
    """Write ``df`` partitioned by ``partition_col``.

    ``replace='partitions'`` swaps only the partitions present in ``df`` and
    leaves all others untouched; ``replace='all'`` replaces the whole table.
    """
    mode = "dynamic" if replace == "partitions" else "static"
    (
        clustered_by(df, partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(partition_col)
        .parquet(path)
    )


def materialize_result(df: DataFrame, path: str, partition_col: str | None = None) -> int:
    """Store ``df`` at ``path`` (replacing earlier content) and return the rows written.

    The count is observed during the write itself, so the query runs once.
    """
    obs = Observation("materialize")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_col:
        observed = clustered_by(observed, partition_col)
    writer = observed.write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    return int(obs.get["rows"])


def save_result(df: DataFrame, path: str, partition_col: str | None = None) -> int:
    """Store ``df`` as the newest version of the result kept at ``path`` and return its row count.

    Every version has its own folder and counts once a note of its completion
    stands beside it, so readers never see half of one and a stopped write
    leaves the version before it in force.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows = materialize_result(df, f"{path.rstrip('/')}/{version}", partition_col)
    write_text(df.sparkSession, f"{path.rstrip('/')}/{version}.complete", str(rows))
    return rows


def saved_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of the result kept at ``path``, without running its query again."""
    complete = sorted(name.removesuffix(".complete") for name in list_names(spark, path) if name.endswith(".complete"))
    if not complete:
        raise FileNotFoundError(f"no complete result at {path}")
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{complete[-1]}").select(*schema.fieldNames())


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (NULLs grouped together) that occur on more than one row."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def merge_upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    schema: T.StructType,
    partition_col: str = "date",
    replace_dates: bool = False,
) -> None:
    """Merge ``source`` into the table at ``path`` on ``keys``; NULL matches NULL.

    Source rows replace target rows with the same key, new keys are inserted
    and all other target rows are kept. With ``replace_dates`` every stored
    date present in the source is replaced whole, so no row of a recomputed
    date survives. Only dates present in the source are rewritten; other date
    partitions are not touched on storage. The first merge creates the table.
    A source with a repeated key is refused before anything is written. The
    source is computed once and kept in the shared checkpoint folder, so the
    key check and the write read the same rows.
    """
    if partition_col not in keys:
        raise ValueError("the partition column must be part of the merge key")
    source = source.select(*schema.fieldNames()).checkpoint(eager=True)
    if repeated_keys(source, keys).limit(1).count() > 0:
        raise DuplicateKeyError(f"merge source repeats a key of {list(keys)}")
    if replace_dates or not path_exists(spark, path):
        write_partitioned(source, path, partition_col, replace="partitions")
        return
    # The source's dates are few; naming them lets the scan skip all other partitions.
    dates = [r[0] for r in source.select(partition_col).distinct().collect()]
    date = F.col(partition_col)
    touched = date.isin([d for d in dates if d is not None])
    target = read_partitioned(spark, path, schema).where(touched | date.isNull() if None in dates else touched)
    kept = target.join(source, [target[k].eqNullSafe(source[k]) for k in keys], "left_anti")
    merged = kept.unionByName(source).checkpoint(eager=True)
    write_partitioned(merged, path, partition_col, replace="partitions")
