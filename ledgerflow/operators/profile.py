"""Result previews and profiles as distributed aggregates.

``describe_numeric`` computes exact quantiles without gathering a column in
one task: equal values are counted first, so a frequent value is one row. The
distinct values are sorted across the cluster, each learns its range of ranks
from per-partition counts (one small row per partition and column reaches the
driver), and only the values at the wanted ranks are kept.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order (ascending, NULLs first), or any ``n`` rows."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = [x for c in cols for x in (F.lit(c), F.col(c).cast("double"))]
    return df.select(F.stack(F.lit(len(cols)), *pairs).alias("column_name", "value")).where(F.col("value").isNotNull())


def exact_quantiles(values: DataFrame, qs: Sequence[float]) -> DataFrame:
    """Quantiles of ``value`` per ``column_name``, interpolated at position q * (count - 1)."""
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ordered = counted.orderBy("column_name", "value").withColumn("pid", F.spark_partition_id()).checkpoint(eager=True)
    parts = ordered.groupBy("column_name", "pid").agg(F.sum("n").alias("n")).collect()
    offsets, totals = [], {}
    for r in sorted(parts, key=lambda r: (r.column_name, r.pid)):
        offsets.append((r.column_name, r.pid, totals.get(r.column_name, 0)))
        totals[r.column_name] = totals.get(r.column_name, 0) + r.n
    spark = values.sparkSession
    off = spark.createDataFrame(offsets, "column_name string, pid int, offset long")
    until = F.sum("n").over(Window.partitionBy("column_name", "pid").orderBy("value"))
    ranked = ordered.withColumn("until", until).join(F.broadcast(off), ["column_name", "pid"]).select(
        "column_name", "value", (F.col("offset") + F.col("until") - F.col("n")).alias("first"), (F.col("offset") + F.col("until")).alias("end")
    )
    wanted = []
    for name, n in totals.items():
        for q in qs:
            pos = q * (n - 1)
            wanted += [(name, float(q), rank, pos - math.floor(pos)) for rank in (math.floor(pos), math.ceil(pos))]
    targets = F.broadcast(spark.createDataFrame(wanted, "column_name string, q double, rank long, frac double"))
    hits = ranked.join(targets, "column_name").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    low, high = F.min("value"), F.max("value")
    return hits.groupBy("column_name", "q").agg((low + (high - low) * F.max("frac")).alias("value"))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column, as doubles."""
    cols = list(cols or numeric_columns(df))
    values = _long_values(df, cols).checkpoint(eager=True)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(values, [0.25, 0.5, 0.75]).groupBy(F.col("column_name").alias("qc")).pivot(
        "q", [0.25, 0.5, 0.75]
    ).agg(F.first("value"))
    quart = quart.select("qc", *[F.col(f"`{q}`").alias(n) for q, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    j = names.join(stats, "column_name", "left").join(quart, F.col("column_name") == F.col("qc"), "left")
    return j.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark SQL type name, non-NULL count and row count (one pass)."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    pairs = [
        x
        for i, f in enumerate(fields)
        for x in (F.lit(f.name), F.lit(i + 1), F.lit(f.dataType.simpleString()), F.col(f"c{i}"))
    ]
    return counts.select(
        F.stack(F.lit(len(fields)), *pairs).alias("column_name", "position", "data_type", "non_null_count"),
        F.col("_rows").alias("row_count"),
    ).select(
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        F.col("non_null_count").cast("bigint"),
        F.col("row_count").cast("bigint"),
    )
