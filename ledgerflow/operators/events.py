"""Event identity helpers.

An event is identified by ``(transaction_hash, event_index)``. The log holds
exact copies and later re-deliveries of the same event; the first arrival
(smallest ``ingested_at``) is the event's canonical row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_ID = ("transaction_hash", "event_index")


def first_arrivals(df: DataFrame, identity: Sequence[str] = EVENT_ID, order: str = "ingested_at") -> DataFrame:
    """One row per identity: the one with the smallest ``order`` value.

    Spark turns the ``row_number() = 1`` filter into a per-partition group
    limit ahead of the shuffle, so repeated copies are dropped map-side.
    Project to the needed columns before calling this, to keep the shuffle
    narrow.
    """
    cols = df.columns
    w = Window.partitionBy(*identity).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_arrival", F.row_number().over(w)).where(F.col("_arrival") == 1).select(*cols)


def seconds_between(start: str, end: str):
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
