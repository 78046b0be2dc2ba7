"""Row filters and flags over the event log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.words import on_or_after, selector


def _binary_in(col: Column, values: Iterable[bytes]) -> Column:
    return col.isin([F.lit(bytes(v)) for v in values])


def filter_by_selector(events: DataFrame, selectors: Sequence[bytes]) -> DataFrame:
    """Keep rows whose ``keys[1]`` is one of ``selectors``; empty or NULL keys never match."""
    return events.where(_binary_in(selector("keys"), selectors))


def filter_by_contract(events: DataFrame, addresses: Sequence[bytes], column: str = "from_address") -> DataFrame:
    """Keep rows emitted by one of ``addresses`` (pushed down to the Parquet scan)."""
    return events.where(_binary_in(F.col(column), addresses))


def filter_not_contract(events: DataFrame, addresses: Sequence[bytes], column: str = "from_address") -> DataFrame:
    return events.where(~_binary_in(F.col(column), addresses))


def filter_from_date(df: DataFrame, ts: str, start: dt.date) -> DataFrame:
    """Keep rows with ``date(ts) >= start``."""
    return df.where(on_or_after(ts, start))


def filter_time_window(df: DataFrame, ts: str, as_of: dt.datetime, days: int) -> DataFrame:
    """Keep rows with ``as_of - days <= ts < as_of``."""
    end = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    start = F.lit((as_of - dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))


def filter_known_pool(df: DataFrame, pool_name: str = "pool") -> DataFrame:
    """Drop rows whose pool has no name: unlisted pools and unnamed ones."""
    return df.where(F.col(pool_name).isNotNull())


def valid_liquidation(is_liquidate: Column, collateral_is_negative: Column) -> Column:
    """Every non-liquidation, and liquidations whose sign flag is 0 or 1 (NULL fails)."""
    return (is_liquidate == 0) | ((is_liquidate == 1) & collateral_is_negative.isin(0, 1))


def filter_valid_liquidation(df: DataFrame) -> DataFrame:
    return df.where(valid_liquidation(F.col("is_liquidate"), F.col("collateral_is_negative")))


def filter_any_measure(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``cols`` is not NULL (NaN counts as a value)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return df.where(cond)


def flag_liquidation(selector_col: Column, liquidation_selector: bytes) -> Column:
    """1 when the event is a liquidation, else 0."""
    return F.when(selector_col == F.lit(liquidation_selector), 1).otherwise(0).cast("int")


def attribute_user(is_liquidate: Column, sender: Column, user_if_liquidate: Column) -> Column:
    """The transaction sender, or the liquidated user (``keys[5]``) for a liquidation."""
    return F.when(is_liquidate == 0, sender).otherwise(user_if_liquidate)


def project_columns(df: DataFrame, mapping: dict[str, str] | Sequence[str]) -> DataFrame:
    """Select columns, renaming ``source -> target`` when given a mapping (order kept)."""
    if isinstance(mapping, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)
