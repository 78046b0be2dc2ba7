"""The daily balance aggregates over a row-level lending log.

``aggregate_lending_log`` is the direct group-by of the row-level log; the
balance job computes the same sums from reduced join sides instead (see
``ledgerflow.plans.lending.daily_user_balances``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BALANCE_KEYS = (
    "date", "user", "collateral_token", "collateral_token_symbol", "collateral_token_decimals",
    "debt_token", "debt_token_symbol", "debt_token_decimals",
)


def sum_daily_amounts() -> list[Column]:
    """Raw and decimal-adjusted deposit and borrow sums."""
    return [
        F.sum("amount_deposited").cast("decimal(38,0)").alias("raw_amount_deposit"),
        F.sum("amount_deposited_adjusted").alias("adjusted_amount_deposit"),
        F.sum("amount_borrowed").cast("decimal(38,0)").alias("raw_amount_borrowed"),
        F.sum("amount_borrowed_adjusted").alias("adjusted_amount_borrowed"),
    ]


def sum_accumulator_weighted() -> list[Column]:
    """Collateral shares and nominal debt weighted by the accumulator, NULL counted as 1."""
    acc = F.coalesce(F.col("last_rate_accumulator"), F.lit(1.0))
    return [
        F.sum(F.col("collateral_shares_delta").cast("double") * acc).alias("total_supplied_adjusted"),
        F.sum(F.col("nominal_debt_delta").cast("double") * acc).alias("total_borrowed_adjusted"),
    ]


def max_accumulator() -> Column:
    return F.max("last_rate_accumulator").alias("latest_accumulator")


def aggregate_lending_log(log: DataFrame, keys: Sequence[str] = BALANCE_KEYS) -> DataFrame:
    """Group the row-level log by the balance keys into the daily balance columns."""
    agg = log.groupBy(*keys).agg(*sum_accumulator_weighted(), *sum_daily_amounts(), max_accumulator())
    agg = agg.where(F.col("total_supplied_adjusted").isNotNull() | F.col("total_borrowed_adjusted").isNotNull())
    return agg.select(
        "date", "user",
        F.col("collateral_token").alias("asset"),
        F.col("collateral_token_symbol").alias("asset_symbol"),
        F.col("collateral_token_decimals").alias("asset_decimals"),
        "total_supplied_adjusted", "raw_amount_deposit", "adjusted_amount_deposit", "latest_accumulator",
        F.col("debt_token").alias("debt_asset"),
        F.col("debt_token_symbol").alias("debt_asset_symbol"),
        F.col("debt_token_decimals").alias("debt_decimals"),
        "total_borrowed_adjusted", "raw_amount_borrowed", "adjusted_amount_borrowed",
    )
