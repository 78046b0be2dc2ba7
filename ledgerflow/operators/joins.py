"""Join helpers.

Small dimension sides (prices, pools, tokens) are broadcast only after their
row count is checked against a bound; above it the join stays a shuffle join
that adaptive execution may still convert at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
# Accumulator updates, in lists, that are broadcast at most: some 250 MB.
BROADCAST_UPDATES = 10_000_000
# Lists that the updates of one day, pool and asset are spread over.
PACKED_PARTS = 8


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the
    side is large; a side over the bound is returned unmarked and joins by
    shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The whole row with the greatest ``order`` per key (top-1 per group).

    Ties are broken by ``tiebreak`` columns when given; Spark plans the
    ``row_number() = 1`` filter as a per-partition group limit before the
    shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc(), *[F.col(c).asc_nulls_first() for c in tiebreak])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def as_of_join(left: DataFrame, right: DataFrame, by: str, values: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Add to each row of ``left`` the ``values`` of the latest row of ``right`` at or before it.

    Rows are matched per ``keys`` and ordered by ``by``, which both sides have;
    ``right`` holds at most one row per key and time. Without an earlier row the
    values are NULL. Both sides are sorted together once, so no pair of rows is
    compared. Without ``keys`` one task sorts them all: both must be small then.
    """
    steps = right.select(*keys, by, F.struct(by, *values).alias("_step"), F.lit(False).alias("_asks"))
    w = Window.partitionBy(*keys).orderBy(by, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    both = left.withColumn("_asks", F.lit(True)).unionByName(steps, allowMissingColumns=True)
    found = both.withColumn("_latest", F.last("_step", ignorenulls=True).over(w)).where("_asks")
    return found.select(*left.columns, *[F.col(f"_latest.{v}").alias(v) for v in values])


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def flag_membership(df: DataFrame, members: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag`` = 1 when ``df[key]`` occurs in ``members[key]``, else 0 (never NULL).

    ``members`` must hold each key once.
    """
    marked = members.select(F.col(key).alias("_member_key")).withColumn("_member", F.lit(1))
    return (
        df.join(marked, df[key] == marked["_member_key"], "left")
        .withColumn(flag, F.coalesce(F.col("_member"), F.lit(0)).cast("int"))
        .drop("_member_key", "_member")
    )


# Lending enrichment joins. Every join is an equi-join in which NULL keys never match.

def join_sender(df: DataFrame, senders: DataFrame) -> DataFrame:
    """Inner join adding ``sender_address``; rows without a transaction row are dropped.

    Every transaction row of the hash pairs with the row, so repeated
    transaction rows repeat it.
    """
    return df.join(senders.select("transaction_hash", "sender_address"), "transaction_hash", "inner")


def semi_join_transactions(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Transaction rows whose hash occurs among ``events`` (each row at most once)."""
    return transactions.join(events.select("transaction_hash"), "transaction_hash", "left_semi")


def join_liquidator(df: DataFrame, liquidators: DataFrame) -> DataFrame:
    """Left join to the distinct (transaction, liquidator) pairs; M liquidators repeat a row M times."""
    liq = liquidators.select(F.col("transaction_hash").alias("_l_hash"), "liquidator")
    return df.join(liq, df["transaction_hash"] == liq["_l_hash"], "left").drop("_l_hash")


def join_daily_price(df: DataFrame, prices: DataFrame, token: str, prefix: str, date: str = "date") -> DataFrame:
    """Left join to the same-day price rows of ``token``, adding ``<prefix>_symbol``, ``_price`` and ``_decimals``."""
    p = prices.select(
        F.col("day").alias(f"_{prefix}_day"),
        F.col("contract_address").alias(f"_{prefix}_addr"),
        F.col("symbol").alias(f"{prefix}_symbol"),
        F.col("price").alias(f"{prefix}_price"),
        F.col("decimals").alias(f"{prefix}_decimals"),
    )
    cond = (df[date] == p[f"_{prefix}_day"]) & (df[token] == p[f"_{prefix}_addr"])
    return df.join(p, cond, "left").drop(f"_{prefix}_day", f"_{prefix}_addr")


def join_price_fallback(df: DataFrame, latest: DataFrame, token: str, prefix: str) -> DataFrame:
    """Fill ``<prefix>_symbol``, ``_price`` and ``_decimals``, field by field, from the token's newest price row."""
    p = latest.select(
        F.col("contract_address").alias(f"_{prefix}_last_addr"),
        F.col("symbol").alias(f"_{prefix}_last_symbol"),
        F.col("price").alias(f"_{prefix}_last_price"),
        F.col("decimals").alias(f"_{prefix}_last_decimals"),
    )
    j = df.join(p, df[token] == p[f"_{prefix}_last_addr"], "left")
    for field in ("symbol", "price", "decimals"):
        j = j.withColumn(f"{prefix}_{field}", F.coalesce(f"{prefix}_{field}", f"_{prefix}_last_{field}"))
    return j.drop(f"_{prefix}_last_addr", f"_{prefix}_last_symbol", f"_{prefix}_last_price", f"_{prefix}_last_decimals")


def join_pool(df: DataFrame, pools: DataFrame, pool: str = "pool_address") -> DataFrame:
    """Left join adding the pool's ``pool`` (name) and ``pool_owner``; every listing row pairs."""
    p = pools.select(F.col("contract_address").alias("_p_addr"), F.col("name").alias("pool"), F.col("owner").alias("pool_owner"))
    return df.join(p, df[pool] == p["_p_addr"], "left").drop("_p_addr")


def join_accumulator(df: DataFrame, accumulators: DataFrame) -> DataFrame:
    """Left join on (date, pool, collateral token = asset): each update of the day pairs with the row.

    A busy day pairs many rows with many updates. So the updates are packed
    into lists per key that go to every task, and the rows are dealt out evenly
    and meet the lists there, instead of a busy day's pairs all falling to one
    task. Columns derived from ``df`` alone are best computed before this join.
    """
    keys = [F.col("date").alias("_a_date"), F.col("pool_address").alias("_a_pool"), F.col("asset").alias("_a_asset")]
    part = F.pmod(F.xxhash64("last_rate_accumulator"), F.lit(PACKED_PARTS)).alias("_a_part")
    update = F.struct("last_rate_accumulator")  # a list keeps NULL updates only inside a struct
    a = accumulators.groupBy(*keys, part).agg(F.collect_list(update).alias("_updates")).drop("_a_part")
    lists, updates = a.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("_updates")), F.lit(0))).first()
    if lists <= BROADCAST_ROW_LIMIT and updates <= BROADCAST_UPDATES:
        a = F.broadcast(a)
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cond = (df["date"] == a["_a_date"]) & (df["pool_address"] == a["_a_pool"]) & (df["collateral_token"] == a["_a_asset"])
    j = df.join(a, cond, "left").select(*[df[c] for c in df.columns], F.explode_outer("_updates").alias("_update"))
    return j.select(*df.columns, F.col("_update.last_rate_accumulator").alias("last_rate_accumulator"))
