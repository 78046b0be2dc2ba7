"""Lending activity analytics: pools, flows, running positions, liquidations, leverage,
accumulators and user cohorts.

Unless stated otherwise these count each event once (its first arrival) and
take events of the lending contracts from any date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, ProtocolConfig
from ledgerflow.functions.words import (
    array_field,
    decode_signed,
    decode_uint256,
    event_date,
    scale_by_decimals,
    selector,
    uint256_to_double,
)
from ledgerflow.operators.events import EVENT_ID, first_arrivals
from ledgerflow.operators.filters import filter_by_selector
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.plans.lending import accumulator_events, position_events, protocol_events



def _zero():
    return F.lit(0).cast("decimal(38,0)")


def lending_event_rows(events: DataFrame, cfg: ProtocolConfig, selectors=None) -> DataFrame:
    """Decoded lending events (position changes and liquidations by default), one row per event."""
    L = cfg.layout
    rows = protocol_events(events, cfg, selectors or cfg.lending_selectors)

    def amount(pos: int):
        return decode_uint256(array_field("data", pos))

    decoded = rows.select(
        *EVENT_ID,
        "ingested_at",
        "block_time",
        "from_address",
        event_date("block_time").alias("date"),
        selector("keys").alias("selector"),
        array_field("keys", L.pool_key).alias("pool_address"),
        array_field("keys", L.collateral_key).alias("collateral_token"),
        array_field("keys", L.debt_key).alias("debt_token"),
        array_field("keys", L.user_key).alias("user"),
        array_field("keys", L.liquidator_key).alias("liquidator"),
        amount(L.amount_deposited).alias("collateral_amount"),
        amount(L.collateral_sign).alias("collateral_sign"),
        amount(L.amount_borrowed).alias("debt_amount"),
        amount(L.debt_sign).alias("debt_sign"),
        amount(L.collateral_shares_delta).alias("collateral_shares"),
        amount(L.nominal_debt_delta).alias("nominal_debt"),
        decode_signed("data", L.bad_debt, L.bad_debt_sign).alias("bad_debt"),
    )
    return first_arrivals(decoded)


def pool_names(pools: DataFrame) -> DataFrame:
    """One name per listed pool address (NULL when unnamed), small enough to broadcast."""
    return broadcast_if_small(
        pools.groupBy(F.col("contract_address").alias("pn_addr")).agg(F.max("name").alias("pool_name"))
    )


def token_decimals(tokens: DataFrame) -> DataFrame:
    return broadcast_if_small(tokens.select(F.col("contract_address").alias("tk_addr"), F.col("decimals").alias("tk_decimals")))


def pool_daily_activity(events: DataFrame, pools: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily position changes, liquidations, users and transactions per pool."""
    ev = lending_event_rows(events, cfg).where(F.col("pool_address").isNotNull())
    daily = ev.groupBy("date", "pool_address").agg(
        F.count_if(F.col("selector") == F.lit(cfg.position_selector)).alias("position_changes"),
        F.count_if(F.col("selector") == F.lit(cfg.liquidation_selector)).alias("liquidations"),
        F.countDistinct("user").alias("users"),
        F.countDistinct("transaction_hash").alias("transactions"),
    )
    names = pool_names(pools)
    return daily.join(names, daily["pool_address"] == names["pn_addr"], "left").select(
        "date", "pool_address", "pool_name", "position_changes", "liquidations", "users", "transactions"
    )


def _token_flows(ev: DataFrame) -> DataFrame:
    """Each event as two token rows: its collateral flow and its debt flow."""
    coll = ev.select(
        "date", "user", "pool_address",
        F.col("collateral_token").alias("token"),
        F.when(F.col("collateral_sign") == 1, _zero()).otherwise(F.col("collateral_amount")).alias("deposited"),
        F.when(F.col("collateral_sign") == 1, F.col("collateral_amount")).otherwise(_zero()).alias("withdrawn"),
        _zero().alias("borrowed"),
        _zero().alias("repaid"),
    )
    debt = ev.select(
        "date", "user", "pool_address",
        F.col("debt_token").alias("token"),
        _zero().alias("deposited"),
        _zero().alias("withdrawn"),
        F.when(F.col("debt_sign") == 1, _zero()).otherwise(F.col("debt_amount")).alias("borrowed"),
        F.when(F.col("debt_sign") == 1, F.col("debt_amount")).otherwise(_zero()).alias("repaid"),
    )
    return coll.unionByName(debt).where(F.col("token").isNotNull())


def asset_daily_flows(events: DataFrame, tokens: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signed daily collateral and debt flows per token, raw and in whole tokens.

    Amounts that are NULL are no flows, so a token with nothing else has no row that day.
    """
    amounts = ("deposited", "withdrawn", "borrowed", "repaid")
    flows = _token_flows(lending_event_rows(events, cfg)).dropna(subset=list(amounts))
    daily = flows.groupBy("date", "token").agg(
        *[F.coalesce(F.sum(c), _zero()).cast("decimal(38,0)").alias(c) for c in amounts]
    )
    dec = token_decimals(tokens)
    j = daily.join(dec, daily["token"] == dec["tk_addr"], "left")
    net_c = (F.col("deposited") - F.col("withdrawn")).cast("decimal(38,0)")
    return j.select(
        "date", "token", "deposited", "withdrawn", "borrowed", "repaid",
        net_c.alias("net_collateral"),
        (F.col("borrowed") - F.col("repaid")).cast("decimal(38,0)").alias("net_debt"),
        scale_by_decimals(net_c, "tk_decimals").alias("net_collateral_units"),
    )


def signed_deltas(ev: DataFrame) -> DataFrame:
    flows = _token_flows(ev)
    return flows.select(
        "date", "user", "pool_address", "token",
        (F.coalesce("deposited", _zero()) - F.coalesce("withdrawn", _zero())).cast("decimal(38,0)").alias("collateral_delta"),
        (F.coalesce("borrowed", _zero()) - F.coalesce("repaid", _zero())).cast("decimal(38,0)").alias("debt_delta"),
    )


def user_running_positions(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each user's cumulative signed collateral and debt per pool and token at every active day's end.

    Deltas are first summed per day, so each running window holds one row per
    active day of a (user, pool, token), however many events a hot account has.
    """
    ev = lending_event_rows(events, cfg).where(F.col("user").isNotNull() & F.col("pool_address").isNotNull())
    daily = signed_deltas(ev).groupBy("user", "pool_address", "token", "date").agg(
        F.sum("collateral_delta").alias("c"), F.sum("debt_delta").alias("d")
    )
    w = Window.partitionBy("user", "pool_address", "token").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "user", "pool_address", "token", "date",
        F.sum("c").over(w).cast("decimal(38,0)").alias("collateral_balance"),
        F.sum("d").over(w).cast("decimal(38,0)").alias("debt_balance"),
    )


def fill_forward(df: DataFrame, key: str | list[str], day: str, values: list[str], start: dt.date, end: dt.date, before=None) -> DataFrame:
    """Expand per-key change points to one row per date in [start, end].

    Each change point holds its values until the next one. ``before`` gives
    the values for dates ahead of the first change point (rows are dropped
    there when it is None). The window per key holds one row per change day.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(day)
    s, e = F.lit(start), F.lit(end)
    seg = df.select(
        *keys, day, *values, F.lead(day).over(w).alias("_next"), F.min(day).over(Window.partitionBy(*keys)).alias("_first")
    )
    spans = seg.select(
        *keys, *values,
        F.greatest(F.col(day), s).alias("_from"),
        F.least(F.coalesce(F.date_sub("_next", 1), e), e).alias("_to"),
    )
    if before is not None:
        lead_in = (
            seg.where(F.col(day) == F.col("_first"))
            .select(*keys, *[F.lit(v).alias(c) for c, v in zip(values, before)], s.alias("_from"), F.least(F.date_sub("_first", 1), e).alias("_to"))
        )
        spans = spans.unionByName(lead_in)
    spans = spans.where(F.col("_from") <= F.col("_to"))
    return spans.select(*keys, F.explode(F.sequence("_from", "_to")).alias("date"), *values)


def day_prices(prices: DataFrame) -> DataFrame:
    """The mean of each token's known prices on each day that has one: ``token, date, price``."""
    known = prices.where(F.col("price").isNotNull())
    return known.groupBy(F.col("contract_address").alias("token"), F.col("day").alias("date")).agg(F.avg("price").alias("price"))


def protocol_daily_totals(
    events: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    cfg: ProtocolConfig = DEFAULT_CONFIG,
    start: dt.date = dt.date(2024, 6, 15),
    end: dt.date = dt.date(2024, 8, 14),
) -> DataFrame:
    """Protocol-wide open collateral and debt per token at every day's end, valued at the latest price."""
    ev = lending_event_rows(events, cfg)
    daily = signed_deltas(ev).groupBy("token", "date").agg(
        F.sum("collateral_delta").alias("dc"), F.sum("debt_delta").alias("dd")
    )
    w = Window.partitionBy("token").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        "token", "date",
        F.sum("dc").over(w).cast("decimal(38,0)").alias("collateral_total"),
        F.sum("dd").over(w).cast("decimal(38,0)").alias("debt_total"),
    )
    totals = fill_forward(running, "token", "date", ["collateral_total", "debt_total"], start, end, before=[0, 0])
    totals = totals.select(
        "token", "date",
        F.col("collateral_total").cast("decimal(38,0)").alias("collateral_total"),
        F.col("debt_total").cast("decimal(38,0)").alias("debt_total"),
    )
    priced = fill_forward(day_prices(prices), "token", "date", ["price"], start, end).withColumnRenamed("token", "pr_token").withColumnRenamed("date", "pr_date")
    dec = token_decimals(tokens)
    j = totals.join(priced, (totals["token"] == priced["pr_token"]) & (totals["date"] == priced["pr_date"]), "left")
    j = j.join(dec, j["token"] == dec["tk_addr"], "left")
    return j.select(
        "date", "token", "collateral_total", "debt_total", "price",
        (scale_by_decimals("collateral_total", "tk_decimals") * F.col("price")).alias("collateral_value"),
        (scale_by_decimals("debt_total", "tk_decimals") * F.col("price")).alias("debt_value"),
    )


def liquidation_events(events: DataFrame, pools: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Decoded liquidations with pool name, tokens, users, amounts and signed bad debt."""
    liq = lending_event_rows(events, cfg, [cfg.liquidation_selector])
    names = pool_names(pools)
    j = liq.join(names, liq["pool_address"] == names["pn_addr"], "left")
    return j.select(
        "transaction_hash", "event_index", "block_time",
        "from_address",
        "pool_address", "pool_name", "collateral_token", "debt_token", "user", "liquidator",
        "collateral_amount", "collateral_sign", "debt_amount", "bad_debt",
        F.coalesce(F.col("collateral_sign").isin(0, 1), F.lit(False)).alias("valid"),
    )


def liquidation_daily_summary(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily liquidation totals per pool and collateral token, valid sign flags only."""
    liq = lending_event_rows(events, cfg, [cfg.liquidation_selector]).where(F.col("collateral_sign").isin(0, 1))
    return liq.groupBy("date", "pool_address", "collateral_token").agg(
        F.count(F.lit(1)).alias("liquidations"),
        F.countDistinct("user").alias("users"),
        F.countDistinct("liquidator").alias("liquidators"),
        F.coalesce(F.sum("collateral_amount"), _zero()).cast("decimal(38,0)").alias("collateral_seized"),
        F.coalesce(F.sum("debt_amount"), _zero()).cast("decimal(38,0)").alias("debt_repaid"),
        F.coalesce(F.sum("bad_debt"), _zero()).cast("decimal(38,0)").alias("bad_debt"),
    )


def top_liquidators(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG, n: int = 10) -> DataFrame:
    """The ``n`` most active liquidators by liquidation events (a top-k report)."""
    liq = lending_event_rows(events, cfg, [cfg.liquidation_selector]).where(F.col("liquidator").isNotNull())
    per = liq.groupBy("liquidator").agg(
        F.count(F.lit(1)).alias("liquidations"),
        F.countDistinct("transaction_hash").alias("transactions"),
        F.countDistinct("user").alias("users"),
    )
    order = [F.col("liquidations").desc(), F.col("liquidator").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "liquidator", "liquidations", "transactions", "users",
    )


def bad_debt_by_pool(events: DataFrame, pools: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bad debt left by liquidations, per pool and debt token."""
    liq = lending_event_rows(events, cfg, [cfg.liquidation_selector])
    per = liq.groupBy("pool_address", "debt_token").agg(
        F.count(F.lit(1)).alias("liquidations"),
        F.count_if(F.col("bad_debt").isNotNull() & (F.col("bad_debt") != 0)).alias("with_bad_debt"),
        F.coalesce(F.sum("bad_debt"), _zero()).cast("decimal(38,0)").alias("bad_debt_total"),
        F.count_if(F.col("bad_debt").isNull()).alias("unknown_bad_debt"),
    )
    names = pool_names(pools)
    return per.join(names, per["pool_address"] == names["pn_addr"], "left").select(
        "pool_address", "debt_token", "pool_name", "liquidations", "with_bad_debt", "bad_debt_total", "unknown_bad_debt"
    )


def leverage_daily_activity(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily lever transactions, increase and decrease events, and lending events inside them."""
    lever = first_arrivals(
        filter_by_selector(events, cfg.lever_selectors).select(
            *EVENT_ID, "ingested_at", event_date("block_time").alias("date"), selector("keys").alias("selector")
        )
    )
    per_day = lever.groupBy("date").agg(
        F.countDistinct("transaction_hash").alias("lever_transactions"),
        F.count_if(F.col("selector") == F.lit(cfg.increase_lever_selector)).alias("increase_events"),
        F.count_if(F.col("selector") == F.lit(cfg.decrease_lever_selector)).alias("decrease_events"),
    )
    lever_tx = lever.select(F.col("date").alias("lv_date"), F.col("transaction_hash").alias("lv_hash")).distinct()
    pos = lending_event_rows(events, cfg).select("date", "transaction_hash")
    inside = pos.join(
        lever_tx, (pos["date"] == lever_tx["lv_date"]) & (pos["transaction_hash"] == lever_tx["lv_hash"]), "left_semi"
    ).groupBy(F.col("date").alias("in_date")).agg(F.count(F.lit(1)).alias("position_events"))
    j = per_day.join(inside, per_day["date"] == inside["in_date"], "left")
    return j.select(
        "date", "lever_transactions", "increase_events", "decrease_events",
        F.coalesce("position_events", F.lit(0)).cast("bigint").alias("position_events"),
    )


def accumulator_updates(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accumulator updates of the lending contracts, one row per event, with a value."""
    L = cfg.layout
    rows = protocol_events(events, cfg, [cfg.accumulator_selector]).select(
        *EVENT_ID,
        "ingested_at",
        "block_time",
        event_date("block_time").alias("date"),
        array_field("keys", L.accumulator_pool_key).alias("pool_address"),
        array_field("keys", L.accumulator_asset_key).alias("asset"),
        (uint256_to_double(array_field("data", L.accumulator_value)) / F.lit(1e18)).alias("value"),
    )
    return first_arrivals(rows).where(F.col("value").isNotNull())


def accumulator_daily_close(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily close, range and update count of the interest accumulator per pool and asset.

    The close is the largest value among the updates at the day's latest block time.
    """
    upd = accumulator_updates(events, cfg)
    return upd.groupBy("date", "pool_address", "asset").agg(
        F.count(F.lit(1)).alias("updates"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max_by("value", F.struct("block_time", "value")).alias("close_value"),
    )


def implied_interest_rates(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Annualised interest implied by accumulator growth between consecutive daily closes."""
    close = accumulator_daily_close(events, cfg).where(F.col("pool_address").isNotNull() & F.col("asset").isNotNull())
    w = Window.partitionBy("pool_address", "asset").orderBy("date")
    seq = close.select(
        "pool_address", "asset", "date", "close_value",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("close_value").over(w).alias("prev_close"),
    ).where(F.col("prev_date").isNotNull())
    ratio = F.try_divide(F.col("close_value"), F.col("prev_close"))
    gap = F.date_diff("date", "prev_date")
    return seq.select(
        "pool_address", "asset", "date", "prev_date",
        gap.cast("int").alias("gap_days"),
        (ratio - 1).alias("growth"),
        (F.pow(ratio, F.lit(365.0) / gap) - 1).alias("annual_rate"),
    )


def accumulator_match_counts(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, pool and asset: how many accumulator updates each position event meets in the balance join."""
    pe = position_events(events, cfg).groupBy("date", "pool_address", F.col("collateral_token").alias("asset")).agg(
        F.count(F.lit(1)).alias("position_events")
    )
    acc = accumulator_events(events, cfg).groupBy(
        F.col("date").alias("a_date"), F.col("pool_address").alias("a_pool"), F.col("asset").alias("a_asset")
    ).agg(F.count(F.lit(1)).alias("n"))
    j = pe.join(
        acc, (pe["date"] == acc["a_date"]) & (pe["pool_address"] == acc["a_pool"]) & (pe["asset"] == acc["a_asset"]), "left"
    )
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return j.select(
        "date", "pool_address", "asset", "position_events",
        n.alias("accumulator_events"),
        (F.col("position_events") * F.greatest(n, F.lit(1))).cast("bigint").alias("joined_rows"),
    )


def _lending_users(events: DataFrame, cfg: ProtocolConfig) -> DataFrame:
    rows = protocol_events(events, cfg, cfg.lending_selectors)
    return rows.select(
        event_date("block_time").alias("date"),
        "block_time",
        array_field("keys", cfg.layout.user_key).alias("user"),
        (selector("keys") == F.lit(cfg.liquidation_selector)).alias("is_liquidation"),
    ).where(F.col("user").isNotNull())


def daily_active_users(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact distinct lending users per day, and distinct liquidated users."""
    u = _lending_users(events, cfg)
    return u.groupBy("date").agg(
        F.countDistinct("user").alias("active_users"),
        F.countDistinct(F.when(F.col("is_liquidation"), F.col("user"))).alias("liquidated_users"),
    )


def new_users_daily(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Users whose first lending event falls on each day, with the running total.

    The running total is a window over the per-day counts (one row per day).
    """
    first = _lending_users(events, cfg).groupBy("user").agg(F.to_date(F.min("block_time")).alias("date"))
    per_day = first.groupBy("date").agg(F.count(F.lit(1)).alias("new_users"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("date", "new_users", F.sum("new_users").over(w).cast("bigint").alias("cumulative_users"))


def user_retention_weekly(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly cohort retention of lending users (weeks start on Monday)."""
    u = _lending_users(events, cfg)
    active = u.select("user", F.to_date(F.date_trunc("week", "block_time")).alias("week")).distinct()
    cohort = active.groupBy("user").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy(F.col("cohort_week").alias("c_week")).agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohort, "user")
    per = j.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    out = per.join(sizes, per["cohort_week"] == sizes["c_week"])
    return out.select(
        "cohort_week", "week_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def unpriced_token_report(events: DataFrame, prices: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tokens used on days without a same-day price, and whether any fallback price exists."""
    ev = lending_event_rows(events, cfg)
    used = (
        ev.select("date", *EVENT_ID, F.col("collateral_token").alias("token"))
        .unionByName(ev.select("date", *EVENT_ID, F.col("debt_token").alias("token")))
        .where(F.col("token").isNotNull())
        .distinct()
    )
    priced_days = broadcast_if_small(
        prices.select(F.col("day").alias("p_day"), F.col("contract_address").alias("p_token")).distinct()
    )
    missing = used.join(
        priced_days, (used["date"] == priced_days["p_day"]) & (used["token"] == priced_days["p_token"]), "left_anti"
    )
    per = missing.groupBy("date", "token").agg(F.count(F.lit(1)).alias("events"))
    any_price = broadcast_if_small(prices.select(F.col("contract_address").alias("ap_token")).distinct().withColumn("_p", F.lit(True)))
    j = per.join(any_price, per["token"] == any_price["ap_token"], "left")
    return j.select("date", "token", "events", F.coalesce("_p", F.lit(False)).alias("has_any_price"))


def pool_utilisation_daily(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pool and token: running collateral and debt at each active day's end, and their ratio.

    Deltas as in ``user_running_positions`` summed over all users of the pool
    (NULL pools and tokens dropped). ``utilisation`` is debt over collateral,
    NULL unless the collateral balance is positive. The window per (pool,
    token) holds one row per active day.
    """
    ev = lending_event_rows(events, cfg).where(F.col("pool_address").isNotNull())
    daily = signed_deltas(ev).groupBy("pool_address", "token", "date").agg(
        F.sum("collateral_delta").alias("c"), F.sum("debt_delta").alias("d")
    )
    w = Window.partitionBy("pool_address", "token").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        "pool_address", "token", "date",
        F.sum("c").over(w).cast("decimal(38,0)").alias("collateral_balance"),
        F.sum("d").over(w).cast("decimal(38,0)").alias("debt_balance"),
    )
    return running.withColumn(
        "utilisation",
        F.when(F.col("collateral_balance") > 0, F.col("debt_balance").cast("double") / F.col("collateral_balance").cast("double")),
    )
