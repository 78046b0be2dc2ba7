"""Decoding and enrichment of lending-protocol events, and the daily balances job.

Data flow of ``daily_user_balances``::

    chain_events -- lending slice (one filter, decoded once) --+
        +-- position and liquidation events ---+-- join on transaction hash --+
        +-- liquidators per transaction (count)+                              |
        +-- accumulators per day/pool/asset (count, weight, max) -------------+-- group by day, user, tokens
    chain_transactions -- sender per hash (inner) ----------------------------+
    token_prices -- same-day keys with row counts, newest row per token ------+  (broadcast after a size check)
    pools -- named listing rows per address (inner) --------------------------+  (broadcast after a size check)

Lever transactions only flag events (``is_multiply``) in the row-level
outputs; the balances do not depend on them.

The job reproduces a gross-flow definition: sign flags are decoded but not
applied, nothing accumulates across days, and every matching row of a joined
table multiplies an event (repeated transaction, price or pool rows, several
liquidators in a transaction, several accumulator updates on a day).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, ProtocolConfig
from ledgerflow.functions.words import (
    array_field,
    decode_signed,
    decode_uint256,
    event_date,
    on_or_after,
    scale_by_decimals,
    selector,
    uint256_to_double,
)
from ledgerflow.operators.filters import (
    attribute_user,
    filter_any_measure,
    filter_by_contract,
    filter_by_selector,
    filter_from_date,
    flag_liquidation,
    valid_liquidation,
)
from ledgerflow.operators.joins import (
    broadcast_if_small,
    flag_membership,
    join_accumulator,
    join_daily_price,
    join_liquidator,
    join_pool,
    join_price_fallback,
    join_sender,
    latest_per_key,
    semi_join_transactions,
)
from ledgerflow.session import work_dir

POSITION_EVENT_COLUMNS = [
    "date", "block_time", "transaction_hash", "pool_address", "collateral_token", "debt_token",
    "user_if_liquidate", "amount_deposited", "collateral_is_negative", "collateral_shares_delta",
    "amount_borrowed", "debt_is_negative", "nominal_debt_delta", "bad_debt", "is_multiply", "is_liquidate",
]


def protocol_events(events: DataFrame, cfg: ProtocolConfig, selectors) -> DataFrame:
    """Rows of the lending contracts carrying one of ``selectors``."""
    return filter_by_selector(filter_by_contract(events, cfg.lending_contracts), selectors)


def leverage_transactions(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct hashes of transactions with an IncreaseLever or DecreaseLever event.

    Any emitting contract and any date count.
    """
    return filter_by_selector(events, cfg.lever_selectors).select("transaction_hash").distinct()


def transaction_liquidators(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (transaction, liquidator) pairs of lending liquidations, any date.

    A missing liquidator (short ``keys``) is a NULL value of its own.
    """
    liq = protocol_events(events, cfg, [cfg.liquidation_selector])
    return liq.select(
        "transaction_hash", array_field("keys", cfg.layout.liquidator_key).alias("liquidator")
    ).distinct()


def position_events(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Decoded position-change and liquidation events from the start date on.

    Repeated log rows stay repeated. Amounts are unsigned 38-digit decimals
    (NULL for a missing, wrongly sized or too wide word); ``bad_debt`` is
    signed. ``is_multiply`` marks events whose transaction used leverage.
    """
    L = cfg.layout
    rows = filter_from_date(protocol_events(events, cfg, cfg.lending_selectors), "block_time", cfg.start_date)

    def amount(pos: int):
        return decode_uint256(array_field("data", pos))

    decoded = rows.select(
        event_date("block_time").alias("date"),
        "block_time",
        "transaction_hash",
        array_field("keys", L.pool_key).alias("pool_address"),
        array_field("keys", L.collateral_key).alias("collateral_token"),
        array_field("keys", L.debt_key).alias("debt_token"),
        array_field("keys", L.user_key).alias("user_if_liquidate"),
        amount(L.amount_deposited).alias("amount_deposited"),
        amount(L.collateral_sign).alias("collateral_is_negative"),
        amount(L.collateral_shares_delta).alias("collateral_shares_delta"),
        amount(L.amount_borrowed).alias("amount_borrowed"),
        amount(L.debt_sign).alias("debt_is_negative"),
        amount(L.nominal_debt_delta).alias("nominal_debt_delta"),
        decode_signed("data", L.bad_debt, L.bad_debt_sign).alias("bad_debt"),
        flag_liquidation(selector("keys"), cfg.liquidation_selector).alias("is_liquidate"),
    )
    flagged = flag_membership(decoded, leverage_transactions(events, cfg), "transaction_hash", "is_multiply")
    return flagged.select(*POSITION_EVENT_COLUMNS)


def accumulator_events(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per accumulator update of the lending contracts, any date, repeats kept.

    ``last_rate_accumulator`` is ``data[15] / 10^18`` as a double.
    """
    L = cfg.layout
    rows = protocol_events(events, cfg, [cfg.accumulator_selector])
    return rows.select(
        event_date("block_time").alias("date"),
        array_field("keys", L.accumulator_pool_key).alias("pool_address"),
        array_field("keys", L.accumulator_asset_key).alias("asset"),
        (uint256_to_double(array_field("data", L.accumulator_value)) / F.lit(1e18)).alias("last_rate_accumulator"),
    )


def latest_token_prices(prices: DataFrame) -> DataFrame:
    """The newest whole price row per token, the fallback for days without a price.

    Ties on the newest day are broken by symbol, price and decimals so the
    choice is repeatable; NULL prices are not skipped.
    """
    return latest_per_key(prices, ["contract_address"], "day", tiebreak=["symbol", "price", "decimals"]).select(
        "day", "contract_address", "symbol", "price", "decimals"
    )


def sender_transactions(transactions: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transaction rows from the start date on: hash and sender, repeats kept."""
    return filter_from_date(transactions, "block_time", cfg.start_date).select("transaction_hash", "sender_address")


def lending_transactions(events: DataFrame, transactions: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transaction rows from the start date on that contain a decoded position event.

    A semi join: each transaction row appears once however many events it has.
    """
    return semi_join_transactions(sender_transactions(transactions, cfg), position_events(events, cfg))


def enriched_lending_log(
    events: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    pools: DataFrame,
    cfg: ProtocolConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Row-level lending log before filtering and aggregation.

    One row per combination of a position event with each transaction row of
    its hash (required), each same-day price row of either token, each pool
    row, each distinct liquidator of its transaction and each accumulator
    update of its day, pool and collateral token (all optional). Symbol, price
    and decimals fall back, field by field, to the token's newest price row.
    """
    latest = broadcast_if_small(latest_token_prices(prices))
    priced = broadcast_if_small(prices)
    j = join_sender(position_events(events, cfg), sender_transactions(transactions, cfg))
    j = join_liquidator(j, transaction_liquidators(events, cfg))
    j = join_price_fallback(join_daily_price(j, priced, "collateral_token", "c"), latest, "collateral_token", "c")
    j = join_price_fallback(join_daily_price(j, priced, "debt_token", "d"), latest, "debt_token", "d")
    j = join_pool(j, broadcast_if_small(pools))
    # One row here can meet thousands of accumulator updates, so all other columns are finished first.
    log = j.select(
        "date",
        "block_time",
        "transaction_hash",
        "collateral_token",
        F.col("c_symbol").alias("collateral_token_symbol"),
        F.col("c_price").alias("collateral_token_price"),
        F.col("c_decimals").alias("collateral_token_decimals"),
        "debt_token",
        F.col("d_symbol").alias("debt_token_symbol"),
        F.col("d_price").alias("debt_token_price"),
        F.col("d_decimals").alias("debt_token_decimals"),
        "amount_deposited",
        scale_by_decimals("amount_deposited", "c_decimals").alias("amount_deposited_adjusted"),
        "collateral_shares_delta",
        "amount_borrowed",
        scale_by_decimals("amount_borrowed", "d_decimals").alias("amount_borrowed_adjusted"),
        "nominal_debt_delta",
        "bad_debt",
        attribute_user(F.col("is_liquidate"), F.col("sender_address"), F.col("user_if_liquidate")).alias("user"),
        "pool_address",
        "pool",
        "pool_owner",
        "is_multiply",
        "is_liquidate",
        "collateral_is_negative",
        "liquidator",
    )
    return join_accumulator(log, accumulator_events(events, cfg))


def lending_slice(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows of the log the balance job reads, decoded into narrow columns.

    Position changes, liquidations and accumulator updates of the lending
    contracts, from any date, repeats kept.
    One filter over the log feeds every branch of the job, and the slice is
    small enough to store once when it is read repeatedly.
    """
    L = cfg.layout
    sel = selector("keys")
    rows = protocol_events(events, cfg, cfg.protocol_selectors)

    def amount(pos: int):
        return decode_uint256(array_field("data", pos))

    return rows.select(
        F.when(sel == F.lit(cfg.accumulator_selector), F.lit("accumulator"))
        .when(sel == F.lit(cfg.liquidation_selector), F.lit("liquidation"))
        .otherwise(F.lit("position"))
        .alias("kind"),
        "transaction_hash",
        "from_address",
        "ingested_at",
        "block_time",
        event_date("block_time").alias("date"),
        array_field("keys", L.pool_key).alias("pool_address"),
        array_field("keys", L.collateral_key).alias("collateral_token"),
        array_field("keys", L.debt_key).alias("debt_token"),
        array_field("keys", L.user_key).alias("user_if_liquidate"),
        array_field("keys", L.liquidator_key).alias("liquidator"),
        amount(L.amount_deposited).alias("amount_deposited"),
        amount(L.collateral_sign).alias("collateral_is_negative"),
        amount(L.collateral_shares_delta).alias("collateral_shares_delta"),
        amount(L.amount_borrowed).alias("amount_borrowed"),
        amount(L.nominal_debt_delta).alias("nominal_debt_delta"),
        (uint256_to_double(array_field("data", L.accumulator_value)) / F.lit(1e18)).alias("last_rate_accumulator"),
    )


@dataclass(frozen=True)
class BalanceDimensions:
    """The small sides of the balance job, reduced and size-checked once."""

    named_pools: DataFrame
    price_keys: DataFrame
    latest: DataFrame


def balance_dimensions(prices: DataFrame, pools: DataFrame) -> BalanceDimensions:
    """Named pool rows per address, same-day price keys with row counts, newest price per token."""
    named_pools = broadcast_if_small(
        pools.where(F.col("name").isNotNull()).groupBy(F.col("contract_address").alias("p_addr")).agg(
            F.count(F.lit(1)).alias("pool_rows")
        )
    )
    price_keys = broadcast_if_small(
        prices.groupBy("day", "contract_address", "symbol", "decimals").agg(F.count(F.lit(1)).alias("rows"))
    )
    latest = broadcast_if_small(latest_token_prices(prices).select("contract_address", "symbol", "decimals"))
    return BalanceDimensions(named_pools, price_keys, latest)


def accumulator_factors(slice_: DataFrame) -> DataFrame:
    """Accumulator updates reduced to one row per (date, pool, asset).

    ``acc_rows`` is the number of updates, ``acc_weight`` the sum of the
    accumulators (NULL counted as 1) and ``acc_max`` the largest. Joining this
    single row gives the same sums as joining every update, without the
    events x updates fan-out.
    """
    acc = slice_.where(F.col("kind") == "accumulator")
    return acc.groupBy(
        F.col("date").alias("a_date"), F.col("pool_address").alias("a_pool"), F.col("collateral_token").alias("a_asset")
    ).agg(
        F.count(F.lit(1)).alias("acc_rows"),
        F.sum(F.coalesce(F.col("last_rate_accumulator"), F.lit(1.0))).alias("acc_weight"),
        F.max("last_rate_accumulator").alias("acc_max"),
    )


def daily_balances_from_slice(
    slice_: DataFrame, senders: DataFrame, dims: BalanceDimensions, cfg: ProtocolConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The daily balances of a decoded lending slice and transaction senders (see ``daily_user_balances``)."""
    is_liq = (F.col("kind") == "liquidation").cast("int")
    pe = slice_.where(F.col("kind").isin("position", "liquidation") & on_or_after("block_time", cfg.start_date))
    pe = pe.withColumn("is_liquidate", is_liq).where(
        valid_liquidation(F.col("is_liquidate"), F.col("collateral_is_negative"))
    )
    liq = (
        slice_.where(F.col("kind") == "liquidation")
        .select("transaction_hash", "liquidator")
        .distinct()
        .groupBy(F.col("transaction_hash").alias("l_hash"))
        .agg(F.count(F.lit(1)).alias("liq_rows"))
    )
    acc = accumulator_factors(slice_)
    named_pools, price_keys, latest = dims.named_pools, dims.price_keys, dims.latest

    def same_day(prefix: str) -> DataFrame:
        return price_keys.select(
            F.col("day").alias(f"{prefix}_day"),
            F.col("contract_address").alias(f"{prefix}_addr"),
            F.col("symbol").alias(f"{prefix}_symbol"),
            F.col("decimals").alias(f"{prefix}_decimals"),
            F.col("rows").alias(f"{prefix}_rows"),
        )

    def newest(prefix: str) -> DataFrame:
        return latest.select(
            F.col("contract_address").alias(f"{prefix}_last_addr"),
            F.col("symbol").alias(f"{prefix}_last_symbol"),
            F.col("decimals").alias(f"{prefix}_last_decimals"),
        )

    c_day, c_last, d_day, d_last = same_day("c"), newest("c"), same_day("d"), newest("d")
    j = pe.join(named_pools, pe["pool_address"] == named_pools["p_addr"], "inner")
    j = j.join(senders, "transaction_hash", "inner")
    j = j.join(liq, j["transaction_hash"] == liq["l_hash"], "left")
    j = j.join(c_day, (j["date"] == c_day["c_day"]) & (j["collateral_token"] == c_day["c_addr"]), "left")
    j = j.join(c_last, j["collateral_token"] == c_last["c_last_addr"], "left")
    j = j.join(d_day, (j["date"] == d_day["d_day"]) & (j["debt_token"] == d_day["d_addr"]), "left")
    j = j.join(d_last, j["debt_token"] == d_last["d_last_addr"], "left")
    j = j.join(
        acc,
        (j["date"] == acc["a_date"]) & (j["pool_address"] == acc["a_pool"]) & (j["collateral_token"] == acc["a_asset"]),
        "left",
    )
    multiplicity = (
        F.col("pool_rows")
        * F.coalesce("liq_rows", F.lit(1))
        * F.coalesce("c_rows", F.lit(1))
        * F.coalesce("d_rows", F.lit(1))
    )
    weight = F.coalesce("acc_weight", F.lit(1.0)) * multiplicity
    copies = (F.coalesce("acc_rows", F.lit(1)) * multiplicity).cast("decimal(20,0)")
    rows = j.select(
        "date",
        attribute_user(F.col("is_liquidate"), F.col("sender_address"), F.col("user_if_liquidate")).alias("user"),
        F.col("collateral_token").alias("asset"),
        F.coalesce("c_symbol", "c_last_symbol").alias("asset_symbol"),
        F.coalesce("c_decimals", "c_last_decimals").alias("asset_decimals"),
        F.col("debt_token").alias("debt_asset"),
        F.coalesce("d_symbol", "d_last_symbol").alias("debt_asset_symbol"),
        F.coalesce("d_decimals", "d_last_decimals").alias("debt_decimals"),
        (F.col("collateral_shares_delta").cast("double") * weight).alias("supplied_w"),
        (F.col("nominal_debt_delta").cast("double") * weight).alias("borrowed_w"),
        (F.col("amount_deposited") * copies).cast("decimal(38,0)").alias("deposit_raw"),
        (F.col("amount_borrowed") * copies).cast("decimal(38,0)").alias("borrow_raw"),
        F.col("acc_max"),
    )
    keys = ["date", "user", "asset", "asset_symbol", "asset_decimals", "debt_asset", "debt_asset_symbol", "debt_decimals"]
    agg = rows.groupBy(*keys).agg(
        F.sum("supplied_w").alias("total_supplied_adjusted"),
        F.sum("deposit_raw").alias("raw_amount_deposit"),
        F.max("acc_max").alias("latest_accumulator"),
        F.sum("borrowed_w").alias("total_borrowed_adjusted"),
        F.sum("borrow_raw").alias("raw_amount_borrowed"),
    )
    agg = filter_any_measure(agg, ["total_supplied_adjusted", "total_borrowed_adjusted"])
    return agg.select(
        "date",
        "user",
        "asset",
        "asset_symbol",
        "asset_decimals",
        "total_supplied_adjusted",
        F.col("raw_amount_deposit").cast("decimal(38,0)").alias("raw_amount_deposit"),
        (F.col("raw_amount_deposit").cast("double") / F.pow(F.lit(10.0), F.col("asset_decimals"))).alias(
            "adjusted_amount_deposit"
        ),
        "latest_accumulator",
        "debt_asset",
        "debt_asset_symbol",
        "debt_decimals",
        "total_borrowed_adjusted",
        F.col("raw_amount_borrowed").cast("decimal(38,0)").alias("raw_amount_borrowed"),
        (F.col("raw_amount_borrowed").cast("double") / F.pow(F.lit(10.0), F.col("debt_decimals"))).alias(
            "adjusted_amount_borrowed"
        ),
    )


def daily_user_balances(
    events: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    pools: DataFrame,
    cfg: ProtocolConfig = DEFAULT_CONFIG,
    store_slice: bool = False,
) -> DataFrame:
    """Daily gross deposit and borrow sums per user and token pair.

    Equal to grouping the row-level ``enriched_lending_log`` (restricted to
    named pools and valid liquidations) by date, user and both tokens with
    their symbols and decimals. Instead of materialising every combination,
    each optional side is first reduced to one row per join key carrying its
    row count (and, for accumulators, the weight sum and maximum), and each
    event row contributes its values times those multiplicities. Plain sums
    are summed as integers and divided by ``10^decimals`` once per group.

    The position, liquidator and accumulator branches each filter the log.
    With ``store_slice`` the lending slice is decoded once and kept as Parquet
    in the shared checkpoint folder, so the log is scanned once instead of
    three times (worth it when the log is much larger than the slice).
    """
    slice_ = lending_slice(events, cfg)
    if store_slice:
        path = work_dir(events.sparkSession, "lending-slice")
        slice_.write.parquet(path)
        slice_ = events.sparkSession.read.schema(slice_.schema).parquet(path)
    return daily_balances_from_slice(slice_, sender_transactions(transactions, cfg), balance_dimensions(prices, pools), cfg)
