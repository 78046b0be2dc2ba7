"""Token transfers: decoding both event layouts, volumes, net flows and address clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, ProtocolConfig
from ledgerflow.functions.words import array_field, decode_uint256, event_date, length_or_zero, scale_by_decimals
from ledgerflow.operators.events import first_arrivals
from ledgerflow.operators.filters import filter_by_selector
from ledgerflow.operators.graph import chain_ends, connected_components, earliest_arrivals
from ledgerflow.plans.activity import lending_event_rows, token_decimals



def _zero():
    return F.lit(0).cast("decimal(38,0)")


def wide_amount(low, high):
    """``low + high * 2^128`` from two unsigned words; NULL unless it fits 38 digits.

    Any non-zero high word already exceeds 10^38 - 1, so the sum fits exactly
    when the high word is zero and the low word fits.
    """
    return F.when(decode_uint256(high) == 0, decode_uint256(low))


def decode_transfers(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transfer events of any contract, decoded; repeated log rows stay repeated.

    Indexed layout (3 keys): ``from, to = keys[2..3]``, ``low, high = data[1..2]``.
    Flat layout (1 key): ``from, to, low, high = data[1..4]``. Other key
    lengths give NULL parties and amount.
    """
    rows = filter_by_selector(events, [cfg.transfer_selector])
    nkeys = length_or_zero("keys")
    indexed, flat = nkeys == 3, nkeys == 1

    def pick(indexed_value, flat_value):
        return F.when(indexed, indexed_value).when(flat, flat_value)

    return rows.select(
        "block_time",
        "transaction_hash",
        "event_index",
        "ingested_at",
        "from_address",
        pick(array_field("keys", 2), array_field("data", 1)).alias("from"),
        pick(array_field("keys", 3), array_field("data", 2)).alias("to"),
        pick(
            wide_amount(array_field("data", 1), array_field("data", 2)),
            wide_amount(array_field("data", 3), array_field("data", 4)),
        ).alias("raw_amount"),
    )


def unique_transfers(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Decoded transfers, one row per event (first arrival)."""
    return first_arrivals(decode_transfers(events, cfg))


def with_token_amount(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    dec = token_decimals(tokens)
    j = transfers.join(dec, transfers["from_address"] == dec["tk_addr"], "left")
    return j.withColumn("amount", scale_by_decimals("raw_amount", "tk_decimals")).drop("tk_addr", "tk_decimals")


def transfer_daily_volume(events: DataFrame, tokens: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily transfer counts, volume and distinct senders per token contract; a volume beyond 38 digits is NULL."""
    t = unique_transfers(events, cfg)
    daily = t.groupBy(event_date("block_time").alias("date"), F.col("from_address").alias("token")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count("raw_amount").alias("amount_known"),
        F.when(F.count("raw_amount") == 0, _zero()).otherwise(F.try_sum("raw_amount")).try_cast("decimal(38,0)").alias("raw_volume"),
        F.countDistinct("from").alias("senders"),
    )
    dec = token_decimals(tokens)
    j = daily.join(dec, daily["token"] == dec["tk_addr"], "left")
    return j.select(
        "date", "token", "transfers", "amount_known", "raw_volume", "senders",
        scale_by_decimals("raw_volume", "tk_decimals").alias("volume_units"),
    )


def address_net_token_flows(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per address and token: received, sent, net flow and transfers involved.

    A self-transfer appears once, as both sent and received. Totals beyond 38
    digits are NULL.
    """
    t = unique_transfers(events, cfg).where(
        F.col("from").isNotNull() & F.col("to").isNotNull() & F.col("raw_amount").isNotNull()
    )
    self_transfer = F.col("from") == F.col("to")
    sender_side = t.select(
        F.col("from").alias("address"),
        F.col("from_address").alias("token"),
        F.when(self_transfer, F.col("raw_amount")).otherwise(_zero()).alias("received"),
        F.col("raw_amount").alias("sent"),
    )
    receiver_side = t.where(~self_transfer).select(
        F.col("to").alias("address"), F.col("from_address").alias("token"), F.col("raw_amount").alias("received"), _zero().alias("sent")
    )
    both = sender_side.unionByName(receiver_side)
    agg = both.groupBy("address", "token").agg(
        F.try_sum("received").try_cast("decimal(38,0)").alias("received"),
        F.try_sum("sent").try_cast("decimal(38,0)").alias("sent"),
        F.count(F.lit(1)).alias("transfers"),
    )
    return agg.select(
        "address", "token", "received", "sent",
        F.try_subtract("received", "sent").try_cast("decimal(38,0)").alias("net"),
        "transfers",
    )


def with_group_size(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add the number of rows that share a ``group`` as the column ``name``. ``rows`` is read several times.

    Groups above a thousandth of all rows, fewer than 1000, get their size by
    broadcast, so a giant group is not shuffled into one task.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias(name))
    large = F.col(name) * 1000 > rows.count()
    giants = F.broadcast(sizes.where(large))
    return rows.join(giants, group).unionByName(rows.join(giants, group, "left_anti").join(sizes.where(~large), group))


def transfer_graph_components(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clusters of addresses connected by transfers: smallest member and size per address."""
    t = decode_transfers(events, cfg).where(F.col("from").isNotNull() & F.col("to").isNotNull())
    edges = t.select(F.col("from").alias("src"), F.col("to").alias("dst"))
    return with_group_size(connected_components(edges), "component", "component_size").select("address", "component", "component_size")


def money_moves(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transfers of any token that move a known amount between two known addresses: ``src, dst, at``; repeated log rows stay repeated."""
    moved = F.col("from").isNotNull() & F.col("to").isNotNull() & (F.col("raw_amount") > 0)
    return decode_transfers(events, cfg).where(moved).select(F.col("from").alias("src"), F.col("to").alias("dst"), F.col("block_time").alias("at"))


def bad_debt_money_trace(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every address that money of users liquidated with bad debt could have reached since, and when it first could.

    Money leaves such a user from the first of these liquidations on, and every
    further transfer is later than the one before it. ``direct`` tells whether one
    transfer was enough.
    """
    liquidated = lending_event_rows(events, cfg, [cfg.liquidation_selector]).where(F.col("user").isNotNull() & (F.col("bad_debt") != 0))
    sources = liquidated.groupBy(F.col("user").alias("node")).agg(F.min("block_time").alias("start"))
    found = earliest_arrivals(money_moves(events, cfg), sources)
    return found.select(F.col("node").alias("address"), F.col("arrived").alias("first_reached"), "direct")


def funding_origins(events: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trace every address back, from first funder to first funder, to the account its money came from.

    The first transfer to an address is its first funding (of several at that
    time, the one from the smallest sender). An address that nothing is sent to,
    or that sends something no later than that, is an origin. ``family_size``
    counts the addresses with the same origin, which may have one owner.
    """
    moves = money_moves(events, cfg).where(F.col("src") != F.col("dst"))
    received = moves.select(F.col("dst").alias("node"), F.struct("at", "src").alias("funding"), F.lit(None).cast("timestamp_ntz").alias("sent_at"))
    sent = moves.select(F.col("src").alias("node"), F.col("at").alias("sent_at"))
    firsts = received.unionByName(sent, allowMissingColumns=True).groupBy("node").agg(F.min("funding").alias("funding"), F.min("sent_at").alias("sent_at"))
    funding = F.when(F.col("sent_at").isNull() | (F.col("sent_at") > F.col("funding.at")), F.col("funding"))
    traced = chain_ends(firsts.select("node", funding["src"].alias("parent"), funding["at"].alias("funded_at")))
    return with_group_size(traced, "root", "family_size").select(
        F.col("node").alias("address"), F.col("parent").alias("funder"), "funded_at", F.col("root").alias("origin"), "steps", "family_size"
    )
