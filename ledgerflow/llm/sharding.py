"""Sharding by a hierarchical weighted hash tree.

Shards are the leaves of a tree of regions and racks. A row descends from the
root: at every node each child draws ``-ln(u) / weight`` with ``u`` hashed from
the row's key and the child's name, and the smallest draw wins. A child is
chosen in proportion to its weight, and changing a weight moves rows only
between that child and its siblings. New shards join as a region of their own,
so growth moves rows only into the new shard.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus, stored

#: region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> Tree:
    """A tree whose shards all have weight 1, numbered from 0."""
    return {
        f"region{r}": {
            f"rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own."""
    return {**tree, f"region-of-{shard}": {"rack0": {shard: weight}}}


def _weight(node: object) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _descend(key: Column, node: Mapping, path: str = "") -> Column:
    """The shard that ``key`` reaches below ``node``."""
    children = [(child, sub) for child, sub in node.items() if _weight(sub) > 0]
    if not children:
        raise ValueError("a tree needs a shard of positive weight")
    draws = []
    for child, _ in children:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{child}")), 11)
        draws.append(-F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(_weight(node[child])))
    leaves = [
        _descend(key, sub, f"{path}/{child}") if isinstance(sub, Mapping) else F.lit(int(child))
        for child, sub in children
    ]
    if len(children) == 1:
        return leaves[0]
    ranked = F.least(*[F.struct(d.alias("draw"), F.lit(i).alias("child")) for i, d in enumerate(draws)])
    chosen = ranked["child"]
    return reduce(lambda rest, i: F.when(chosen == i, leaves[i]).otherwise(rest), range(len(leaves) - 1), leaves[-1])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each key: it depends on the key and the tree alone. A null key is a key like any other."""
    return _descend(key, tree)


def sharded(docs: DataFrame, tree: Tree, larger: Tree | None = None) -> DataFrame:
    """Place every row of ``docs`` (``doc_id``, ``text``) into a shard of ``tree``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (``key``: key and tree decide), ``shard``, ``slot``
    (the row's rank by ``doc_id`` in its shard, from 0 without gaps) and
    ``grown_shard`` (the shard in the tree ``larger``; null without one). Null
    texts count as empty; repeated ids get a slot each.

    Ranks come from a range partitioning by ``doc_id``: each partition numbers
    its own rows, and the counts of the partitions before it are added, so no
    shard has to pass through one task.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        (shard_of(F.col("doc_id"), larger) if larger else F.lit(None).cast("int")).alias("grown_shard"),
    )
    spread = F.xxhash64("text_crc32", "size")
    ordered = stored(
        stored(rows, "shard-rows").repartitionByRange("doc_id", spread)
        .withColumn("_part", F.spark_partition_id())
        .sortWithinPartitions("doc_id", spread)
        .withColumn("_row", F.monotonically_increasing_id()),
        "shard-order",
    )
    counts = ordered.groupBy("_part", "shard").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part", "shard").orderBy("_row")
    return (
        ordered.withColumn("_rank", F.row_number().over(inside))
        .join(offsets, ["_part", "shard"])
        .select(
            "doc_id", "size", "text_crc32", "law", "shard",
            (F.col("_before") + F.col("_rank") - 1).cast("long").alias("slot"), "grown_shard",
        )
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 16 shards, and where they go when a 17th joins."""
    tree = even_tree()
    return sharded(read_corpus(spark, folder, "documents"), tree, grown(tree, 16))
