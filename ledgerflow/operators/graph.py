"""Graph searches as iterated DataFrame joins: connected components, ends of chains and earliest arrivals.

Connected components use min-label propagation with pointer jumping: each round every node takes the
smallest label among itself and its neighbours, then jumps to its label's
label. Labels only decrease, so the loop ends when a round changes nothing.
Each round's labels are checkpointed to the shared checkpoint folder, which
keeps the plan short and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def jump_labels(labels: DataFrame) -> DataFrame:
    """Replace every node's label by its label's label (``node, label``), which is never larger.

    A giant component's label sits on a large part of the rows. The second,
    derived join key makes Spark shuffle both sides for this join, which lets
    adaptive execution split such a label over many tasks.
    """
    parent = labels.select(F.col("node").alias("p"), F.col("label").alias("pl")).where(F.col("p") != F.col("pl"))
    same = (labels["label"] == parent["p"]) & (F.xxhash64(labels["label"]) == F.xxhash64(parent["p"]))
    return labels.join(parent, same, "left").select("node", F.coalesce("pl", "label").alias("label"))


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` (any orderable type; binary
    compares byte by byte, unsigned). Self-loops add the node only. Returns
    ``address, component``. Rounds run until no label changes (labels only
    decrease, so this always ends); ``max_rounds`` optionally bounds them and
    raises if the bound is reached first.
    """
    pairs = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = (
        pairs.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    ).checkpoint(eager=True)
    nodes = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node"))).distinct()
    labels = nodes.join(
        both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m")), "node", "left"
    ).select("node", F.least("node", F.coalesce("m", "node")).alias("label")).checkpoint(eager=True)

    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        rounds += 1
        neighbour_min = (
            both.join(labels.select(F.col("node").alias("v"), F.col("label").alias("vl")), "v")
            .groupBy(F.col("u").alias("node"))
            .agg(F.min("vl").alias("nl"))
        )
        step = labels.join(neighbour_min, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = jump_labels(step).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.limit(1).count() == 0:
            break
    return labels.select(F.col("node").alias("address"), F.col("label").alias("component"))


def chain_ends(nodes: DataFrame) -> DataFrame:
    """Where each node's chain of parents ends, and how many steps that takes.

    ``nodes`` has unique ``node`` and its ``parent``, NULL where a chain ends.
    Every parent must be a node, and the chains must not form circles. Returns
    ``nodes`` with ``root`` and ``steps``.

    Each round a node jumps as far again as it has come, so a chain of a million
    steps takes some twenty rounds. As in ``jump_labels``, a second key lets
    adaptive execution split the rows below a node with very many others.
    """
    begun = nodes.select("*", F.coalesce("parent", "node").alias("root"), F.col("parent").isNotNull().cast("int").alias("steps"), F.lit(True).alias("_moved"))
    reached = begun.checkpoint(eager=True)
    while True:
        on_way = reached.where(F.col("steps") > 0).select(F.col("node").alias("_at"), F.col("root").alias("_next"), F.col("steps").alias("_more"))
        same = (reached["root"] == on_way["_at"]) & (F.xxhash64(reached["root"]) == F.xxhash64(on_way["_at"]))
        reached = reached.join(on_way, same, "left").select(
            *nodes.columns, F.coalesce("_next", "root").alias("root"), (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps"),
            F.col("_next").isNotNull().alias("_moved"),
        ).checkpoint(eager=True)
        if reached.where("_moved").isEmpty():
            return reached.drop("_moved")


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """When something that leaves the sources can first reach each node along timed, directed edges.

    ``edges`` has ``src``, ``dst`` and ``at``; ``sources`` has unique ``node``
    and ``start``. A path leaves a source by an edge at or after its start, and
    every further edge is strictly later than the one before. Returns ``node``,
    ``arrived`` (the earliest time at which a path ends there) and ``direct``
    (whether a single edge is such a path), without the nodes that no path reaches.

    Each round follows only the edges that an earlier arrival has newly opened,
    so every edge is followed once in all, and the search ends when no arrival
    gets earlier. A round's arrivals are checkpointed.
    """
    edges = edges.select("src", "dst", "at").dropna().distinct().checkpoint(eager=True)
    nothing = F.lit(None).cast(edges.schema["at"].dataType)
    state = sources.select("node", "start", nothing.alias("arrived"), nothing.alias("before"), F.lit(False).alias("direct"))
    holds = lambda condition: F.coalesce(condition, F.lit(False))
    from_start = holds(F.col("at") >= F.col("start"))
    opened, first = from_start, True
    frontier = state
    while True:
        reached = (
            edges.join(frontier, edges["src"] == frontier["node"]).where(opened)
            .groupBy(F.col("dst").alias("to")).agg(F.min("at").alias("found"))
        )
        state = state.join(reached, F.col("node") == F.col("to"), "full_outer").select(
            F.coalesce("node", "to").alias("node"), "start", F.least("arrived", "found").alias("arrived"), F.col("arrived").alias("before"),
            (F.col("found").isNotNull() if first else holds(F.col("direct"))).alias("direct"),
        ).checkpoint(eager=True)
        frontier = state.where(F.col("arrived").isNotNull() & ~holds(F.col("arrived") == F.col("before")))
        if frontier.isEmpty():
            return state.where(F.col("arrived").isNotNull()).select("node", "arrived", "direct")
        opened, first = (F.col("at") > F.col("arrived")) & ~holds(F.col("at") > F.col("before")) & ~from_start, False
