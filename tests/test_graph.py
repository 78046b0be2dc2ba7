"""Connected components equal a brute-force union-find, and earliest arrivals a plain search, on random small graphs."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators.graph import connected_components, earliest_arrivals, jump_labels
from ledgerflow.operators.joins import as_of_join


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_components_match_union_find(spark, edges):
    as_bytes = [(bytes([a]), bytes([b])) for a, b in edges]
    df = spark.createDataFrame(as_bytes, "src binary, dst binary")
    got = {bytes(r.address): bytes(r.component) for r in connected_components(df).collect()}
    assert got == union_find(as_bytes)


def test_long_chain_converges(spark):
    edges = [(i.to_bytes(2, "big"), (i + 1).to_bytes(2, "big")) for i in range(200)]
    got = connected_components(spark.createDataFrame(edges, "src binary, dst binary")).collect()
    assert {bytes(r.component) for r in got} == {(0).to_bytes(2, "big")} and len(got) == 201


def test_label_of_a_giant_component_is_split(spark):
    settings_ = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings_}
    try:
        for k, v in settings_.items():
            spark.conf.set(k, v)
        nodes = spark.range(1, 100_000, 1, 8).selectExpr("id as node", "if(id % 10 = 0, id, 7) as label")
        # As in the rounds of the loop, the labels come out of a grouping by node.
        jumped = jump_labels(nodes.groupBy("node").agg({"label": "min"}).toDF("node", "label"))
        assert jumped.where("label = 7").count() == 90_000
        jumped.collect()
        assert "skew=true" in jumped._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_earliest_arrivals_equal_a_plain_search(spark):
    """Random made-up graphs with cycles, self-loops, repeated edges and equal times, and one long chain."""
    draw = random.Random(6)
    edges = [(f"n{draw.randrange(30)}", f"n{draw.randrange(30)}", draw.randrange(40)) for _ in range(110)]
    edges += edges[:9] + [(f"c{i}", f"c{i + 1}", 100 + i) for i in range(12)] + [("c3", "c5", 103), ("c3", "c9", 102), (None, "n1", 3), ("n2", None, 3)]
    sources = {"n0": 20, "n1": 5, "c0": 100, "absent": 1}
    arrived: dict[str, int] = {}
    for src, dst, at in sorted((e for e in edges if None not in e), key=lambda e: e[2]):
        if at >= sources.get(src, 10**9) or arrived.get(src, 10**9) < at:
            arrived.setdefault(dst, at)
    direct = {dst for src, dst, at in edges if src in sources and at >= sources[src]}
    found = earliest_arrivals(spark.createDataFrame(edges, "src string, dst string, at int"), spark.createDataFrame(list(sources.items()), "node string, start int"))
    assert {tuple(r) for r in found.collect()} == {(node, at, node in direct) for node, at in arrived.items()}
    assert len(arrived) > 20


def test_as_of_join_takes_the_latest_earlier_row(spark):
    left = spark.createDataFrame([("a", 1), ("a", 5), ("a", 5), ("a", 9), ("b", 4), (None, 4)], "k string, at int")
    right = spark.createDataFrame([("a", 2, "x"), ("a", 5, None), ("a", 8, "z"), ("b", 5, "y"), (None, 1, "n")], "k string, at int, v string")
    found = as_of_join(left, right, "at", ["v"], ["k"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("a", 1, None), ("a", 5, None), ("a", 5, None), ("a", 9, "z"), ("b", 4, None), (None, 4, "n")], key=str)
