"""Exact quantiles, summary statistics and column profiles against numpy and pandas."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators.profile import describe_numeric, exact_quantiles, profile_columns, preview


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=60))
def test_describe_matches_numpy(spark, values):
    df = spark.createDataFrame([(v, None if v is None else v / 3) for v in values], "a int, b double").repartition(4)
    out = {r.column_name: r for r in describe_numeric(df).collect()}
    for col, scale in (("a", 1), ("b", 3)):
        present = np.array([v / scale for v in values if v is not None], dtype=float)
        r = out[col]
        assert r["count"] == len(present)
        if len(present) == 0:
            assert r.mean is None and r.p50 is None
            continue
        assert np.isclose(r.mean, present.mean())
        assert np.isclose(r.min, present.min()) and np.isclose(r.max, present.max())
        for q, got in ((25, r.p25), (50, r.p50), (75, r.p75)):
            assert np.isclose(got, np.percentile(present, q))
        if len(present) < 2:
            assert r.std is None
        else:
            assert np.isclose(r.std, present.std(ddof=1))


def test_quantiles_across_many_partitions(spark):
    df = spark.range(0, 10001).selectExpr("'x' AS column_name", "CAST(id AS DOUBLE) AS value").repartition(16)
    got = {r.q: r.value for r in exact_quantiles(df, [0.0, 0.333, 0.5, 1.0]).collect()}
    assert got == {0.0: 0.0, 0.333: 3330.0, 0.5: 5000.0, 1.0: 10000.0}


def test_profile_and_preview(spark):
    df = spark.createDataFrame([(1, None, "x"), (None, 2.5, None), (3, 1.0, "y")], "a int, b double, c string")
    prof = {r.column_name: r for r in profile_columns(df).collect()}
    assert prof["a"].position == 1 and prof["a"].data_type == "int" and prof["a"].non_null_count == 2
    assert prof["c"].row_count == 3
    assert [r.a for r in preview(df, 2, ["a"]).collect()] == [None, 1]
