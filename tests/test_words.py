"""Decoder properties: the Spark word decoder equals Python's integer decoding."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.words import decode_signed, decode_uint256, net_position, to_fixed18, uint256_to_double, word_status

LIMIT = 10**38 - 1


def _expected(word: bytes | None):
    if word is None or len(word) != 32:
        return None
    v = int.from_bytes(word, "big")
    return Decimal(v) if v <= LIMIT else None


def test_decode_edge_values(spark):
    values = [0, 2**64 - 1, 2**64, LIMIT, 10**38, 2**128, 2**256 - 1]
    rows = [(v.to_bytes(32, "big"),) for v in values] + [(None,), (b"\x00" * 33,), (b"\x01" * 31,)]
    df = spark.createDataFrame(rows, "w binary")
    got = [r[0] for r in df.select(decode_uint256("w")).collect()]
    assert got == [_expected(r[0]) for r in rows]
    status = [r[0] for r in df.select(word_status("w")).collect()]
    assert status == ["ok"] * 4 + ["overflow"] * 3 + [None, "bad_length", "bad_length"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=20))
def test_decode_matches_python(spark, values):
    rows = [(v.to_bytes(32, "big"),) for v in values]
    df = spark.createDataFrame(rows, "w binary")
    got = df.select(decode_uint256("w").alias("d"), uint256_to_double("w").alias("f")).collect()
    for (w,), r in zip(rows, got):
        assert r.d == _expected(w)
        exact = int.from_bytes(w, "big")
        assert r.f == float(exact) or abs(r.f - exact) <= abs(exact) * 1e-15


def test_signed_bad_debt(spark):
    def data(sign, n=14):
        words = [bytes(32)] * 12 + [(7).to_bytes(32, "big"), sign.to_bytes(32, "big")]
        return words[:n]

    rows = [(data(1),), (data(0),), (data(2),), (data(1, 13),), (None,)]
    df = spark.createDataFrame(rows, "data array<binary>")
    got = [r[0] for r in df.select(decode_signed("data", 13, 14)).collect()]
    assert got == [Decimal(-7), Decimal(7), Decimal(7), None, None]


def test_signed_keeps_all_digits(spark):
    words = [bytes(32)] * 12 + [LIMIT.to_bytes(32, "big"), (1).to_bytes(32, "big")]
    df = spark.createDataFrame([(words,)], "data array<binary>")
    assert df.select(decode_signed("data", 13, 14)).first()[0] == Decimal(-LIMIT)


def test_fixed18_and_net_position(spark):
    df = spark.createDataFrame(
        [(12345.125, 0.1), (1e20, 1.0), (None, 2.5), (1.0000000000000002, None), (-3.5e-7, 99999999999999.98)],
        "a double, b double",
    )
    out = df.select(to_fixed18("a").alias("a"), to_fixed18("b").alias("b"))
    out = out.select("a", "b", net_position("a", "b").alias("n")).collect()
    assert out[0].a == Decimal("12345.125") and out[0].n == Decimal("12345.025")
    assert out[1].a is None and out[1].n == Decimal("-1")
    assert out[2].n == Decimal("-2.5")
    assert out[3].a == Decimal("1.000000000000000200") and out[3].n == out[3].a
    assert out[4].n == Decimal("-99999999999999.980000350")


def test_doubles_become_their_shortest_decimal(spark):
    import random
    from decimal import ROUND_HALF_UP, Context, Decimal

    from pyspark.sql import functions as F

    from ledgerflow.functions.words import to_fixed18

    draw = random.Random(5)
    values = [1.3471638525722869e17, 2e-3, 0.1 + 0.2] + [draw.random() * 10 ** draw.randint(-6, 19) for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", to_fixed18(F.col("x")).alias("d")).collect()
    assert [r.x for r in rows if r.d != Decimal(repr(r.x)).quantize(Decimal(1).scaleb(-18), ROUND_HALF_UP, Context(60))] == []


def test_load_time_does_not_follow_the_session_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from ledgerflow.functions.words import stamp_extracted_at

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = spark.range(1).select(F.unix_seconds(stamp_extracted_at(dt.datetime(2024, 8, 1)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert at == 1722470400
