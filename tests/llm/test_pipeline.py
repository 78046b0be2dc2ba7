"""The corpus pipeline from end to end, on made-up documents with column names that its stages use themselves."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline

ITEM = "Which seven rivers cross the old northern plain and which of them reaches the cold sea first in spring"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "_row", "score", "lang_pred", "text_sha256", "document", "kept"]


def made_documents() -> tuple[list[tuple], set[int]]:
    """Rows, and the ids that should be left at the end."""
    draw = random.Random(21)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(500)] for lang, letters in (("aa", "abcdefg"), ("uu", "uvwxyzé"))}
    texts = [(" ".join(draw.choices(words[lang], k=120)), lang) for lang in ("aa", "uu") for _ in range(40)]
    kept = set(range(len(texts)))
    texts += [(texts[3][0], None), (texts[3][0].replace(" ", "\n"), "aa")]  # equal but for white space
    near = texts[50][0].split(" ")
    near[60] = "changed"
    texts += [(" ".join(near), None)]
    texts += [(f"{texts[9][0][:200]} {ITEM} {texts[10][0][:200]}", "aa"), (None, "aa"), ("", "uu"), ("12 34 !!", None)]
    rows = [(i, text, lang, "s", 1, i + 100, f"score {i}", i * 2, "mine", "mine", i % 2 == 0) for i, (text, lang) in enumerate(texts)]
    return rows, kept


def test_stages_drop_what_they_should_and_keep_all_columns(spark, tmp_path):
    rows, expected = made_documents()
    kinds = ["long", "string", "string", "string", "long", "long", "string", "long", "string", "string", "boolean"]
    spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(COLUMNS, kinds, strict=True))).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, known = spark.read.parquet(str(tmp_path / "documents.parquet")), {r[0]: r for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == COLUMNS, name
        assert all(tuple(r) == known[r.doc_id] for r in docs.collect()), name
    left = {r.doc_id for r in docs.collect()}
    # Of texts that are equal but for white space the smallest id of the longest stays.
    assert left == expected
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: r.decoded_sha256 for r in ids} == {i: hashlib.sha256(known[i][1].encode()).hexdigest() for i in left}
