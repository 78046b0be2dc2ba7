"""Hard negatives, repetition rules and the filter audit against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import filter_audit, hard_negatives, repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_vectors() -> list[tuple]:
    """Made-up vectors with ties, repeated rows, odd lengths and components that cannot be compared."""
    draw = random.Random(5)
    rows = [(i, [draw.choice([-0.5, -0.1, 0.0, 0.1, 0.25, 0.9]) for _ in range(6)], draw.randrange(3)) for i in range(160)]
    rows += [rows[7], rows[50], (None, rows[3][1], 1), (200, rows[4][1][:4], 2), (250, [5000.0, -5000.0, 1.0, 0.0, 0.0, 0.0], 1)]
    return [*rows, (300, None, 1), (301, [0.1] * 6, None), (302, [0.1, None] * 3, 1), (350, [0.1, math.nan] * 3, 1), (304, [0.1, math.inf] * 3, 1)]


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    usable = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], y)
        for i, v, y in rows if v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    score = lambda a, b: sum(x * y for x, y in zip(a[1], b[1], strict=False))
    best = lambda found: sorted(found, key=lambda r: (-r[0], r[1][0] is None, r[1][0] or 0))
    result = []
    for at, a in enumerate(usable):
        if a[0] is None or a[0] % 50:
            continue
        others = [(score(a, b), b) for n, b in enumerate(usable) if n != at]
        for p, positive in best([o for o in others if o[1][2] == a[2]])[:5]:
            inside = [o for o in others if o[1][2] != a[2] and 50 * p <= 100 * o[0] <= 95 * p]
            result += [(a[0], positive[0], rank, b[0], p, n) for rank, (n, b) in enumerate(best(inside)[:3], 1)]
    return result


@pytest.mark.parametrize("tile_rows", [hard_negatives.TILE_ROWS, 3])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile_rows if tile_rows > 3 else 40)
    monkeypatch.setattr(hard_negatives, "BLOCK", (256, 4096) if tile_rows > 3 else (2, 7))
    table = spark.createDataFrame(made_vectors(), "vec_id long, embedding array<float>, label int").withColumn("_row", F.lit("kept apart"))
    found = hard_negatives.hard_negatives(hard_negatives.whole_vectors(table), F.col("vec_id") % 50 == 0)
    expected = plain_negatives(made_vectors())
    assert Counter(map(tuple, found.collect())) == Counter(expected) and len(expected) > 20
    none = hard_negatives.whole_vectors(table.limit(0))
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 50 == 0).count() == 0


def test_products_of_residues_are_exact():
    draw = np.random.default_rng(1)
    for most, width in ((3, 5), (128, 64), (30_000, 1500), (1 << 24, 300)):
        a, b = (draw.integers(-most, most + 1, (4, width)) for _ in range(2))
        a[0], b[0] = most, -most
        primes = hard_negatives.primes_for(width * most * most)
        got = hard_negatives.exact_products(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
        assert (got == a @ b.T).all()


def made_texts() -> list[tuple]:
    """Made-up texts with repeated lines, n-grams, symbols, loud words, nulls and blanks."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 5))) for _ in range(400)]
    rows = []
    for i in range(60):
        text = draw.choices(words, k=draw.randint(1, 400))
        if i % 3 == 0:
            text += draw.choices(text[:9], k=60)
        if i % 4 == 0:
            text += (" ".join(text[:12]) + "\n").split(" ") * draw.randint(2, 9)
        if i % 5 == 0:
            text[:6] = ["LOUD", "#", "A|B", "$5", "É", "*"]
        rows.append((i, "".join(w + draw.choice([" ", " ", " ", "\n", "\t "]) for w in text), ["x", "y", None][i % 3]))
    line = "the same line once more\n"
    rows += [(70, line * 30, "y"), (71, None, "y"), (72, "", "x"), (73, " \n\n ", None), (74, rows[3][1], "x"), (75, rows[3][1], "y"), (None, rows[3][1], "x")]
    return rows


def plain_repetition(text: str | None) -> tuple:
    text = text or ""
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b] for a, b in spans]
    n, chars = len(words), sum(map(len, words))

    def covered(width: int) -> tuple[set[int], int]:
        grams = Counter(tuple(words[i : i + width]) for i in range(n - width + 1))
        under, single = set(), Counter()
        for gram, count in grams.items():
            if count > 1:
                own = {j for i in range(n - width + 1) if tuple(words[i : i + width]) == gram for j in range(i, i + width)}
                under |= own
                single[gram] = sum(len(words[j]) for j in own)
        return under, max(single.values(), default=0)

    seen, dup, dup_chars, symbols = set(), 0, 0, len(re.findall(r"[#*$%&|<>]", text))
    for line in text.split("\n"):
        if WORD.search(line):
            if line in seen:
                dup, dup_chars = dup + 1, dup_chars + sum(map(len, WORD.findall(line)))
            seen.add(line)
    repeated = len(covered(3)[0])
    failed = n < 50 or 100 * repeated > 50 * n
    good = 100 * dup_chars <= repetition.LINE_LIMIT * chars
    good &= all(100 * covered(w)[1] <= limit * chars for w, limit in repetition.TOP_LIMITS.items())
    good &= all(100 * sum(len(words[j]) for j in covered(w)[0]) <= limit * chars for w, limit in repetition.REPEATED_LIMITS.items())
    return n, chars, symbols, dup, repeated, failed, not failed and good


def test_repetition_equals_plain_counts(spark):
    table = spark.createDataFrame(made_texts(), "doc_id long, text string, kept string").repartition(3)
    found = repetition.judged(table).collect()
    expected = {(i, *plain_repetition(text)) for i, text, _ in made_texts()}
    assert {tuple(r) for r in found} == expected and len(found) == len(made_texts())
    assert {r[-1] for r in expected} == {True, False}
    assert repetition.judged(table.limit(0)).count() == 0


def plain_audit(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    first: dict[str, int] = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    docs = []
    for i, text, part in rows:
        text = text or ""
        words = WORD.findall(text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first.get(text, i) != i,
        }
        docs.append((part or "", {f for f, bad in failed.items() if bad}, *labels.get(i, (None, None))))
    result, shapley = [], Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            alive = [d for d in docs if d[0] == part]
            everyone = alive
            for step, f in enumerate(order, 1):
                gone = [d for d in alive if f in d[1]]
                alive = [d for d in alive if f not in d[1]]
                shapley[part, f] += len(gone)
                fails = sum(f in d[1] for d in everyone)
                result.append((
                    part, "".join(order), step, len(alive), len(gone), fails - len(gone), sum(d[1] == {f} for d in everyone),
                    sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone),
                ))
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in result}


def test_filter_audit_equals_running_every_order(spark):
    labels = {i: (i % 2, None if i % 7 == 0 else int(i % 5 == 0)) for i in range(0, 80, 3)}
    table = spark.createDataFrame(made_texts(), "doc_id long, text string, part string").withColumn("first", F.lit(1)).repartition(3)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = {tuple(r) for r in filter_audit.filter_orders(table, marks).collect()}
    assert found == plain_audit(made_texts(), labels)
    assert filter_audit.filter_orders(table.limit(0), marks).count() == 0


def test_carry_save_counts_equal_plain_counts():
    draw = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 7, 1000):
        words = draw.integers(0, 2**32, n, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [int(((words >> i) & 1).sum()) for i in range(32)]


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(filter_audit, "PIECE", 10)
    for text in ("", "one two two three three three", "x" * 50 + " y", " lead \n\n" + "a b " * 20):
        words = WORD.findall(text)
        assert filter_audit.count_words(text.encode()) == (len(words), len(set(words)))
