"""The training-data operators against plain versions, on small made-up rows with nulls, ties and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import bpe, decontaminate, exact_dedup, language_id, ngram_join, quality, sharding, substring_dedup, token_files, url_filter
from ledgerflow.llm.words import word_blocks

SCHEMA = "doc_id long, text string, lang string, tile string"


def made_texts() -> list[tuple]:
    """Made-up documents: random words, copies, near copies, shared passages, nulls and blanks."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [draw.choices(words, k=draw.randint(1, 220)) for _ in range(60)]
    shared = draw.choices(words, k=70)
    texts += [t[:30] + shared + t[30:] for t in texts[:8]]
    for t in texts[20:40]:
        near = list(t)
        near[draw.randrange(len(near))] = "changed"
        texts += [near, list(t)]
    rows = [(i, " ".join(t), "en" if i % 2 else "de", "x") for i, t in enumerate(texts)]
    return [*rows, (900, None, None, None), (901, "", "en", "x"), (902, " \n\t ", None, "x"), (None, "no id here", "en", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_dedup_keeps_the_longest_of_equal_texts(docs, empty):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    groups: dict[str, list] = {}
    for i, text, *_ in made_texts():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    for key, rows in groups.items():
        for _, _, i in rows:
            assert got[i].keep_id == min(rows)[2] and got[i].group_size == len(rows)
            assert got[i].text_sha256 == hashlib.sha256(key.encode()).hexdigest()
    assert exact_dedup.without_exact_copies(docs.unionByName(docs)).count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_ngram_join_equals_all_pairs(docs, empty):
    from pyspark.sql import functions as F

    keyed = lambda d: d.withColumn("_row", F.xxhash64("doc_id", "text"))
    got = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in ngram_join.similar_groups(keyed(docs), 4, 85).collect()}
    sets = {}
    for i, text, *_ in made_texts():
        w = (text or "").split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    root = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for _ in range(3):
        links = dict.fromkeys(sets, 0)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min((root[a], root[b]), key=lambda x: (x is None, x))
                    links[a] += a != b
    assert got == {i: (len(sets[i]), links[i], root[i]) for i in sets}
    assert ngram_join.similar_groups(keyed(empty)).count() == 0


def test_repeated_passages_are_cut(docs, empty):
    got = {r.doc_id: (r.n_words, r.kept_text) for r in substring_dedup.without_repeated_passages(docs).collect()}
    first: dict[tuple, int] = {}
    rows = [(i, (text or "").split()) for i, text, *_ in made_texts()]
    for i, w in rows:
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for i, w in rows:
        cut = {j for k in range(len(w) - 49) if i is not None and first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        assert got[i] == (len(w), " ".join(x for j, x in enumerate(w) if j not in cut))
    assert substring_dedup.without_repeated_passages(empty).count() == 0


def test_shards_have_gapless_slots_and_grow_into_the_new_shard(docs, empty):
    tree = sharding.even_tree()
    rows = sharding.sharded(docs.unionByName(docs), tree, sharding.grown(tree, 16)).collect()
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    assert sharding.sharded(empty, tree).count() == 0


def test_bpe_equals_the_library_and_decodes(docs, empty):
    import tiktoken

    path = bpe.tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    got = {r.doc_id: r for r in bpe.encoded(docs, path).collect()}
    for i, text, *_ in made_texts():
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode_ordinary(text or "") and got[i].decoded == (text or "")
    coder = bpe.Transducer(bpe.read_ranks(path))
    for text in ("  two  spaces \n\n end  ", "it's 12th—é中🙂", "\x1c a\t b"):
        ids = np.frombuffer(coder.encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text) and "".join(coder.decode([i] for i in ids)) == text
    assert bpe.encoded(empty, path).count() == 0


def test_token_files_give_back_every_id(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    library, start = Tokenizer.from_file(path), 0
    for i, text, *_ in sorted(made_texts(), key=lambda r: (r[0] is not None, r[0])):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_test_items_are_found_where_they_occur(spark, docs, empty):
    item = "Which seven rivers cross the old northern plain and which of them reaches the cold sea first in spring"
    leaky = docs.unionByName(spark.createDataFrame([(990, f"Before it. {item} After it.", "en", "x")], SCHEMA))
    items = spark.createDataFrame([(1, item), (2, "never seen words stand here alone today"), (3, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.leaked_items(leaky, items, "doc_id").collect()] == [(990, 1)]
    assert decontaminate.without_test_items(leaky, items).count() == docs.count()
    assert decontaminate.leaked_items(empty, items, "doc_id").count() == decontaminate.leaked_items(docs, items.limit(0), "doc_id").count() == 0


def test_marks_at_word_edges_do_not_hide_a_test_item(spark):
    """The item and the texts around it are made up."""
    short = "Name the bridge that joins both old towns and say when it reached its end."
    items = spark.createDataFrame([(1, short)], "item_id long, text string")
    texts = [short, f"Before it {short[:-4]}end.*** after", f"Before it {short[:-4]}other after", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in decontaminate.leaked_items(docs, items, "doc_id").collect()} == {0, 1}


def test_language_quality_and_url_models_learn(spark, empty):
    draw = random.Random(2)
    make = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(30))
    rows = [(i, make("abcde" if i % 2 else "uvwxy"), "aa" if i % 2 else "uu", i % 2) for i in range(300)]
    table = spark.createDataFrame([*rows, (998, None, None, None), (999, "12 34", "aa", None)], "doc_id long, text string, lang string, quality int")
    got = {r.doc_id: r for r in language_id.identify(table, language_id.fit(table.where("doc_id < 200")), "doc_id", "lang").collect()}
    assert sum(got[i].lang_pred == got[i].lang for i in range(200, 300)) >= 98
    assert got[998].lang_pred == got[999].lang_pred == "und"
    assert language_id.fit(empty) is None
    noisy = table.selectExpr("doc_id", "if(quality = 0, replace(text, ' ', '### '), text) text", "quality")
    scores = quality.scored(noisy.selectExpr("doc_id", "false held_out", "text"), quality.fit(noisy, noisy.where("doc_id < 200"))).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in scores if 200 <= r.doc_id < 300) >= 98
    pages = spark.createDataFrame([(i, f"https://{'win-casino' if i % 3 == 0 else 'plain'}.example.com/en/{i}") for i in range(300)] + [(300, None), (301, "HTTP://A.Example.NET/en/x?q#f")], "page_id long, url string")
    verdicts = {r.page_id: r for r in url_filter.judged(pages, url_filter.fit(url_filter.labelled_by_words(pages)), url_filter.RULES).collect()}
    assert all((verdicts[i].verdict == "block") == (i % 3 == 0) for i in range(300))
    assert (verdicts[301].host, verdicts[301].path, verdicts[301].rule, verdicts[300].host) == ("a.example.net", "/en/x", "example.net/en/", "")


def test_host_suffixes_are_counted_over_all_urls(spark):
    """The trees may see few URLs, the rates of host suffixes come from all of them; the hosts are made up."""
    rows = [(f"https://a{i}.{'bad' if i % 4 == 0 else 'good'}.example/{i % 50}", i % 4 == 0) for i in range(400)]
    _, counts = url_filter.fit(spark.createDataFrame(rows, "url string, unwanted boolean"), rows=10)
    hosts = spark.createDataFrame([("new.bad.example",), ("new.good.example",), ("elsewhere",)], "host string")
    got = {r.host: r.rates for r in counts.rates(hosts).collect()}
    assert got["new.bad.example"] == pytest.approx([101.25 / 405, 101.25 / 105, 0.25])
    assert got["new.good.example"] == pytest.approx([101.25 / 405, 1.25 / 305, 0.25])
    assert got["elsewhere"] == pytest.approx([0.25] * 3)


def test_uncertain_hosts_have_no_label(spark):
    """The hosts are made up."""
    hosts = {"www.spam-farm.example.com": True, "blog.adult-x.example.net": True, "casino24.example": True, "mycasinoclub.example": None, "free.example": None, "plain.example": False}
    pages = spark.createDataFrame([(f"https://{h}/en/",) for h in hosts] + [("no scheme",)], "url string")
    got = {r.url: r.unwanted for r in url_filter.labelled_by_words(pages).collect()}
    assert got == {f"https://{h}/en/": label for h, label in hosts.items()} | {"no scheme": None}


def test_every_pair_of_a_large_group_is_counted_once(spark, monkeypatch):
    """Links and groups equal those of all pairs, also when a group is cut into blocks; the words are made up."""
    from pyspark.sql import functions as F

    draw = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(70):
        text = list(base)
        for at in draw.sample(range(len(base)), draw.randint(0, 4)):
            text[at] = f"x{draw.randrange(3)}"
        texts.append(" ".join(text))
    texts += texts[:5]
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in map(str.split, texts)]
    close = np.array([[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets])
    reach = close.copy()
    for _ in range(7):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_row", F.xxhash64("doc_id", "text"))
    for most in (ngram_join.CELL_SETS, 20):
        monkeypatch.setattr(ngram_join, "CELL_SETS", most)
        got = {r.doc_id: (r.n_links, r.component_id) for r in ngram_join.similar_groups(docs, 4, 85).collect()}
        assert got == {i: (close[i].sum() - 1, reach[i].argmax()) for i in range(len(texts))}
    assert 0 < close.mean() < 1


def test_signatures_never_rule_out_a_link():
    """The bound holds for every pair, also when the bitmaps are full, and is sharp enough to rule out strangers."""
    draw = np.random.default_rng(9)
    base = draw.integers(0, 2**63, 9000, dtype=np.uint64)
    sets = [np.unique(np.r_[draw.choice(base, size), draw.integers(0, 2**63, more, dtype=np.uint64)]) for size in (1, 40, 900, 8000) for more in (0, 5, 60)]
    signed = lambda sets: ngram_join.Signatures(np.array([len(s) for s in sets]), [ngram_join.signature(s) for s in sets])
    for chosen in (sets, sets[:6], sets[6:]):
        signatures = signed(chosen)
        for i in range(len(chosen)):
            bound = signatures.most_shared(np.arange(len(chosen)), i)
            shared = np.array([len(np.intersect1d(chosen[i], other)) for other in chosen])
            assert (bound >= shared).all() and bound[i] == len(chosen[i])
    strangers = [np.sort(draw.integers(0, 2**63, 200, dtype=np.uint64)) for _ in range(2)]
    assert not ngram_join.similar(signed(strangers).most_shared(np.array([0]), 1), 200, 200, 80)[0]


def test_quality_is_learned_from_all_labelled_texts(spark):
    """The fitted weights have no slope left in the loss over all pairs of a good and a poor text."""
    draw = random.Random(5)
    # Made-up texts; poor ones tend to hold more marks, but not all do.
    texts = [(i, " ".join(draw.choices(["word", "an", "Other", "#", "12"], [9, 5, 2, 3 if i % 30 else 5, 1], k=12)), int(i % 30 > 0)) for i in range(9000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality.fit(docs, docs)
    assert model.texts == (300, 8700)
    blocks = word_blocks(pa.array([t for _, t, _ in texts]))
    x, good = model.standard(np.concatenate([quality.text_features(b) for b in blocks])), np.array([q == 1 for *_, q in texts])
    wrong = 1 / (1 + np.exp((x @ model.weights)[good][:, None] - (x @ model.weights)[~good]))
    slope = wrong.mean(axis=0) @ x[~good] / 300 - wrong.mean(axis=1) @ x[good] / 8700 + 0.002 * model.weights
    assert np.abs(slope).max() < 0.002 < np.abs(model.weights).max()
    assert abs((x @ model.weights < model.cut).sum() - 300) < 30


def test_group_sums_equal_plain_sums():
    table, sizes = np.arange(40.0).reshape(10, 4), np.array([3, 1, 5, 3])
    rows, starts = np.array([1, 2, 2, 9, 0, 1, 2, 3, 4, 7, 8, 9]), np.cumsum(sizes) - sizes
    wanted = [table[rows[a : a + n]].sum(axis=0) for a, n in zip(starts, sizes, strict=True)]
    assert np.array_equal(decontaminate._sums(table, rows, starts, sizes), wanted)
