"""URL filtering: explicit rules first, gradient-boosted trees for all other URLs.

The trees see lexical features only: lengths, depth, digit ratio, character
entropy, hyphens, parameter counts, and how often URLs with the same host
suffix are unwanted among all labelled ones. They are grown in numpy on the
logistic loss from a bounded sample of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import drawn_by_hash, read_corpus, stored

#: Labelled URLs to learn from, at most.
SAMPLE_ROWS = 20_000
#: Rules by host and path: the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Parts of host names that mark an unwanted site; they label the URLs that the trees learn from.
UNWANTED_WORDS = (
    "casino", "casinos", "bet", "bets", "betting", "poker", "slots", "roulette", "jackpot", "lottery", "gambling",
    "adult", "porn", "porno", "sex", "sexy", "xxx", "nude", "nudes", "escort", "escorts", "camgirls", "hentai", "milf",
    "spam", "spammer", "linkfarm", "clickbait", "ads", "adserver", "adware", "popups", "doorway",
    "malware", "phishing", "virus", "trojan", "spyware", "ransomware", "botnet", "keylogger",
    "warez", "crack", "cracks", "cracked", "keygen", "serials", "torrent", "torrents", "piracy",
    "pills", "viagra", "cialis", "steroids", "drugs", "loan", "loans", "payday", "replica", "replicas", "counterfeit", "scam",
)
#: Parts of host names that wanted and unwanted sites share; their URLs teach nothing.
DOUBTFUL_WORDS = ("free", "cheap", "win", "winner", "bonus", "prize", "deals", "click", "track", "tracker", "promo", "hot", "dating", "pharmacy", "crypto", "farm", "x")
BINS = 32


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it and whose path begins the URL's path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(hosts: list[str], urls: list[str], rates: np.ndarray) -> np.ndarray:
    """Lexical features of URLs with the rates of their host suffixes, shape (urls, features)."""
    rows = []
    for host, url in zip(hosts, urls, strict=True):
        data = np.frombuffer(url.encode(), np.uint8)
        n = max(len(data), 1)
        shares = np.bincount(data, minlength=256) / n
        present = shares[shares > 0]
        path, _, query = url.partition("?")
        labels = host.split(".")
        rows.append((
            n, len(host), len(labels), max(map(len, labels)), host.count("-"), sum(map(str.isdigit, host)),
            path.count("/"), shares[48:58].sum(), -(present * np.log2(present)).sum(), query.count("=") if query else 0, url.count("#"),
        ))
    return np.column_stack([np.array(rows, dtype=float).reshape(len(rows), 11), rates])


@dataclass
class Tree:
    """A regression tree of fixed depth: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def leaf(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), dtype=np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (x[np.arange(len(x)), self.feature[at]] > self.cut[at])
        return at


def grow(x: np.ndarray, binned: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, curve: np.ndarray, depth: int = 3) -> Tree:
    """Fit a tree to the first and second derivatives of the loss, splitting on histograms."""
    size = 2 ** (depth + 1) - 1
    tree = Tree(depth, np.zeros(size, np.int64), np.full(size, np.inf), np.zeros(size))
    at = np.zeros(len(x), dtype=np.int64)
    for node in range(size):
        mine = np.flatnonzero(at == node)
        g, h = slope[mine].sum(), curve[mine].sum()
        tree.value[node] = -g / (h + 1)
        if node >= size // 2 or not len(mine):
            continue
        best = 1e-6
        for f, edges in enumerate(cuts):
            left_g = np.cumsum(np.bincount(binned[mine, f], slope[mine], BINS))[: len(edges)]
            left_h = np.cumsum(np.bincount(binned[mine, f], curve[mine], BINS))[: len(edges)]
            gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g * g / (h + 1)
            if len(gain) and gain.max() > best:
                best = gain.max()
                tree.feature[node], tree.cut[node] = f, edges[gain.argmax()]
        at[mine] = 2 * node + 1 + (x[mine, tree.feature[node]] > tree.cut[node])
    return tree


@dataclass
class UrlModel:
    """Boosted trees."""

    base: float = -10.0
    trees: list[Tree] = field(default_factory=list)

    def unwanted(self, hosts: list[str], urls: list[str], rates: np.ndarray) -> np.ndarray:
        """The chance that each URL is unwanted."""
        x = lexical_features(hosts, urls, rates)
        total = np.full(len(x), self.base)
        for tree in self.trees:
            total += 0.3 * tree.value[tree.leaf(x)]
        return 1 / (1 + np.exp(-total))


def _half() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(2))


def _suffixes() -> Column:
    return F.array(*[F.substring_index("host", ".", -n) for n in (1, 2, 3)])


@dataclass
class SuffixCounts:
    """Labelled and unwanted URLs per host suffix of one to three labels, in each half of the URLs, and those of all hosts."""

    table: DataFrame
    total: dict[str, int]

    @classmethod
    def of(cls, labelled: DataFrame) -> SuffixCounts:
        """Count all rows of ``labelled`` (``host``, ``url``, ``unwanted``)."""
        counts = {f"{name}{h}": F.count_if((_half() == h) & which) for h in (0, 1) for name, which in (("n", F.lit(True)), ("bad", F.col("unwanted")))}
        hosts = labelled.groupBy("host").agg(*[c.alias(name) for name, c in counts.items()])
        sums = [F.sum(name).alias(name) for name in counts]
        table = stored(hosts.select(F.explode(F.array_distinct(_suffixes())).alias("suffix"), *counts).groupBy("suffix").agg(*sums), "url-suffixes")
        return cls(table, {name: n or 0 for name, n in hosts.agg(*sums).first().asDict().items()})

    def _rate(self, halves: tuple[int, ...]) -> Column:
        """Share of unwanted URLs, drawn to the overall share where few are seen."""
        add = lambda name: sum((F.coalesce(F.col(f"{name}{h}"), F.lit(0)) for h in halves), F.lit(0))
        usual = sum(self.total[f"bad{h}"] for h in halves) / max(sum(self.total[f"n{h}"] for h in halves), 1)
        return (add("bad") + 5 * usual) / (add("n") + 5)

    def rates(self, rows: DataFrame) -> DataFrame:
        """The rates of the suffixes of each ``host`` in ``rows``: ``rates``, and ``rates0`` and ``rates1`` without the URLs of that half."""
        rate = F.struct("at", self._rate((0, 1)).alias("rates"), self._rate((1,)).alias("rates0"), self._rate((0,)).alias("rates1"))
        return (
            rows.select("host").distinct().select("host", F.posexplode(_suffixes()).alias("at", "suffix"))
            .join(self.table, "suffix", "left")
            .groupBy("host").agg(F.sort_array(F.collect_list(rate)).alias("all"))
            .select("host", *[F.col(f"all.{name}").alias(name) for name in ("rates", "rates0", "rates1")])
        )


def train(hosts: list[str], urls: list[str], bad: list[bool], rates: np.ndarray, rounds: int = 40) -> UrlModel:
    """Boost trees on labelled URLs; ``rates`` must not count the URL's own label."""
    wrong = np.array(bad, dtype=float)
    if not len(wrong) or wrong.min() == wrong.max():
        return UrlModel(base=10.0 if len(wrong) and wrong[0] else -10.0)
    x = lexical_features(hosts, urls, rates)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1], method="lower")) for column in x.T]
    binned = np.column_stack([np.searchsorted(edges, column) for edges, column in zip(cuts, x.T, strict=True)])
    model = UrlModel(float(np.log(wrong.mean() / (1 - wrong.mean()))))
    total = np.full(len(x), model.base)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        tree = grow(x, binned, cuts, p - wrong, p * (1 - p))
        total += 0.3 * tree.value[tree.leaf(x)]
        model.trees.append(tree)
    return model


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[UrlModel, SuffixCounts]:
    """Count the host suffixes of all URLs with a boolean ``unwanted``, and grow trees on at most ``rows`` different ones, drawn by hash.

    One half of the URLs gives the suffix rates for the other half's examples.
    """
    host, _ = url_parts(F.col("url"))
    known = labelled.where(F.col("url").isNotNull() & F.col("unwanted").isNotNull()).select(host.alias("host"), "url", "unwanted")
    counts = SuffixCounts.of(known)
    sample = stored(drawn_by_hash(known.distinct(), F.xxhash64("url"), rows), "url-sample")
    rates = F.when(_half() == 0, F.col("rates0")).otherwise(F.col("rates1"))
    found = sample.join(counts.rates(sample), "host").select("host", "url", "unwanted", rates.alias("rates")).collect()
    found.sort(key=lambda r: (r["url"], r["unwanted"]))
    seen = np.array([r["rates"] for r in found], dtype=float).reshape(-1, 3)
    return train([r["host"] for r in found], [r["url"] for r in found], [r["unwanted"] for r in found], seen), counts


def judged(pages: DataFrame, fitted: tuple[UrlModel, SuffixCounts], rules: Mapping[str, str]) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or
    ``block``: the rule's, else the trees') and ``unwanted``, the trees' chance.
    Null URLs and URLs without a scheme have no host and are judged by the trees
    as empty hosts.
    """

    model, counts = fitted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = batch.column("rates").flatten().to_numpy(zero_copy_only=False).reshape(-1, 3)
            chance = model.unwanted(batch.column("host").to_pylist(), [u or "" for u in batch.column("url").to_pylist()], rates)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path", "rule")), pa.array(chance)], names=["page_id", "host", "path", "rule", "unwanted"]
            )

    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    kind = pages.schema["page_id"].dataType.simpleString()
    rated = parts.join(counts.rates(parts).select("host", "rates"), "host")
    found = rated.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, unwanted double")
    verdict = F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "unwanted")


def labelled_by_words(pages: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS, doubtful: tuple[str, ...] = DOUBTFUL_WORDS) -> DataFrame:
    """Label URLs as unwanted when a word of the host name is in ``words``.

    The label is null where it is uncertain: without a host, with a word in
    ``doubtful``, or with one of the longer ``words`` inside another word.
    """
    host, _ = url_parts(F.col("url"))
    alone = lambda some: host.rlike(rf"(^|[.-])({'|'.join(some)})[0-9]*([.-]|$)")
    inside = host.rlike("|".join(w for w in words if len(w) >= 5) or "^$")
    unsure = (host == "") | alone(doubtful) | inside
    return pages.select("url", F.when(alone(words), True).when(~unsure, False).alias("unwanted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of all ``pages``."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url")
    return judged(pages, fit(labelled_by_words(pages)), RULES)
