"""Similarity join of documents on the Jaccard index of their word n-grams.

The join is exact: it counts the links of every document and finds the groups
of documents connected by links.

1. *Tiles.* Set sizes are split into bands. Two sets of a band that are similar
   enough differ in at most ``k`` n-grams, so if the hash range is cut into
   more than ``k`` slices, some slice holds the same n-grams in both. Each set
   enters one tile per slice, named after the slice's content, and similar sets
   always meet in a tile.
2. *Neighbourhoods.* The sets that share a tile with its smallest set, its
   leader, form a neighbourhood, so two sets of a tile always are in one.
3. *Signatures.* Every set has a bitmap with the bits that its n-grams hash to. A
   bit that only one of two sets has stands for an n-gram that the other lacks, so
   counting bits bounds the overlap from above and rules out most pairs. Only sets
   that have a possible partner left go on, so few n-grams are shuffled.
4. *Exact check.* The n-grams of the pairs that are left are intersected, in blocks
   of bounded size. A pair that is in several neighbourhoods is compared in the one
   with the smallest leader.

Equal sets are compared once and count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import chosen_rows, numbered, numbered_texts, read_corpus, stored, text_parts, with_lookup
from ledgerflow.llm.words import WordBlock, mixed, word_blocks
from ledgerflow.operators.graph import connected_components

#: Text whose tile names are compared in one task, in bytes. Its names take about two to four times that
#: in a part, and sorting them five times as much again.
PART_BYTES = 2_000_000
#: N-grams, and sets, on one side of a comparison in a neighbourhood, about.
CELL_NGRAMS = 1_000_000
CELL_SETS = 2_000
#: Bits of a set's signature, at most.
SIGNATURE_BITS = 1 << 13


def ngram_sets(block: WordBlock, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text has its whole word sequence as one."""
    at, hashes = block.windows(width)
    cuts = np.searchsorted(at, block.bounds)
    for i in range(len(block)):
        a, b = block.bounds[i], block.bounds[i + 1]
        if 0 < b - a < width:
            powers = np.arange(1, b - a + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            yield mixed((mixed(block.hashes[a:b] * powers)).sum(keepdims=True) + np.uint64(b - a))
        else:
            found = np.sort(hashes[cuts[i] : cuts[i + 1]])
            yield found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found


def set_digest(ngrams: np.ndarray) -> int:
    """A 64-bit name of an n-gram set."""
    return int(mixed(mixed(ngrams + np.uint64(0x51ED270B)).sum(keepdims=True) ^ np.uint64(len(ngrams)))[0].view(np.int64))


@dataclass(frozen=True)
class Band:
    """Set sizes ``low`` to ``high`` (excluded), as the smaller set of a pair.

    Sets are cut into ``slices``; slices of at most ``light`` n-grams are left
    out if there are at most ``spare`` of them. ``slices - spare`` exceeds the
    greatest difference, so a slice common to both sides always remains.
    """

    low: int
    high: int
    slices: int
    spare: int
    light: int


def _light_chance(size: int, slices: int, light: int) -> float:
    p = 1 / slices
    return sum(math.comb(size, i) * p**i * (1 - p) ** (size - i) for i in range(light + 1)) if slices > 1 else 0.0


def make_band(low: int, percent: int) -> Band:
    """The band that starts at ``low`` for pairs of at least ``percent`` similarity."""
    high = max(low + 1, low * 3 // 2)
    most = high - 1 + (high - 1) * 100 // percent
    differ = (100 - percent) * most // (100 + percent)
    if differ == 0:
        return Band(low, high, 0, 0, -1)
    for light in (1, 0):
        for spare in range(1, differ + 2):
            slices = differ + 1 + spare
            p = _light_chance(low, slices, light)
            if slices * p + 3 * math.sqrt(slices * p) <= spare:
                return Band(low, high, slices, spare, light)
    return Band(low, high, differ + 1, 0, -1)


class Bands:
    """All bands for one threshold, made as sizes occur."""

    def __init__(self, percent: int) -> None:
        self.percent, self.bands = percent, [make_band(1, percent)]

    def of(self, size: int) -> list[Band]:
        """The bands in which a set of ``size`` n-grams can have a partner."""
        while self.bands[-1].high <= size:
            self.bands.append(make_band(self.bands[-1].high, self.percent))
        least = -(-size * self.percent // 100)
        return [b for b in self.bands if b.low <= size and b.high > least and b.slices]


def tile_names(ngrams: np.ndarray, bands: list[Band]) -> np.ndarray:
    """Hashes naming the tiles that a sorted n-gram set enters."""
    names = []
    sums = np.zeros(len(ngrams) + 1, dtype=np.uint64)
    np.cumsum(mixed(ngrams), out=sums[1:])
    high = ngrams >> np.uint64(32)
    for band in bands:
        number = np.arange(band.slices + 1, dtype=np.uint64)
        cuts = np.searchsorted((high * np.uint64(band.slices)) >> np.uint64(32), number)
        content = mixed(sums[cuts[1:]] - sums[cuts[:-1]] + number[:-1] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band.low))
        heavy = np.diff(cuts) > band.light
        names.append(content[heavy] if band.slices - heavy.sum() <= band.spare else content)
    return np.concatenate(names) if names else np.zeros(0, np.uint64)


def _describe(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for block in word_blocks(batch.column("text"), fold_case=True):
                for ngrams in ngram_sets(block, width):
                    sizes.append(len(ngrams))
                    digests.append(set_digest(ngrams) if len(ngrams) else None)
                    signatures.append(signature(ngrams).tobytes() if len(ngrams) else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "_row")), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(signatures, pa.binary())],
                names=["doc_id", "_row", "n_shingles", "member", "signature"],
            )

    return run


def _name_tiles(width: int, percent: int, parts: int) -> Callable:
    """Tile names and set digests of each block of texts, dealt to parts by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            for block in word_blocks(batch.column("text"), fold_case=True):
                sets = {set_digest(s): s for s in ngram_sets(block, width) if len(s)}
                names = [tile_names(s, bands.of(len(s))) for s in sets.values()]
                if not names:
                    continue
                members = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(x) for x in names])
                tiles = np.concatenate(names)
                order = np.argsort(tiles)
                tiles, members = tiles[order], members[order]
                part = ((tiles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part[cuts[:-1]].astype(np.int32)),
                        pa.array([tiles[a:b].tobytes() for a, b in pairwise(cuts)], pa.binary()),
                        pa.array([members[a:b].tobytes() for a, b in pairwise(cuts)], pa.binary()),
                    ],
                    names=["part", "tiles", "members"],
                )

    return run


def _shared_tiles(table: pa.Table) -> pa.Table:
    """Members of the tiles that hold several sets; of tiles with equal members one is kept."""
    tiles = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("tiles")])
    members = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("members")])
    order = np.lexsort((members, tiles))
    tiles, members = tiles[order], members[order]
    new = np.r_[True, (tiles[1:] != tiles[:-1]) | (members[1:] != members[:-1])]
    tiles, members = tiles[new], members[new]
    starts = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]])
    sizes = np.diff(np.r_[starts, len(tiles)])
    names = mixed(np.add.reduceat(mixed(members.view(np.uint64)), starts)).view(np.int64)
    _, first = np.unique(names, return_index=True)
    keep = np.zeros(len(starts), dtype=bool)
    keep[first] = True
    keep &= sizes > 1
    chosen = np.repeat(keep, sizes)
    return pa.table({"tile": np.repeat(names, sizes)[chosen], "member": members[chosen]})


def similar(shared: np.ndarray | int, sizes: np.ndarray | int, size: int, percent: int) -> np.ndarray | bool:
    """Whether sets with ``shared`` common n-grams are similar enough."""
    return 100 * shared >= percent * (sizes + size - shared)


def _contents(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), fold_case=True):
                sets = [s for s in ngram_sets(block, width) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([set_digest(s) for s in sets], pa.int64()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    names=["member", "ngrams"],
                )

    return run


def signature(ngrams: np.ndarray) -> np.ndarray:
    """The bits that n-grams hash to, at least four times as many bits as n-grams, up to ``SIGNATURE_BITS``."""
    bits = min(SIGNATURE_BITS, max(64, 1 << int(4 * len(ngrams) - 1).bit_length()))
    marked = np.zeros(bits, dtype=np.uint8)
    marked[ngrams & np.uint64(bits - 1)] = 1
    return np.packbits(marked).view(np.uint64)


class Signatures:
    """Signatures of several sets, all folded to the length of the shortest."""

    def __init__(self, sizes: np.ndarray, signatures: list[np.ndarray]) -> None:
        least = min(map(len, signatures))
        self.sizes = sizes
        self.maps = np.array([np.bitwise_or.reduce(x.reshape(-1, least)) for x in signatures])

    def most_shared(self, others: np.ndarray, one: int) -> np.ndarray:
        """A bound on how many n-grams each of the sets ``others`` shares with the set ``one``."""
        theirs, own = self.maps[others], self.maps[one]
        lacking = lambda maps: np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        return np.minimum(self.sizes[one] - lacking(own & ~theirs), self.sizes[others] - lacking(theirs & ~own))


class Overlaps:
    """Counts the values that sets share. Values of one set only are left out at the start."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = counts[ids] > 1
        ends = np.cumsum([len(s) for s in sets])
        self.sets = [x[c] for x, c in zip(np.split(ids, ends[:-1]), np.split(common, ends[:-1]), strict=True)]
        self.sizes = np.array([len(s) for s in self.sets])
        self.marked = np.zeros(len(counts), dtype=bool)

    def shared(self, others: np.ndarray, one: int) -> np.ndarray:
        """How many values each of the sets ``others`` shares with the set ``one``."""
        if not len(others) or not self.sizes[one]:
            return np.zeros(len(others), dtype=np.int64)
        self.marked[self.sets[one]] = True
        found = np.cumsum(self.marked[np.concatenate([self.sets[j] for j in others])])
        self.marked[self.sets[one]] = False
        return np.diff(np.r_[0, found][np.r_[0, np.cumsum(self.sizes[others])]])


@dataclass(frozen=True)
class Cell:
    """Sets of a neighbourhood that meet in one task: those of two blocks meet across, those of a single block each other.

    ``earlier`` tells the smaller leaders in whose neighbourhoods a set is too.
    """

    blocks: np.ndarray
    earlier: list[np.ndarray]
    sizes: np.ndarray
    signatures: list[np.ndarray]

    def possible(self, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Sets with those before them that they can be similar to, as far as sizes and signatures tell."""
        sizes, signatures, leaders = self.sizes, Signatures(self.sizes, self.signatures), Overlaps(self.earlier)
        across = self.blocks.min() != self.blocks.max()
        for i in range(1, len(sizes)):
            near = np.flatnonzero(self.blocks[:i] != self.blocks[i]) if across else np.arange(i)
            near = near[similar(np.minimum(sizes[near], sizes[i]), sizes[near], sizes[i], percent)]
            near = near[similar(signatures.most_shared(near, i), sizes[near], sizes[i], percent)]
            near = near[leaders.shared(near, i) == 0]
            if len(near):
                yield i, near

    def partnered(self, percent: int) -> np.ndarray:
        """The sets that can be similar to another one."""
        found = np.zeros(len(self.sizes), dtype=bool)
        for i, near in self.possible(percent):
            found[i] = found[near] = True
        return np.flatnonzero(found)

    def links(self, ngrams: list[np.ndarray], copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Per set the number of similar documents met here, and a set that these links connect it with, the same for a whole group.

        ``copies`` tells how many documents have a set.
        """
        overlaps = Overlaps(ngrams)
        counts, group = np.zeros(len(ngrams), dtype=np.int64), np.arange(len(ngrams))
        for i, near in self.possible(percent):
            near = near[similar(overlaps.shared(near, i), self.sizes[near], self.sizes[i], percent)]
            if len(near):
                counts[i] += copies[near].sum()
                counts[near] += copies[i]
                joined = np.unique(group[np.r_[near, i]])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        return counts, group


_CELL = ("leader", "left_block", "right_block")


def _cells(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The leader of each cell and ``columns`` of its rows, which arrive sorted by cell; one cell is held at a time."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                cells = zip(*(part.column(c).to_pylist() for c in _CELL), strict=True)
                yield from zip(cells, *(part.column(c).to_pylist() for c in columns), strict=True)

    for (leader, *_), cell in groupby(rows(), key=lambda r: r[0]):
        yield leader, *list(zip(*cell, strict=True))[1:]


def _ids(lists: tuple[list[int], ...]) -> list[np.ndarray]:
    return [np.array(x, np.int64) for x in lists]


def _find_partnered(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leader, blocks, members, earlier, sizes, signatures in _cells(batches, "block", "member", "earlier", "size", "signature"):
            cell = Cell(np.array(blocks), _ids(earlier), np.array(sizes), [np.frombuffer(x, np.uint64) for x in signatures])
            found = np.array(members, dtype=np.int64)[cell.partnered(percent)]
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), leader)), pa.array(found)], names=["leader", "member"])

    return run


def _compare_cells(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks, members, earlier, copies, ngrams in _cells(batches, "block", "member", "earlier", "copies", "ngrams"):
            sets = [np.frombuffer(x, np.uint64) for x in ngrams]
            cell = Cell(np.array(blocks), _ids(earlier), np.array([len(s) for s in sets]), [signature(s) for s in sets])
            counts, group = cell.links(sets, np.array(copies), percent)
            linked, names = np.flatnonzero(counts), np.array(members, dtype=np.int64)
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[linked]), pa.array(names[group[linked]]), pa.array(counts[linked])], names=["src", "dst", "links"]
                )

    return run


def _in_cells(near: DataFrame, *keep: str) -> DataFrame:
    """Deal the sets of each neighbourhood into blocks by hash, so that every cell, which two blocks make, stays small.

    ``near`` is a stored table; a neighbourhood may hold a large part of it.
    """
    parts = F.greatest(F.ceil(F.sum("size") / CELL_NGRAMS), F.ceil(F.count(F.lit(1)) / CELL_SETS)).cast("int")
    block = F.pmod(F.xxhash64("member"), "parts").cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("block", other).alias("left_block"), F.greatest("block", other).alias("right_block")),
    )
    split = stored(near.groupBy("leader").agg(parts.alias("parts")), "ngram-blocks")
    return with_lookup(near, split, "leader").withColumn("block", block).select("leader", "member", "earlier", *keep, "block", F.inline(others))


def _neighbourhoods(tiles: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The sets that share tiles, by leader, as far as signatures leave them a possible partner there."""
    leaders = tiles.groupBy("tile").agg(F.min("member").alias("leader"))
    led = tiles.join(leaders, "tile").groupBy("member").agg(F.array_sort(F.collect_set("leader")).alias("leaders"))
    near = stored(
        led.join(classes.select("member", "size", "copies", "signature"), "member")
        .select("member", "size", "copies", "signature", "leaders", F.posexplode("leaders").alias("at", "leader"))
        .select("member", "size", "copies", "signature", "leader", F.slice("leaders", F.lit(1), F.col("at")).alias("earlier")),
        "ngram-neighbourhoods",
    )
    partnered = (
        _in_cells(near, "size", "signature").repartition(*_CELL).sortWithinPartitions(*_CELL)
        .mapInArrow(_find_partnered(percent), "leader long, member long").distinct()
    )
    return stored(near.drop("signature").join(partnered, ["leader", "member"], "left_semi"), "ngram-partnered")


def _links(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links of the sets in neighbourhoods.

    Returns rows ``src``, ``dst``, ``links``: ``links`` documents are similar to
    the set ``src``, which they connect with the set ``dst``. A set can have
    several rows, whose links add up.
    """
    return (
        _in_cells(near, "copies").join(sets, "member")
        .repartition(*_CELL).sortWithinPartitions(*_CELL)
        .mapInArrow(_compare_cells(percent), "src long, dst long, links long")
    )


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Links of at least ``percent`` Jaccard similarity between documents, and the groups that they connect.

    ``docs`` has ``doc_id``, ``text`` and ``_row``, which only equal rows may share. A document's set
    are its distinct ``width``-word n-grams with A-Z in lower case; a shorter
    text counts as one n-gram, and a null or blank text has none and no links.
    Returns ``doc_id``, ``_row``, ``n_shingles``, ``n_links`` (how many other
    documents are similar to this one), ``component_id`` (the smallest
    ``doc_id`` of the group) and ``_keep_row`` (the row of that document).
    """
    texts = docs.select("doc_id", "_row", "text").where(F.col("text").isNotNull())
    rows = stored(
        texts.mapInArrow(_describe(width), "doc_id long, _row long, n_shingles long, member long, signature binary")
        .unionByName(
            docs.where(F.col("text").isNull()).select("doc_id", "_row", F.lit(0).cast("long").alias("n_shingles")), allowMissingColumns=True
        ),
        "ngram-rows",
    )
    parts = text_parts(texts, PART_BYTES)
    tiles = stored(
        texts.select("text").mapInArrow(_name_tiles(width, percent, parts), "part int, tiles binary, members binary")
        .groupBy("part").applyInArrow(_shared_tiles, "tile long, member long").distinct(),
        "ngram-tiles",
    )
    filled = rows.where(F.col("member").isNotNull())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "_row")).alias("first")
    alike = [F.first(c).alias(name) for c, name in (("n_shingles", "size"), ("signature", "signature"))]
    classes = stored(
        filled.groupBy("member").agg(first, F.count(F.lit(1)).alias("copies"), *alike).select("member", "copies", "size", "signature", "first.*"),
        "ngram-classes",
    )
    near = _neighbourhoods(tiles, classes, percent)
    involved = classes.join(near.select("member").distinct(), "member", "left_semi")
    sets = stored(
        chosen_rows(texts, involved, "ngram-involved").select("text")
        .mapInArrow(_contents(width), "member long, ngrams binary").dropDuplicates(["member"]),
        "ngram-sets",
    )
    links = stored(_links(near, sets, percent), "ngram-links")
    joined = stored(
        classes.drop("size", "signature").join(connected_components(links).withColumnRenamed("address", "member"), "member", "left")
        .join(links.groupBy(F.col("src").alias("member")).agg(F.sum("links").alias("links")), "member", "left")
        .withColumns({
            "component": F.coalesce("component", "member"),
            "n_links": F.coalesce("links", F.lit(0).cast("long")) + F.col("copies") - 1,
        }),
        "ngram-components",
    )
    best = joined.groupBy("component").agg(F.min(F.struct("n", "doc_id", "_row")).alias("best"))
    ends = with_lookup(joined, best, "component").select(
        "member", "n_links", F.col("best.doc_id").alias("component_id"), F.col("best._row").alias("_keep_row")
    )
    alone = rows.where(F.col("member").isNull()).withColumns(
        {"n_links": F.lit(0).cast("long"), "component_id": F.col("doc_id"), "_keep_row": F.col("_row")}
    )
    columns = ["doc_id", "_row", "n_shingles", "n_links", "component_id", "_keep_row"]
    return with_lookup(stored(filled.drop("signature"), "ngram-filled"), stored(ends, "ngram-ends"), "member").select(*columns).unionByName(alone.select(*columns))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest ``doc_id`` stays, with all columns."""
    rows = numbered(docs, "near-copy-rows")
    groups = similar_groups(numbered_texts(rows), width, percent).where(F.col("_row") == F.col("_keep_row"))
    return chosen_rows(rows, groups, "near-copy-kept").select("document.*")


def ngram_join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Similar documents among all ``documents``, counted and grouped: 4-word n-grams, 85 percent."""
    docs = read_corpus(spark, folder, "documents").withColumn("_row", F.xxhash64("doc_id", "text"))
    return similar_groups(docs, width=4, percent=85).select("doc_id", "n_shingles", "n_links", "component_id")
