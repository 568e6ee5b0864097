"""Groups of texts whose word n-grams overlap strongly: an exact Jaccard join.

A text is its set of word n-grams (shingles).  ``1 - Jaccard similarity`` is a
metric, and the join divides that space into regions around pivots:

1. Every shingle is a pivot.  A set lies nearest to its own shingles; of these,
   a fixed order names the home pivots.  By the triangle inequality a partner of
   the set misses at most a known number of its shingles, so replicating the set
   to the next pivots in that order brings every linked pair together in some
   region.  The order puts shingles of many texts last, which keeps shared
   passages from drawing unrelated texts into one region: first by counts of hash
   classes, then by the exact number of sets that each pivot would draw.
2. A region with few sets compares them directly.  In a crowded region a set
   near its centre becomes the pivot.  All sets are compared with it; those it
   links to are one group already.  A set that it does not link to can only be
   linked to sets that differ from the pivot in some of the same shingles (see
   ``_around_pivots``), so the neighbourhood joins again on these differences.
3. Sets far from the pivot form a smaller region and go on to the next pivot;
   those between the two radii belong to both parts.  This ends when what is left to
   compare grows no faster than the corpus, or when pivots no longer thin it out.

Before two sets are compared, their profiles are: how many of their shingles fall
into each of PROFILE hash classes.  Profiles overlap at least as much as the sets,
so pairs that differ in them are settled without moving the sets.

No step lists all pairs of a group, and none leaves a linked group apart.
Shingles are compared by 60-bit hashes, and equal sets by a 64-bit digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm import wordscan
from campuslake.llm.membership import member_test
from campuslake.llm.storage import stored, temporary_results
from campuslake.operators.graph import link_components

COUNTERS = 1 << 19
CHUNKS = 32
CROWDED = 8
#: The fewest rounds of pivots.  More follow while the crowded regions hold over DIRECT_PAIRS pairs
#: a text and each round leaves at most SHRINKS of them.
PIVOT_ROUNDS, DIRECT_PAIRS, SHRINKS = 2, 4, 0.9
#: Sets within this distance of a pivot are settled around it.
RADIUS = 0.3
PROFILE = 256
KEY_CLASSES = 1 << 22
BASE = (1 << 60) - 1
Order = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Link sets with ``over * |intersection| >= least * |union|``."""

    least: int
    over: int = 100

    def linked(self, common: Column, a: Column, b: Column) -> Column:
        return self.over * common >= self.least * (a + b - common)

    def window(self, n: np.ndarray) -> np.ndarray:
        """Shingles of a set of ``n`` that a partner may lack, plus one."""
        return n - -(-self.least * n // self.over) + 1

    def home(self, n: np.ndarray) -> np.ndarray:
        """The same for partners that are at least as large."""
        return n - -(-2 * self.least * n // (self.over + self.least)) + 1


def _shingles(scan: wordscan.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a slice, and n_texts + 1 offsets of the texts' shingles.

    A text with fewer than ``size`` words has its whole word sequence as one.
    """
    words, n = scan.hashes(), np.diff(scan.bounds)
    grams = wordscan.ngram_hashes(words, size)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(bounds[-1], dtype=np.uint64)
    first = np.repeat(scan.bounds[:-1] - bounds[:-1], counts) + np.arange(len(out))
    long = np.repeat(n >= size, counts)
    out[long] = grams[first[long]]
    for i in np.flatnonzero((n > 0) & (n < size)):
        part = words[scan.bounds[i]:scan.bounds[i + 1]]
        out[bounds[i]] = wordscan.ngram_hashes(part, len(part))[0] ^ np.uint64(len(part))
    return out, bounds


def _frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent the shingles of each hash class are: 0 for most, up to 7.

    All shingles of all texts are counted in a fixed number of classes, so what
    reaches the driver has the same size for any corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for scan in wordscan.slices(batch.column(0), lower=True):
                hashes = _shingles(scan, size)[0] % np.uint64(COUNTERS)
                total += np.bincount(hashes.astype(np.int64), minlength=COUNTERS)
        if total.any():
            small = np.minimum(total, 2**31 - 1).astype(np.int32).reshape(CHUNKS, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(CHUNKS), pa.int32()), pa.array([c.tobytes() for c in small], pa.binary())],
                names=["chunk", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in group["counts"].to_pylist())
        return pa.table({"chunk": group["chunk"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "chunk int, counts binary"
    rows = texts.mapInArrow(count, kind).groupBy("chunk").applyInArrow(add, kind).collect()
    counts = np.zeros((CHUNKS, COUNTERS // CHUNKS))
    for row in rows:
        counts[row.chunk] = np.frombuffer(row.counts, np.int64)
    usual = 1.25 * counts.mean() + 16
    return np.clip(np.floor(np.log2(np.maximum(counts.ravel(), 1) / usual) / 2) + 1, 0, 7).astype(np.uint64)


def _order(levels: np.ndarray, frequent: Callable[[np.ndarray], np.ndarray] | None = None) -> Order:
    """Numbers for shingle hashes: distinct for distinct hashes, and larger for frequent shingles."""
    def number(hashes: np.ndarray) -> np.ndarray:
        level, base = levels[(hashes % np.uint64(COUNTERS)).astype(np.int64)], hashes >> np.uint64(4)
        if frequent:
            level = np.maximum(level, frequent(base).astype(np.uint64))
        return ((level << np.uint64(60)) | base).astype(np.int64)
    return number


def _sets(batch: pa.Array, size: int, order: Order) -> Iterator[np.ndarray]:
    """Each text's shingles as sorted, distinct numbers; frequent ones are the largest."""
    for scan in wordscan.slices(batch, lower=True):
        hashes, bounds = _shingles(scan, size)
        values = order(hashes)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            one = np.sort(values[a:b])
            yield one[np.concatenate([[True], one[1:] != one[:-1]])] if b > a else one


def _crowded_pivots(texts: DataFrame, size: int, order: Order, similar: Similarity) -> DataFrame:
    """The pivots, without their level, that would draw more than CROWDED texts."""
    def pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [one[:similar.window(np.array(len(one)))] for one in _sets(batch.column(0), size, order) if len(one)]
            if near:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(near) & BASE)], names=["pivot"])

    return (texts.mapInArrow(pivots, "pivot long").groupBy("pivot").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > CROWDED).select("pivot"))


def _digest(one: np.ndarray) -> int:
    """A 64-bit digest of a set, as a signed number."""
    mixed = wordscan.mix(one.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    total = np.array([mixed.sum(dtype=np.uint64) ^ np.uint64(len(one))], dtype=np.uint64)
    return int(wordscan.mix(total).astype(np.int64)[0])


def _profile(one: np.ndarray) -> bytes:
    """The number of elements in each hash class, where 255 stands for any larger number."""
    return np.minimum(np.bincount(one & (PROFILE - 1), minlength=PROFILE), 255).astype(np.uint8).tobytes()


def _most_in_common(a: pa.Array, b: pa.Array) -> pa.Array:
    """An upper bound of the sets' common elements, from their profiles."""
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, PROFILE) for c in (a, b))
    least = np.minimum(x, y).astype(np.int64)
    return pa.array(np.where(least == 255, 1 << 40, least).sum(axis=1), pa.int64())


def _lists(items: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(i) for i in items])]).astype(np.int32)
    values = np.concatenate(items) if items else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()))


def _pivots_of_texts(texts: DataFrame, size: int, order: Order, similar: Similarity) -> DataFrame:
    """(key, node, n_shingles, n_home, rare, profile, pivots): a set's digest, size, nearest pivots."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            sets = _sets(batch.column("text"), size, order)
            while at < len(batch):
                rows = [s for _, s in zip(range(2_000), sets)]
                n = np.array([len(s) for s in rows])
                window = np.where(n > 0, similar.window(n), 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").slice(at, len(rows)),
                    pa.array([_digest(s) for s in rows], pa.int64()), pa.array(n, pa.int64()),
                    pa.array(np.where(n > 0, similar.home(n), 0), pa.int32()),
                    pa.array([int(np.searchsorted(s, 1 << 60)) for s in rows], pa.int32()),
                    pa.array([_profile(s) for s in rows], pa.binary()),
                    _lists([s[:w] for s, w in zip(rows, window)])],
                    names=["key", "node", "n_shingles", "n_home", "rare", "profile", "pivots"])
                at += len(rows)

    key = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(describe, f"key {key}, node long, n_shingles long, n_home int, rare int, "
                                      "profile binary, pivots array<long>")


def _elements(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, order: Order) -> DataFrame:
    """(node, elements) of every set in ``pairs``, computed again from one text each.

    The texts wanted are marked by the hash class of their key in a bit map of
    fixed size, so no text is shuffled; what else falls into a marked class is
    dropped by the join that follows.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    key_class = F.pmod(F.xxhash64("key"), F.lit(KEY_CLASSES)).cast("int").alias("key_class")
    keys = nodes.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key"))
    marked = np.zeros(KEY_CLASSES, dtype=bool)
    marked[keys.select(key_class).distinct().toPandas()["key_class"].to_numpy(dtype=np.int64)] = True
    bits = np.packbits(marked)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(bits).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(marked[np.asarray(batch.column("key_class"))]))
            sets, at = _sets(batch.column("text"), size, order), 0
            while at < len(batch):
                rows = [s for _, s in zip(range(1_000), sets)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_digest(s) for s in rows], pa.int64()), _lists(rows)],
                    names=["node", "elements"])
                at += len(rows)

    found = texts.select(key_class, "text").mapInArrow(describe, "node long, elements array<long>")
    return stored(found.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "near-elements")


def _within_reach(pairs: DataFrame, profiles: DataFrame, likeness: float) -> DataFrame:
    """The distinct pairs (a, b) whose profiles and sizes allow a similarity of ``likeness``."""
    one = profiles.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("profile").alias("p"))
    other = profiles.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("profile").alias("q"))
    most = F.arrow_udf(_most_in_common, "long")(F.col("p"), F.col("q"))
    reach = likeness - 1e-9
    return (pairs.distinct().join(one, "a").join(other, "b")
            .filter(F.least("n_a", "n_b") >= reach * F.greatest("n_a", "n_b"))
            .withColumn("most", most)
            .filter(F.col("most") >= reach * (F.col("n_a") + F.col("n_b") - F.col("most")))
            .select("a", "b"))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add both sets (x, y), their sizes and their common shingles to pairs (a, b)."""
    one = sets.select(F.col("node").alias("a"), F.col("elements").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("elements").alias("y"))
    return pairs.join(one, "a").join(other, "b").withColumns({
        "n_x": F.size("x"), "n_y": F.size("y"), "common": F.size(F.array_intersect("x", "y"))})


def _direct_pairs(members: DataFrame) -> DataFrame:
    """Pairs of a region in which the smaller set is at home."""
    a, b = members.alias("a"), members.alias("b")
    smaller = ((F.col("a.n") < F.col("b.n"))
               | ((F.col("a.n") == F.col("b.n")) & (F.col("a.node") < F.col("b.node"))))
    return a.filter("at_home").join(b, (F.col("a.pivot") == F.col("b.pivot")) & smaller).select(
        F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))


def _linked(pairs: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """The pairs that are similar enough, stored."""
    found = _compare(pairs, sets).filter(similar.linked(F.col("common"), F.col("n_x"), F.col("n_y")))
    return stored(found.select("a", "b"), "near-links")


def _split(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of regions with few sets, and those of crowded regions with their centre."""
    sizes = members.groupBy("pivot").agg(
        F.count(F.lit(1)).alias("n_sets"),
        # a set with few rare shingles and many shared pivots differs from the others the least
        F.min(F.struct("apart", "node")).alias("center"))
    centers = stored(sizes.filter(F.col("n_sets") > CROWDED).select(
        "pivot", F.col("center.node").alias("center")), "near-centers")
    return members.join(centers, "pivot", "left_anti"), members.join(centers, "pivot")


def _pairs_inside(members: DataFrame) -> float:
    """An upper bound of the pairs in all regions together."""
    sizes = members.groupBy("pivot").agg(F.count(F.lit(1)).cast("double").alias("n"))
    return sizes.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0.0


def _around_pivots(near: DataFrame, similar: Similarity) -> DataFrame:
    """Pairs (a, b) that may be linked although their pivot is not linked to both.

    ``near`` has (center, node, linked, n, n_center, added, removed): how a set
    differs from its centre p.  Let D(x) be the shingles in just one of x and p.
    Linked sets x, y have |x ^ y| <= c (|x| + |y|) with c = (1 - t) / (1 + t), and
    |x ^ y| = |D(x)| + |D(y)| - 2 |D(x) & D(y)|.  If x is not linked to p, then
    |D(x)| > c (|x| + |p|), hence 2 |D(x) & D(y)| > |D(y)| - c (|y| - |p|) >= 0:
    x and y share differences, and about half of D(y), taken in a fixed order,
    holds one of them.  Shingles that p lacks come first in it; they are rare.
    """
    differs = F.concat("added", "removed")
    size = F.size("added") + F.size("removed")
    total, gap = similar.over + similar.least, similar.over - similar.least
    shared = F.floor((size * total - gap * (F.col("n") - F.col("n_center"))) / (2 * total)) + 1
    # a whole number lies no nearer than 1 / (2 total) below the next, far above rounding errors
    part = F.slice(differs, F.lit(1), F.greatest(size - shared.cast("int") + 1, F.lit(0)))
    x = near.filter("not linked").select("center", F.col("node").alias("a"), F.col("n").alias("n_a"),
                                         size.alias("d_a"), F.posexplode(differs).alias("i", "e"))
    y = near.select("center", F.col("node").alias("b"), F.col("n").alias("n_b"),
                    size.alias("d_b"), F.posexplode(part).alias("j", "e"))
    # if e is the first difference they share, at most this many can follow
    most = F.least(F.col("d_a") - F.col("i"), F.col("d_b") - F.col("j"))
    enough = 2 * total * most >= total * (F.col("d_a") + F.col("d_b")) - gap * (F.col("n_a") + F.col("n_b"))
    return x.join(y, (x["center"] == y["center"]) & (x["e"] == y["e"]) & (F.col("a") != F.col("b")) & enough
                  ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def find_groups(documents: DataFrame, least: int = 80, shingle_words: int = 5, text: str = "text",
                key: str = "doc_id") -> DataFrame:
    """Return (key, n_shingles, component_id), one row per document.

    Texts are compared in lower case (A-Z) by their distinct runs of
    ``shingle_words`` words, shorter texts by their whole word sequence.  Two are
    linked if the Jaccard similarity of their sets is at least ``least`` percent;
    ``component_id`` is the smallest key that can be reached by links.  Missing
    texts and texts without words have no shingles and stay alone.  Repeated
    keys are separate documents; a missing key never names a group that has
    another one.  Other columns are dropped.
    """
    with temporary_results(documents.sparkSession):
        return stored(_find_groups(documents, least, shingle_words, text, key), "near-groups", keep=True)


def _find_groups(documents: DataFrame, least: int, shingle_words: int, text: str, key: str) -> DataFrame:
    """The same as a plan that reads the intermediate results."""
    similar = Similarity(least)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    levels = _frequency_levels(texts.select("text"), shingle_words)
    crowded_pivots = _crowded_pivots(texts.select("text"), shingle_words, _order(levels), similar)
    order = _order(levels, member_test(stored(crowded_pivots, "near-crowded")))
    nodes = stored(_pivots_of_texts(texts, shingle_words, order, similar), "near-sets")

    placed = nodes.filter("n_shingles > 0").select(
        "node", F.col("n_shingles").alias("n"), "rare", "n_home", F.posexplode("pivots").alias("at", "pivot"))
    regions = stored(placed.groupBy("pivot").agg(
        F.count(F.lit(1)).alias("n_sets"), F.min("node").alias("a"), F.max("node").alias("b"))
        .filter("a != b"), "near-regions")
    members = stored(placed.join(regions.filter("n_sets > 2").select("pivot"), "pivot")
                     .select("pivot", "node", "n", "rare", (F.col("at") < F.col("n_home")).alias("at_home"))
                     .distinct(), "near-shared")
    meets = members.groupBy("node").agg(F.count(F.lit(1)).alias("meets"))
    members = stored(members.join(meets, "node").withColumn(
        "apart", (F.col("rare") - F.col("meets")) / F.col("n")).drop("meets", "rare"), "near-members")
    couples = regions.filter("n_sets = 2").select("a", "b")
    involved = couples.select(F.explode(F.array("a", "b")).alias("node")).union(members.select("node"))
    profiles = stored(nodes.select("node", F.col("n_shingles").alias("n"), "profile")
                      .join(involved.distinct(), "node", "left_semi").dropDuplicates(["node"]), "near-profiles")

    reach = lambda pairs, likeness: stored(_within_reach(pairs, profiles, likeness), "near-pairs")
    alike = least / similar.over
    edge = 1 - RADIUS - (1 - alike)
    lonely, crowded = _split(members)
    pairs, links = reach(couples.union(_direct_pairs(lonely)), alike), []
    enough = DIRECT_PAIRS * nodes.count()
    rounds, before, inside = 0, np.inf, np.inf
    while rounds < PIVOT_ROUNDS or enough < inside < SHRINKS * before:
        around = crowded.filter("node != center")
        spokes = reach(around.select(F.col("node").alias("a"), F.col("center").alias("b")), edge)
        sets = _elements(pairs.union(spokes), nodes, texts, shingle_words, order)
        links.append(_linked(pairs, sets, similar))
        compared = _compare(spokes, sets)
        likeness = F.col("common") / (F.col("n_x") + F.col("n_y") - F.col("common"))
        star = stored(compared.filter(likeness >= edge - 1e-9).select(
            F.col("b").alias("center"), F.col("a").alias("node"),
            similar.linked(F.col("common"), F.col("n_x"), F.col("n_y")).alias("linked"),
            (likeness < 1 - RADIUS).alias("far"), F.col("n_x").alias("n"), F.col("n_y").alias("n_center"),
            F.array_except("x", "y").alias("added"), F.array_except("y", "x").alias("removed")), "near-stars")
        links.append(star.filter("linked").select(F.col("center").alias("a"), F.col("node").alias("b")))
        settled = star.filter("not far").select("center", "node")
        lonely, crowded = _split(stored(
            around.join(settled, ["center", "node"], "left_anti").drop("center"), "near-members"))
        pairs = reach(_around_pivots(star, similar).union(_direct_pairs(lonely)), alike)
        rounds += 1
        if rounds >= PIVOT_ROUNDS:
            before, inside = inside, _pairs_inside(crowded)
    pairs = pairs.union(reach(_direct_pairs(crowded), alike))
    links.append(_linked(pairs, _elements(pairs, nodes, texts, shingle_words, order), similar))
    roots = link_components(reduce(DataFrame.union, links), "a", "b")

    grouped = nodes.select("key", "n_shingles", "node").join(
        roots.select(F.col("node"), F.col("component").alias("root")), "node", "left").select(
        "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("group"))
    smallest = grouped.filter("group is not null").groupBy("group").agg(F.min("key").alias("first"))
    return grouped.join(smallest, "group", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("first", "key").alias("component_id"))
