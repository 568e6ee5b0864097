"""Near duplicates by SimHash fingerprints, linked exactly within a Hamming distance.

A text's fingerprint has 64 bits; each is set if it is set in more than half of the
hashes of the text's word n-grams, repeats included.  Equal fingerprints are joined
once, whatever number of texts has them.

1. **Buckets.**  The bits are cut into blocks.  Two fingerprints that differ in at
   most ``distance`` bits agree on all but ``distance`` blocks, so every fingerprint
   goes into one bucket for each choice of blocks that may agree.  The number of
   blocks follows the number of fingerprints, so that a bucket holds few unrelated ones.
2. **Distance tables.**  In a bucket, the distances of all fingerprints to reference
   fingerprints are computed first.  By the triangle inequality two fingerprints are
   at least as far apart as their distances to any reference differ, so a pair with
   a larger difference in some coordinate is discarded.  The distance of the others
   is computed.
3. **Crowded buckets** take their references from their own members until each member
   is near one.  A member is linked to its reference, not to every other member;
   pairs are looked at only between the neighbourhoods of different references, and
   only until a first link joins them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm import wordscan
from campuslake.llm.storage import stored
from campuslake.operators.graph import link_components

BITS = 64
REFERENCES = 16
CROWDED = 24
_ROWS = 1 << 16


def _ngram_hashes(text: bytes, size: int, seed: int) -> np.ndarray:
    """Hashes of the text's n-grams; of its whole word sequence if it has fewer words."""
    words = text.lower().split()        # of bytes: only A-Z, and only the six ASCII blanks
    if not words:
        return np.empty(0, dtype=np.uint64)
    at = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    ends = at[min(size, len(words)):] - 1
    body, digest = memoryview(b" ".join(words)), xxhash.xxh64_intdigest
    return np.fromiter((digest(body[a:b], seed) for a, b in zip(at.tolist(), ends.tolist())),
                       dtype=np.uint64, count=len(ends))


def _fingerprint(hashes: np.ndarray) -> bytes:
    """The bits that more than half of the hashes have, highest first."""
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _ROWS):
        octets = hashes[at:at + _ROWS].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def fingerprint_texts(documents: DataFrame, text: str = "text", column: str = "fingerprint",
                      words: int = 4, seed: int = 42) -> DataFrame:
    """Add the SimHash of ``text`` as a long of 64 bits; all other columns stay.

    Texts are lower-cased (A-Z); their n-grams of ``words`` words, joined by single
    spaces, are hashed by XXH64.  A shorter text counts as one n-gram; one without
    words, or a missing one, has the fingerprint 0.  An existing ``column`` is replaced.
    """
    def describe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            prints = b"".join(_fingerprint(_ngram_hashes((t.as_py() or "").encode(), words, seed)) for t in texts)
            yield pa.array(np.frombuffer(prints, ">i8").astype(np.int64))

    return documents.withColumn(column, F.arrow_udf(describe, "long")(F.col(text)))


def _masks(n_fingerprints: int, distance: int) -> np.ndarray:
    """Bits on which near fingerprints may agree: one of these masks fits every near pair."""
    blocks = distance + 1
    while BITS * (blocks - distance) // blocks < np.log2(n_fingerprints + 1) + 2 and blocks < 2 * distance + 4:
        blocks += 1
    edges = np.linspace(0, BITS, blocks + 1).round().astype(int)
    block = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:])]
    return np.array([sum(chosen) for chosen in combinations(block, blocks - distance)], dtype=np.uint64)


def _table(fingerprints: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Hamming distances, one row per reference."""
    return np.bitwise_count(fingerprints[None, :] ^ references[:, None]).astype(np.int8)


def _near_in_small(prints: np.ndarray, bucket_end: np.ndarray, references: np.ndarray,
                   distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs inside many small buckets that lie one after the other."""
    table, at = _table(prints, references), np.arange(len(prints))
    for lag in range(1, CROWDED):
        at = at[at + lag < bucket_end[at]]
        if not len(at):
            return
        left = at
        for coordinate in table:
            left = left[np.abs(coordinate[left] - coordinate[left + lag]) <= distance]
        a, b = prints[left], prints[left + lag]
        near = np.bitwise_count(a ^ b) <= distance
        yield a[near], b[near]


def _near_in_crowd(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one bucket which near pairs connect."""
    home = np.full(len(prints), -1)
    references, rows = [], []
    while (home < 0).any():
        reference = prints[int((home < 0).argmax())]
        row = _table(prints, np.array([reference]))[0]
        near = np.flatnonzero(row <= distance)
        yield np.full(len(near), reference), prints[near]
        home[near[home[near] < 0]] = len(references)
        references.append(reference)
        rows.append(row)
    group = np.arange(len(references))      # references joined so far, by their smallest number
    for i, row in enumerate(rows):          # members near two references join their groups
        for other in np.unique(group[home[row <= distance]]):
            group[group == other] = group[i]
    members = np.argsort(home, kind="stable")
    starts = np.searchsorted(home[members], np.arange(len(references) + 1))
    centers = np.array(references, dtype=np.uint64)
    for i, row in enumerate(rows):
        apart = np.bitwise_count(centers ^ centers[i])
        for j in np.flatnonzero((apart <= 3 * distance) & (np.arange(len(centers)) > i)):
            if group[i] == group[j]:
                continue
            x, y = members[starts[i]:starts[i + 1]], members[starts[j]:starts[j + 1]]
            x, y = x[rows[j][x] <= 2 * distance], y[row[y] <= 2 * distance]
            for one in x:
                close = y[(np.abs(row[y] - row[one]) <= distance) & (np.abs(rows[j][y] - rows[j][one]) <= distance)]
                close = close[np.bitwise_count(prints[close] ^ prints[one]) <= distance]
                if len(close):
                    yield prints[[one]], prints[close[:1]]
                    group[group == group[j]] = group[i]
                    break


def near_fingerprints(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints connected by pairs within ``distance`` bits.

    ``fingerprints`` has one column of distinct longs.  Every link joins two that are
    near; of a crowd near each other only some links are given.
    """
    masks = _masks(fingerprints.count(), distance)
    references = np.random.default_rng(11).integers(0, 2**64, REFERENCES, dtype=np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.asarray(batch.column(0)).view(np.uint64)
            for i, mask in enumerate(masks):
                bucket = wordscan.mix((prints & mask) + np.uint64(i))
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), batch.column(0)],
                                                 names=["bucket", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near(buckets: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
            sizes = np.diff(np.concatenate([starts, [len(buckets)]]))
            small = np.repeat((sizes > 1) & (sizes <= CROWDED), sizes)
            kept = sizes[(sizes > 1) & (sizes <= CROWDED)]
            yield from _near_in_small(prints[small], np.repeat(np.cumsum(kept), kept), references, distance)
            for start, size in zip(starts[sizes > CROWDED].tolist(), sizes[sizes > CROWDED].tolist()):
                yield from _near_in_crowd(prints[start:start + size], distance)

        kept = []       # rows of the last bucket seen, which the next batch may continue
        for batch in batches:
            part = [np.asarray(c) for c in batch.columns]
            if not len(part[0]):
                continue
            if part[0][0] == part[0][-1] and (not kept or kept[0][0][0] == part[0][0]):
                kept.append(part)
                continue
            buckets, prints = (np.concatenate(c) for c in zip(*kept, part))
            last = int(np.searchsorted(buckets, buckets[-1]))
            yield from _link_batches(near(buckets[:last], prints[:last].view(np.uint64)))
            kept = [[buckets[last:], prints[last:]]]
        if kept:
            buckets, prints = (np.concatenate(c) for c in zip(*kept))
            yield from _link_batches(near(buckets, prints.view(np.uint64)))

    dealt = fingerprints.mapInArrow(deal, "bucket long, print long")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def _link_batches(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for a, b in pairs:
        different = a != b
        if different.any():
            yield pa.RecordBatch.from_arrays([pa.array(a[different].view(np.int64)),
                                              pa.array(b[different].view(np.int64))], names=["a", "b"])


def group_by_fingerprint(documents: DataFrame, distance: int = 4, text: str = "text",
                         key: str = "doc_id") -> DataFrame:
    """Return (key, fingerprint, component_id), one row per document.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key that can be reached by links.  Texts without
    words, and missing ones, share the fingerprint 0 and are linked like any other.
    Repeated keys are separate documents; a missing key never names a group that has
    another one.  Fingerprints are given as 16 hexadecimal digits.  Other columns are dropped.
    """
    printed = stored(fingerprint_texts(documents.select(F.col(key).alias("key"), F.col(text).alias("text")))
                     .select("key", F.col("fingerprint").alias("print")), "fingerprints")
    firsts = stored(printed.groupBy("print").agg(F.min("key").alias("first")), "fingerprint-firsts")
    roots = link_components(near_fingerprints(firsts.select("print"), distance), "a", "b")
    rooted = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return printed.join(named.select("print", "component_id"), "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
