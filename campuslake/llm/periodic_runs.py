"""Stretches of a text that repeat with a period, found by multi-scale minimizers.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, with the smallest such period, at least ``repeats`` periods and
``shortest`` words long, and not extendable on either side.

Periods up to SHORT are found by comparing the words with themselves at that lag.
Longer periods are searched scale by scale.  The scale of span ``k`` covers the
periods above ``k / 1.5`` up to ``k``:

1. Every position gets a hash of the ``k`` words that begin there, and every
   window of ``k / 3`` positions marks its smallest hash, its minimizer.
2. Two windows one period apart inside a run hold the same words, so they mark
   positions exactly one period apart.  No other position between them has an
   equal hash, because a span of at least one period fixes the place in the period.
3. Consecutive equal minimizers whose distance belongs to the scale are the seeds.
   Each is extended word by word to both sides, which also confirms it.

A run of ``repeats >= 3`` periods is long enough to hold two such windows.  Many
texts are searched at once: a word of its own between two texts ends every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from campuslake.llm import wordscan

SHORT = 12
RESULT = "struct<n_runs: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, " \
         "collapsed: string>"


def _identities(scan: wordscan.Words) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    lengths = scan.end - scan.start
    letters = np.zeros(len(scan.data) + 1, dtype=np.int8)
    letters[scan.start] += 1
    np.subtract.at(letters, scan.end, 1)    # an end may be the next text's first byte
    body = scan.data[np.cumsum(letters[:-1], dtype=np.int8) > 0]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(body)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _spans(hashes: np.ndarray, half: int, k: int) -> np.ndarray:
    """Hashes of ``k`` words from hashes of ``half`` words, where half <= k <= 2 * half."""
    count = len(hashes) - (k - half)
    return wordscan.mix(hashes[:count] * np.uint64(0xD6E8FEB86659FD93) + hashes[k - half:])


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The extreme value of every window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest of some window of ``width`` positions."""
    lowest = _extreme(hashes, width, np.minimum)
    edge = np.zeros(width - 1, dtype=np.uint64)
    highest = _extreme(np.concatenate([edge, lowest, edge]), width, np.maximum)
    return np.flatnonzero(hashes == highest)


def _same_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two equally long arrays are equal, looked up in growing steps."""
    at, step = 0, 64
    while at < len(a):
        differs = a[at:at + step] != b[at:at + step]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return len(a)


def _seeds(hashes: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
    """(period, position) of consecutive equal minimizers at the scale of span ``k``, in order."""
    marked = _minimizers(hashes, k // 3)
    marked = marked[np.argsort(hashes[marked], kind="stable")]
    apart = np.diff(marked)
    found = (hashes[marked[1:]] == hashes[marked[:-1]]) & (3 * apart > 2 * k) & (apart <= k)
    order = np.lexsort([marked[:-1][found], apart[found]])
    return zip(apart[found][order].tolist(), marked[:-1][found][order].tolist())


def find_runs(words: np.ndarray, longest: int, shortest: int = 24, repeats: int = 3) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, by start, then period.

    ``longest`` is the length of the longest text in ``words``.
    """
    n, found = len(words), []

    def add(starts: np.ndarray, ends: np.ndarray, period: int) -> None:
        fits = ends - starts >= max(shortest, repeats * period)
        found.append(np.stack([starts[fits], ends[fits] - starts[fits], np.full(fits.sum(), period)], axis=1))

    for lag in range(1, min(SHORT, longest // repeats) + 1):
        same = np.zeros(n - lag + 2, dtype=np.int8)
        same[1:-1] = words[:-lag] == words[lag:]
        turns = np.flatnonzero(same[1:] != same[:-1])
        add(turns[::2], turns[1::2] + lag, lag)

    half, hashes, k = 1, wordscan.mix(words.astype(np.uint64) + np.uint64(1)), SHORT
    while 2 * k // 3 < longest // repeats and k < n:
        k = k * 3 // 2
        while 2 * half <= k and 2 * half <= n:
            half, hashes = 2 * half, _spans(hashes, half, 2 * half)
        if k > n:
            break
        last = (0, 0)
        for period, at in _seeds(_spans(hashes, half, k), k):
            if last[0] == period and at < last[1]:
                continue        # inside the stretch that an earlier seed gave
            end = at + period + _same_ahead(words[at:n - period], words[at + period:])
            start = at - _same_ahead(words[:at][::-1], words[period:at + period][::-1])
            add(np.array([start]), np.array([end]), period)
            last = (period, end)
    runs = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
    # a multiple of a run's period gives the same stretch: the smallest one stays
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _describe(scan: wordscan.Words, shortest: int, repeats: int) -> Iterator[dict]:
    """Runs and collapsed text of each text of a slice."""
    n_words = np.diff(scan.bounds)
    texts = np.arange(scan.n_texts)
    # one word of its own before each text
    place = np.arange(len(scan.start)) + np.repeat(texts, n_words) + 1
    words = np.empty(len(scan.start) + scan.n_texts, dtype=np.int64)
    words[place] = _identities(scan)
    words[scan.bounds[:-1] + texts] = -2 - texts
    runs = find_runs(words, int(n_words.max(initial=0)), shortest, repeats)
    text_of = np.searchsorted(scan.bounds[:-1] + texts, runs[:, 0], side="right") - 1
    runs[:, 0] -= text_of + 1

    repeated = np.zeros(len(scan.start) + 1, dtype=np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeated[:-1]) == 0
    runs[:, 0] -= scan.bounds[text_of]
    limits = np.searchsorted(text_of, np.arange(scan.n_texts + 1))
    body = scan.data.tobytes()
    for i in range(scan.n_texts):
        a, b = scan.bounds[i], scan.bounds[i + 1]
        pieces = [body[s:e] for s, e in zip(scan.start[a:b][kept[a:b]].tolist(),
                                            scan.end[a:b][kept[a:b]].tolist())]
        own = runs[limits[i]:limits[i + 1]].tolist()
        yield {"n_runs": len(own), "collapsed": b" ".join(pieces).decode(),
               "runs": [{"start": s, "length": l, "period": p} for s, l, p in own]}


def collapse_runs(documents: DataFrame, text: str = "text", column: str = "repeats",
                  shortest: int = 24, repeats: int = 3) -> DataFrame:
    """Add a struct (n_runs, runs, collapsed) as ``column``; all other columns stay.

    ``runs`` lists (start, length, period) in words, numbered from 0, by start, then
    period.  ``collapsed`` is the text without the words that repeat: of each run only
    the first period stays, and the words are joined by single spaces.  A missing or
    empty text has no runs and collapses to an empty one.  An existing column called
    ``column`` is replaced.  ``repeats`` must be at least 3.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than 3 periods are not searched for")
    kind = to_arrow_type(DataType.fromDDL(RESULT))
    documents = documents.select("*", F.col(text).alias("_text")).drop(column)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for scan in wordscan.slices(batch.column("_text"))
                    for row in _describe(scan, shortest, repeats)]
            yield batch.drop_columns("_text").append_column(column, pa.array(rows, type=kind))

    schema = documents.drop("_text").schema.add(column, DataType.fromDDL(RESULT))
    return documents.mapInArrow(describe, schema)


def digest_runs(documents: DataFrame, key: str = "doc_id", column: str = "repeats") -> DataFrame:
    """One row per document: its number of runs, its strongest run, and digests of runs and text.

    The strongest run has the most periods, compared exactly; of equals the first.
    Its columns are null for a text without runs.
    """
    stronger = ("aggregate({0}.runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, r) -> "
                "if(best is null or r.length * best.period > best.length * r.period, r, best))").format(column)
    lines = F.transform(F.col(column)["runs"], lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return documents.select(
        key, F.col(column)["n_runs"].alias("n_runs"), F.expr(stronger).alias("best"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size(lines) > 0, "\n").otherwise("")), 256)
        .alias("runs_sha256"),
        F.sha2(F.col(column)["collapsed"], 256).alias("collapsed_sha256"),
    ).select(key, "n_runs", "best.start", "best.length", "best.period",
             F.expr("1000 * best.length div best.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
