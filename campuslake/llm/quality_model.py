"""Learned quality scores of whole texts.

Features describe a text's form: word lengths, symbols, capitals, repeated
words and lines, function words.  They are computed for many texts at once from
the bytes of an Arrow batch.  The model is an additive one, see
``additive_model``, fitted on a bounded sample of labelled texts and then
applied to every text in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm import wordscan
from campuslake.llm.additive_model import AdditiveModel, fit
from campuslake.llm.quality_rules import STOP_WORDS

#: At most so many labelled texts are used for fitting, taken by the hash of their key.
SAMPLE_ROWS = 20_000

FEATURES = ("log_words", "word_bytes", "symbols", "capitals", "marks", "digits", "stops",
            "same_as_last", "distinct_words", "top_word", "words_per_line", "repeated_lines",
            "non_ascii")

_LETTERS = [*range(65, 91), *range(97, 123)]


def _among(codes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(codes)] = True
    return out


_CLASSES = {"symbols": _among(b"#*$%&|<>"), "capitals": _among(range(65, 91)), "letters": _among(_LETTERS),
            "marks": _among(b"!?"), "digits": _among(range(48, 58)), "non_ascii": _among(range(128, 256))}


def _stop_hashes() -> np.ndarray:
    text = " ".join(STOP_WORDS)
    return np.unique(next(wordscan.slices(pa.array([text]))).hashes())


def _of_slice(scan: wordscan.Words, stops: np.ndarray) -> np.ndarray:
    n = np.diff(scan.bounds)
    words = np.maximum(n, 1)

    def per_text(where: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(where, scan.text_start))

    count = {name: per_text(np.flatnonzero(table[scan.data])) for name, table in _CLASSES.items()}
    size = np.diff(scan.text_start)
    hashes = scan.hashes()
    at_word = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[scan.bounds])
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    inner = scan.bounds[:-1][n > 0]
    same[inner] = False
    stop = stops[np.minimum(np.searchsorted(stops, hashes), len(stops) - 1)] == hashes

    # lines as runs of words between line feeds
    breaks = np.flatnonzero(scan.data == 10)
    line = np.searchsorted(breaks, scan.start)
    new_line = np.ones(len(hashes), dtype=bool)
    new_line[1:] = line[1:] != line[:-1]
    new_line[inner] = True
    first = np.flatnonzero(new_line)
    place = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    weight = wordscan.mix(place.astype(np.uint64)) | np.uint64(1)
    lines = np.add.reduceat(hashes * weight, first) if len(first) else np.empty(0, np.uint64)
    line_bounds = np.searchsorted(first, scan.bounds)

    distinct, top, repeated = np.ones(len(n)), np.zeros(len(n)), np.zeros(len(n))
    for i in np.flatnonzero(n):
        of_text = np.sort(hashes[scan.bounds[i]:scan.bounds[i + 1]])
        starts = np.flatnonzero(np.concatenate([[True], of_text[1:] != of_text[:-1]]))
        distinct[i] = len(starts) / n[i]
        top[i] = np.diff(np.append(starts, n[i])).max() / n[i]
        own = lines[line_bounds[i]:line_bounds[i + 1]]
        if len(own) > 1:
            repeated[i] = 1 - len(np.unique(own)) / len(own)
    return np.column_stack([
        np.log2(n + 1), (size - n) / words, count["symbols"] / words,
        count["capitals"] / np.maximum(count["letters"], 1), count["marks"] / words,
        count["digits"] / words, at_word(stop) / words, at_word(same) / words, distinct, top,
        n / np.maximum(np.diff(line_bounds), 1), repeated, count["non_ascii"] / np.maximum(size, 1)])


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; a missing text counts as empty."""
    stops = _stop_hashes()
    parts = [_of_slice(s, stops) for s in wordscan.slices(texts)]
    return np.vstack(parts) if parts else np.empty((0, len(FEATURES)))


def fit_quality(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled documents; labels lie between 0 and 1.

    A document with several labels counts with their mean.  Unlabelled documents
    and labels without a document are ignored.
    """
    sample = (labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("key")).agg(F.avg(label).alias("target"))
              .orderBy(F.xxhash64("key"), "key").limit(sample_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("target"), pa.array(list(rows), pa.list_(pa.float64()))],
                names=["key", "target", "features"])

    # the sample is bounded by sample_rows, so is what comes back
    rows = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(F.broadcast(sample), "key")
            .mapInArrow(describe, f"key {documents.schema[key].dataType.simpleString()}, "
                                  "target double, features array<double>")
            .dropDuplicates(["key"]).toPandas().sort_values("key"))
    x = np.array(rows["features"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit(x, rows["target"].to_numpy(dtype=np.float64))


def score_quality(documents: DataFrame, model: AdditiveModel, text: str = "text",
                  column: str = "score") -> DataFrame:
    """Add each text's probability of being good as a double column; all rows stay.

    Missing and empty texts get the score of a text without words.  An existing
    column called ``column`` is replaced.
    """
    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array(model.score(features(texts)), type=pa.float64())

    return documents.withColumn(column, F.arrow_udf(scores, "double")(F.col(text)))
