"""Phrases of two to four words that occur together more than their parts suggest.

All occurrences are counted, overlaps included, within pieces of text that no
punctuation or line break interrupts.  A long phrase can only be frequent if the
phrases inside it are, so the texts are read once for words, once for pairs of
frequent words, and once for chains of frequent pairs.

Counts of the longer phrases form a weighted acyclic automaton whose paths are
phrases.  Every shard lists its own paths with their counts.  The union deals all
paths by ranges of their order, so that paths with a common prefix lie together;
going through a range in order, the weight of a state is complete as soon as the
next path leaves its prefix.  A prefix that spans two ranges gets its weight from
both.  The parts of a phrase are looked up among the weights of all states.

Words are told apart by 64-bit hashes that include their language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm import wordscan
from campuslake.llm.membership import member_test
from campuslake.llm.storage import stored, temporary_results

PARTS = 64
_CUT = np.zeros(256, dtype=bool)
_CUT[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_WORD = ~_CUT
_WORD[[ord(" "), ord("\t")]] = False
PATH = ["w1", "w2", "w3", "w4"]


def _scans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, wordscan.Words, np.ndarray, np.ndarray]]:
    """(language, slice, ids of its words, whether a word and the next are in one piece)."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            own = np.uint64(xxhash.xxh64_intdigest(lang))
            for scan in wordscan.slices(texts, lower=True, word_byte=_WORD):
                if len(scan.start):
                    cuts = np.cumsum(_CUT[scan.data], dtype=np.int64)[scan.start]
                    cuts += np.repeat(np.arange(scan.n_texts) * len(scan.data), np.diff(scan.bounds))
                    yield lang, scan, wordscan.mix(scan.hashes() ^ own), cuts[1:] == cuts[:-1]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return wordscan.mix(a * np.uint64(0xD6E8FEB86659FD93) + b)


def _counted(columns: list[np.ndarray], keys: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """One row for each distinct key, with its number of occurrences."""
    _, first, n = np.unique(keys, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c[first].view(np.int64)) for c in columns] + [pa.array(n.astype(np.int64))], names=[*names, "n"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, scan, ids, _ in _scans(batches):
        ids, first, n = np.unique(ids, return_index=True, return_counts=True)
        body = scan.data.tobytes()
        words = [body[a:b].decode() for a, b in zip(scan.start[first].tolist(), scan.end[first].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(ids)), pa.array(ids.view(np.int64)), pa.array(words),
             pa.array(n.astype(np.int64))], names=["lang", "id", "word", "n"])


def _count_pairs(texts: DataFrame, frequent: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids, joined in _scans(batches):
            known = frequent(ids)
            at = np.flatnonzero(joined & known[1:] & known[:-1])
            a, b = ids[at], ids[at + 1]
            yield _counted([a, b], _pair(a, b), PATH[:2])

    return texts.mapInArrow(pairs, "w1 long, w2 long, n long").groupBy("w1", "w2").agg(F.sum("n").alias("n"))


def _count_chains(texts: DataFrame, frequent: Callable[[np.ndarray], np.ndarray], least: int) -> DataFrame:
    """Counts of phrases of three and four words (``w4`` is 0 in those of three)."""
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids, joined in _scans(batches):
            linked = np.zeros(len(ids) + 2, dtype=bool)
            linked[:len(joined)] = joined & frequent(_pair(ids[:-1], ids[1:]))
            at = np.flatnonzero(linked[:-2] & linked[1:-1])
            fourth = np.where(linked[at + 2], ids[np.minimum(at + 3, len(ids) - 1)], np.uint64(0))
            path = [ids[at], ids[at + 1], ids[at + 2], fourth]
            yield _counted(path, reduce(_pair, path), PATH)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            *path, n = (np.asarray(c) for c in batch.columns)
            leaves = np.ones(len(n), dtype=bool)
            for depth in (3, 4):
                leaves[1:] = reduce(np.logical_or, [w[1:] != w[:-1] for w in path[:depth]])
                first = np.flatnonzero(leaves)
                weight = np.add.reduceat(n, first)
                whole = weight >= least
                whole[[0, -1]] = True           # other ranges or batches may add to these
                if depth == 4:
                    whole &= path[3][first] != 0
                fourth = path[3][first] if depth == 4 else np.zeros(len(first), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[whole]) for c in (*(w[first] for w in path[:3]), fourth, weight)],
                    names=[*PATH, "n"])

    kind = "w1 long, w2 long, w3 long, w4 long, n long"
    shards = stored(texts.mapInArrow(paths, kind), "phrase-paths")
    return (shards.repartitionByRange(*PATH).sortWithinPartitions(*PATH).mapInArrow(weigh, kind)
            .groupBy(*PATH).agg(F.sum("n").alias("n")))


def _score(counts: DataFrame) -> DataFrame:
    """(phrase, a, l, r, score) of every phrase of two words or more, by its weakest cut."""
    part = lambda name, n: counts.select(F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = (counts.filter(F.size("phrase") > 1)
            .select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
            .withColumns({"first": F.slice("phrase", F.lit(1), F.col("k")),
                          "rest": F.slice("phrase", F.col("k") + 1, F.lit(len(PATH)))})
            .join(part("first", "l"), "first").join(part("rest", "r"), "rest"))
    exact = "cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r"))
    return cuts.groupBy("phrase", "a").agg(weakest.alias("cut")).select("phrase", "a", "cut.l", "cut.r", "cut.score")


def _drop_parts(scored: DataFrame) -> DataFrame:
    """Leave out phrases that occur four times out of five inside one longer phrase."""
    inner = F.expr("flatten(transform(sequence(2, size(phrase) - 1), "
                   "n -> transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))")
    longer = (scored.filter(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), F.col("a").alias("most"))
              .groupBy("phrase").agg(F.max("most").alias("most")))
    inside = F.expr("cast(100 as decimal(3, 0)) * most >= cast(80 as decimal(3, 0)) * a")
    return scored.join(longer, "phrase", "left").filter(~F.coalesce(inside, F.lit(False))).drop("most")


def find_phrases(documents: DataFrame, least: int = 30, top: int = 2000, text: str = "text",
                 language: str = "lang") -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase, at least ``least`` times, ``l`` and ``r`` the two parts of its
    weakest cut, and ``n`` all words of the language.  ``score`` is 2,000,000 a / (l + r),
    rounded down, so a phrase whose parts never occur apart scores a million.  A phrase
    that mostly occurs inside one longer phrase is left out.  Texts are lower-cased (A-Z);
    a missing text is empty and a missing language is called ``und``.  Equal scores and
    counts are ordered by the phrase.  Repeated rows count each time.
    """
    with temporary_results(documents.sparkSession):
        return stored(_find_phrases(documents, least, top, text, language), "phrases", keep=True)


def _find_phrases(documents: DataFrame, least: int, top: int, text: str, language: str) -> DataFrame:
    """The same as a plan that reads the intermediate results."""
    texts = documents.select(F.coalesce(F.col(language), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = stored(texts.mapInArrow(_words, "lang string, id long, word string, n long")
                   .groupBy("lang", "id", "word").agg(F.sum("n").alias("n")), "phrase-words")
    frequent = words.filter(F.col("n") >= least)
    pairs = stored(_count_pairs(texts, member_test(frequent.select("id"))).filter(F.col("n") >= least), "phrase-pairs")
    pair_ids = pairs.select(F.arrow_udf(lambda a, b: pa.array(_pair(
        np.asarray(a).view(np.uint64), np.asarray(b).view(np.uint64)).view(np.int64)), "long")("w1", "w2"))
    chains = _count_chains(texts, member_test(pair_ids), least).filter(F.col("n") >= least)

    counts = stored(
        frequent.select(F.array("id").alias("phrase"), "n")
        .union(pairs.select(F.array("w1", "w2"), "n"))
        .union(chains.select(F.filter(F.array(*PATH), lambda w: w != 0), "n")), "phrase-counts")
    kept = _drop_parts(stored(_score(counts), "phrase-scores")).join(
        frequent.select("lang", F.col("id").alias("head")), F.col("phrase")[0] == F.col("head")).drop("head")
    # the best of each part of a language first, so that no task ranks all its phrases
    strongest = lambda *group: F.rank().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a")))
    for group in [("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))), ("lang",)]:
        kept = kept.withColumn("rank", strongest(*group)).filter(F.col("rank") <= top)
    best = stored(kept, "phrase-best")
    spelled = (best.select("phrase", F.posexplode("phrase").alias("at", "id"))
               .join(frequent.select("id", "word"), "id").groupBy("phrase")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word")))["word"].alias("words")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(spelled, "phrase").withColumn("phrase", F.array_join("words", " ")).join(totals, "lang")
            .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
