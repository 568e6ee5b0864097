"""Mixing document sources to target weights.

Each source has a weight.  Its target is its share of all words by weight, but
at most ``MAX_REPEATS`` times its own words; what that leaves over is shared by
the other sources by weight, until no target is above its limit.

Sainte-Laguë apportionment gives the words of the mix, as whole numbers, to the
sources by the highest quotients ``target / (2 k + 1)``, and in the same way each
source's words to its shards by their size.  So a source meets its target to about
a word, however small it is against the whole.  Within
a shard the documents lie in a seeded random order, end to end, as often as
needed, and the shard's quota is taken from the front.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.quality_rules import NOT_BLANK
from campuslake.llm.storage import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Words of a shard, and the most shards of a source: those of larger sources grow instead.
SHARD_WORDS, MOST_SHARDS = 500_000, 1 << 16


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: ``seats`` go one by one to the highest ``votes / (2 * seats won + 1)``.

    Starts from a divisor that gives out slightly too few, so only as many steps
    as there are parties remain.  Ties go to the earlier party.
    """
    votes = np.asarray(votes, dtype=np.float64)
    won = np.zeros(len(votes), dtype=np.int64)
    if seats <= 0 or votes.sum() <= 0:
        return won
    # each party wins at most votes / divisor + 1/2, so this total is at most `seats`
    divisor = votes.sum() / max(seats - len(votes) / 2, 0.5)
    start = np.floor(votes / divisor + 0.5).astype(np.int64)
    if start.sum() <= seats:
        won = start
    queue = [(-v / (2 * w + 1), i) for i, (v, w) in enumerate(zip(votes, won)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        i = queue[0][1]
        won[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


def targets(sizes: np.ndarray, weights: np.ndarray, repeats: float = MAX_REPEATS) -> np.ndarray:
    """Words of each source in the mix: shares by weight, none above ``repeats * size``."""
    sizes, weights = np.asarray(sizes, dtype=np.float64), np.asarray(weights, dtype=np.float64)
    limit = repeats * sizes
    out, open_ = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while open_.any():
        left = sizes.sum() - out[~open_].sum()
        share = left * weights / weights[open_].sum()
        over = open_ & (share > limit)
        if not over.any():
            out[open_] = share[open_]
            break
        out[over] = limit[over]
        open_ &= ~over
    return out


def _plan_sources(weights: tuple[int, ...], shard_words: int):
    """Targets and whole words of all sources; the table has one row per source."""
    def plan(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("source", na_position="last", ignore_index=True)
        w = np.array([weights[i % len(weights)] for i in range(len(table))])
        table["target"] = targets(table["source_size"].to_numpy(), w)
        table["words"] = apportion(table["target"].to_numpy(), int(table["source_size"].sum()))
        table["n_shards"] = np.minimum(table["source_size"] // shard_words + 1, MOST_SHARDS)
        return table[["source", "source_size", "target", "words", "n_shards"]]
    return plan


def _plan_shards(table: pd.DataFrame) -> pd.DataFrame:
    """Words that each shard of one source gives to the mix."""
    table = table.sort_values("shard", ignore_index=True)
    size = table["shard_size"].to_numpy()
    quota = apportion(size, int(table["words"].iloc[0]))
    table["quota"] = np.minimum(quota, MAX_REPEATS * size)
    return table[["source", "shard", "shard_size", "quota"]]


def _words(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(NOT_BLANK + "+")).cast("long")


def mix_sources(documents: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS,
                text: str = "text", source: str = "source", key: str = "doc_id",
                shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add size, source_size, target and taken; every document stays one row.

    ``size`` is the words of the text (none if missing), ``taken`` the words the
    mix takes from the document, repeats counted: between 0 and MAX_REPEATS
    times its size.  Sources take ``weights`` in turn in code point order, the
    missing source last.  Equal rows and seed give an equal mix, whatever the
    order of rows and files.  Existing columns with the four names are replaced.

    The texts themselves are never shuffled: the plan is made from sizes, and
    ends in one row per shard that says how often its documents are taken whole
    (``rounds``), and up to which place in the random order once more.
    """
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    sizes = stored(documents.select(F.col(source).alias("source"), _words(text).alias("size"),
                                    place.alias("place")), "mix-sizes")
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .groupBy().applyInPandas(
            _plan_sources(weights, shard_words),
            "source string, source_size long, target double, words long, n_shards long"),
        "mix-sources")

    def shard(n_shards: Column) -> Column:
        return F.pmod(F.xxhash64("place"), n_shards)

    dealt = (sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("d.source", "size", "place", "words",
                     shard(F.col("n_shards")).alias("shard")))
    quotas = (dealt.groupBy("source", "shard", "words").agg(F.sum("size").alias("shard_size"))
              .groupBy("source").applyInPandas(
                  _plan_shards, "source string, shard long, shard_size long, quota long")
              .filter("shard_size > 0")
              .withColumn("rounds", F.expr("quota div shard_size"))
              .withColumn("rest", F.expr("quota % shard_size")))

    # the document at which a shard's last, partial round ends; equal rows share a place
    order = Window.partitionBy("source", "shard").orderBy("place")
    places = (dealt.groupBy("source", "shard", "place")
              .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("size").over(order) - F.col("size")))
    ends = (places.alias("p").join(
        quotas.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source"))
        & (F.col("p.shard") == F.col("q.shard"))
        & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
        .select("q.source", "q.shard", "rounds", F.col("place").alias("end_place"),
                F.expr("(rest - before) div n").alias("end_words")))
    ends = stored(ends, "mix-shards")

    added = ["size", "source_size", "target", "taken"]
    left = documents.drop(*added).withColumns({"_mix_size": _words(text), "_mix_place": place})
    planned = left.join(
        sources.select(F.col("source").alias("_mix_source"), "source_size", "target",
                       F.col("n_shards").alias("_mix_shards")),
        F.col(source).eqNullSafe(F.col("_mix_source")))
    planned = planned.withColumn(
        "_mix_shard", F.pmod(F.xxhash64("_mix_place"), F.col("_mix_shards")))
    ends = ends.select(F.col("source").alias("_end_source"), F.col("shard").alias("_end_shard"),
                       F.col("rounds").alias("_end_rounds"), F.col("end_place").alias("_end_place"),
                       F.col("end_words").alias("_end_words"))
    once_more = (F.when(F.col("_mix_place") < F.col("_end_place"), F.col("_mix_size"))
                 .when(F.col("_mix_place") == F.col("_end_place"), F.col("_end_words")).otherwise(0))
    taken = F.coalesce(F.col("_end_rounds") * F.col("_mix_size") + once_more, F.lit(0)).cast("long")
    return (planned.join(ends, F.col("_mix_source").eqNullSafe(F.col("_end_source"))
                         & (F.col("_mix_shard") == F.col("_end_shard")), "left")
            .select(*[F.col(f"`{c}`") for c in documents.columns if c not in added],
                    F.col("_mix_size").alias("size"), "source_size", "target", taken.alias("taken")))
