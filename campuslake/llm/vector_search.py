"""Exact best matches by inner product of integer vectors.

MaxScore over tiles of queries and candidates.  Each dimension is a term whose
contribution to a query's score has an upper bound.  A tile's candidates come in
chunks, the longest vectors first.  The terms with the smallest bounds, as many as
cannot reach the queries' thresholds together, are non-essential for a chunk: only the
essential terms are multiplied for all its candidates, and the rest only for those that
could still compete.  What a chunk finds raises the thresholds for the next one.
The best matches of all tiles are merged per query.

Every query meets every candidate in exactly one tile, so nothing is missed;
tiles have a greatest size, so memory does not grow with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most vectors and queries of a tile, and the fewest vectors that are worth a tile.
TILE_VECTORS, TILE_QUERIES, LEAST_VECTORS = 32_768, 8_192, 2_048
BLOCK, CHUNK = 128, 4_096
#: Above this share of candidates still open, the other terms are multiplied for all at less cost.
MANY_OPEN = 0.01


def _as_integers(values: np.ndarray) -> np.ndarray:
    return np.vectorize(int, otypes=[object])(values)


def _spare_terms(bound: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """The terms that together keep each query below its threshold, smallest bounds first."""
    if not (threshold > 0).all():
        return np.zeros(bound.shape[1], dtype=bool)
    share = bound / threshold[:, None]
    order = np.argsort(share.max(axis=0), kind="stable")
    # a little below 1, so that rounding cannot leave out a candidate on the threshold
    within = np.cumsum(share[:, order], axis=1).max(axis=0) < 1 - 1e-9
    spare = np.zeros(bound.shape[1], dtype=bool)
    spare[order[within]] = True
    return spare


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query the ``k`` highest scores, ties to smaller ids: places in ``queries``, ids, scores.

    Both matrices hold whole numbers; a vector is no match for a query with its id.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    exact = largest < 2**53     # beyond exact doubles: whole numbers of any size, all terms at once
    longest_first = np.argsort(-np.square(vectors).sum(axis=1), kind="stable")
    vectors, ids = vectors[longest_first], ids[longest_first]
    found = []
    for at in range(0, len(queries), BLOCK):
        q, own = queries[at:at + BLOCK], query_ids[at:at + BLOCK]
        threshold = np.full(len(q), -np.inf)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        for start in range(0, len(vectors), CHUNK):
            v, v_ids = vectors[start:start + CHUNK], ids[start:start + CHUNK]
            if exact:
                bound = np.maximum(np.maximum(q * v.min(axis=0), q * v.max(axis=0)), 0)
                spare = _spare_terms(bound, threshold)
                partial = q[:, ~spare] @ v[:, ~spare].T
                open_ = partial >= (threshold - bound[:, spare].sum(axis=1))[:, None]
                if np.count_nonzero(open_) > MANY_OPEN * open_.size and spare.any():
                    partial += q[:, spare] @ v[:, spare].T
                    spare[:] = False
                    open_ = partial >= threshold[:, None]
            else:
                spare = np.zeros(q.shape[1], dtype=bool)
                partial = np.clip(_as_integers(q) @ _as_integers(v).T, -2**63, 2**63 - 1).astype(np.int64)
                open_ = np.ones(partial.shape, dtype=bool)
            open_ &= v_ids != own[:, None]
            if exact and start == 0 and len(v) > k:     # all terms are in: the k-th score is a threshold
                threshold = np.partition(np.where(open_, partial, -np.inf), -k, axis=1)[:, -k]
                open_ &= partial >= threshold[:, None]
            row, column = np.nonzero(open_)
            score = partial[row, column]
            if spare.any():
                score = score + np.einsum("ij,ij->i", q[np.ix_(row, spare)], v[np.ix_(column, spare)])
            best = tuple(np.concatenate(c) for c in zip(best, (row, v_ids[column], score.astype(np.int64))))
            order = np.lexsort((best[1], ~best[2], best[0]))
            row = best[0][order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            best = tuple(c[order[rank < k]] for c in best)
            if exact:
                full = rank[rank < k] == k - 1
                threshold[best[0][full]] = best[2][full]
        found.append((best[0] + at, *best[1:]))
    empty = np.empty(0, np.int64)
    return tuple(np.concatenate(c) for c in zip((empty, empty, empty), *found))


def _matrix(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of each vector, shorter vectors filled up with zeros."""
    column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(
        scale * np.asarray(column.flatten(), dtype=np.float64))
    return out


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
           key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best other rows for each row that fulfils ``is_query``.

    Returns (query_id, rank, <key>, score).  The score is the inner product of
    the vectors' components, each turned into ``floor(scale * x)``; ties go to
    the smaller key.  Vectors that are missing, or hold a missing or non-finite
    component, and rows without a key take no part.  A shorter vector counts as
    filled up with zeros; an exactly repeated row counts once.  Different vectors
    with one key are separate queries, each with its own ranks, and separate matches
    for other keys.  A query has fewer matches if there are fewer other rows, and none
    in an empty table.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & usable)
            .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"),
                    F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .dropDuplicates(["id", "v"]))
    n = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1))).first()
    blocks = n[1] // TILE_QUERIES + 1
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(n[0] // TILE_VECTORS + 1, min(cores // blocks, n[0] // LEAST_VECTORS))
    # both sides name a tile with the same type: equal numbers of different types hash to different partitions
    shard = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(blocks)).cast("int")
    candidates = rows.select("id", "v", shard.alias("shard"),
                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = rows.filter("is_query").select(
        "id", "v", F.xxhash64("v").alias("query"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        block.alias("block"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "query", "id", "score")})
        width = max(max(t["v"].combine_chunks().value_lengths().to_pylist()) for t in (left, right))
        own = np.asarray(left["id"])
        at, ids, scores = best_matches(_matrix(left["v"], width, scale), own,
                                       _matrix(right["v"], width, scale), np.asarray(right["id"]), k)
        return pa.table({"query_id": own[at], "query": np.asarray(left["query"])[at], "id": ids, "score": scores})

    found = (queries.groupBy("shard", "block").cogroup(candidates.groupBy("shard", "block"))
             .applyInArrow(tile, "query_id long, query long, id long, score long"))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
