"""Graph algorithms on the bipartite graph of students and the events they attend.

No algorithm builds the student-student or event-event graph: both
alternate between the two sides of the bipartite edge list, so the work per
round is linear in the number of (student, event) edges however many
students one event has.  Each round's state is stored below the shared
checkpoint folder, which keeps the lineage short and lets a lost executor
recompute only the current round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslake.session import ensure_checkpoint_dir, stored

#: Edges of one block of the walk, so that a task holds a block in memory.
BLOCK_EDGES = 8_000_000


def link_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every node of an undirected graph, labelled by its smallest node.

    Alternates two steps until the edges form one star per component: every node
    links its larger neighbours to the smallest one it knows ("large star"), then
    itself and its smaller neighbours ("small star").  Long chains fold up in a
    number of rounds that grows with the logarithm of their length, and no step
    gathers a node's neighbours in one place.  Returns (node, component).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    links = (edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (links.select(F.col("v").alias("u"), F.col("u").alias("v")).join(lowest, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))))
        links = small.distinct().checkpoint()
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                         F.bit_xor(F.xxhash64("v", "u"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every ``left`` node, labelled by its smallest ``left`` id.

    Two left nodes are connected when they share a right node.  Every left node is
    linked to the smallest one of each of its right nodes, which takes no more links
    than there are edges.  Returns (left, component).
    """
    edges = edges.select(left, right).distinct()
    smallest = edges.groupBy(right).agg(F.min(left).alias("_first"))
    linked = link_components(edges.join(smallest, right), left, "_first")
    return edges.select(left).distinct().join(linked, F.col(left) == F.col("node"), "left").select(
        left, F.coalesce("component", left).alias("component"))


def _pass_on(right: str):
    """A function that moves the shares of one block's right nodes to its left nodes and back."""
    def pass_on(lists: pa.Table, shares: pa.Table) -> pa.Table:
        nodes, share = shares[right].to_numpy(), shares["_share"].to_numpy()
        order = np.argsort(nodes)
        nodes, share = nodes[order], share[order]
        neighbours = lists["_neighbours"].combine_chunks()
        sizes = pc.list_value_length(neighbours).to_numpy()
        at = np.searchsorted(nodes, neighbours.flatten().to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        mass = np.bincount(owner, share[at], len(sizes)) / sizes
        return pa.table({right: nodes, "_in": np.bincount(at, mass[owner], len(nodes))})
    return pass_on


def bipartite_walk_rank(edges: DataFrame, left: str, right: str, damping: float = 0.85,
                        tolerance: float = 1e-9, max_rounds: int = 1000) -> DataFrame:
    """PageRank of ``right`` nodes for the walk right -> random left -> random right.

    That walk is the random walk on the right-node graph whose edge weights
    are shared left nodes, computed without materialising that graph.  Repeated
    edges count once.

    Left nodes are dealt into blocks as lists of their right nodes.  A round sends each
    block one number for each of its right nodes and gets one back, instead of one for
    each edge.  The walk is reversible, so the scores are found by conjugate gradients,
    which take fewer rounds than following the walk step by step.  A round's residual is
    what one more step of the walk would change.

    Scores sum to 1.  Raises an error if they do not settle within
    ``max_rounds``.  Returns (right, degree, score, rounds).
    """
    spark = edges.sparkSession
    lists = stored(edges.filter(F.col(left).isNotNull() & F.col(right).isNotNull())
                   .groupBy(left).agg(F.collect_set(right).alias("_neighbours")), "neighbours")
    total = lists.agg(F.sum(F.size("_neighbours"))).first()[0] or 0
    blocks = max(spark.sparkContext.defaultParallelism, total // BLOCK_EDGES + 1)
    lists = lists.select(F.pmod(F.xxhash64(left), F.lit(blocks)).cast("int").alias("_block"), "_neighbours")
    nodes = stored(lists.select("_block", F.explode("_neighbours").alias(right))
                   .groupBy(right, "_block").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy(right).agg(F.sum("_n").alias("degree"), F.collect_list("_block").alias("_blocks")), "nodes")
    start = (1 - damping) / max(nodes.count(), 1)
    # the scores so far, what is missing in them, and the direction of the next change
    state = nodes.select("*", F.lit(0.0).alias("_score"), F.lit(start).alias("_rest"), F.lit(start).alias("_change"))
    product = lambda a, b: F.sum(a * b / F.col("degree"))
    size = state.agg(product(F.col("_rest"), F.col("_rest"))).first()[0]
    schema = T.StructType([nodes.schema[right], T.StructField("_in", T.DoubleType())])
    rounds, missing = 0, None if size is None else 1.0
    while missing is not None and missing >= tolerance:
        if rounds == max_rounds:
            raise RuntimeError(f"scores still change by {missing} after {max_rounds} rounds")
        rounds += 1
        shares = state.select(F.explode("_blocks").alias("_block"), right, (F.col("_change") / F.col("degree")).alias("_share"))
        back = (lists.groupBy("_block").cogroup(shares.groupBy("_block")).applyInArrow(_pass_on(right), schema)
                .groupBy(right).agg(F.sum("_in").alias("_in")))
        state = stored(state.join(back, right).withColumn("_effect", F.col("_change") - damping * F.col("_in")).drop("_in"),
                       "walk")
        step = size / state.agg(product(F.col("_change"), F.col("_effect"))).first()[0]
        rest = F.col("_rest") - step * F.col("_effect")
        before, (size, missing) = size, state.agg(product(rest, rest), F.sum(F.abs(rest))).first()
        state = state.select(right, "degree", "_blocks", (F.col("_score") + step * F.col("_change")).alias("_score"),
                             rest.alias("_rest"), (rest + size / before * F.col("_change")).alias("_change"))
    return state.select(right, "degree", (F.col("_score") + F.col("_rest")).alias("score"), F.lit(rounds).alias("rounds"))
