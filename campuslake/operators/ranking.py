"""Ranking operators that stay distributed.

``rank_by_score`` reproduces SQL ``RANK() OVER (ORDER BY score DESC)`` without
moving the ranked rows into one partition: it ranks the histogram of distinct
scores (one row per score, however many rows share it) and joins the ranks back.

``top_k_per_group`` keeps the first k rows of every group in two stages, so a
group holding a large share of all rows never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Score intervals for each doubling of the score; an interval is one task's share of a histogram.
INTERVALS = 1024


def _interval(score: str) -> Column:
    """A whole number that never falls when the score rises; NULL for a missing score.

    There are at most about four million numbers, whatever the scores.
    """
    value = F.col(score).cast("double")
    size = F.floor(F.log2(F.least(F.abs(value), F.lit(1.7976931348623157e308))) * INTERVALS) + 1200 * INTERVALS
    return (F.when(F.isnan(value), 1 << 40).when(value > 0, size).when(value < 0, -size)
            .when(value == 0, 0))


def rank_by_score(df: DataFrame, score: str, rank_name: str) -> DataFrame:
    """Add ``rank_name`` = 1 + number of rows with a strictly greater ``score``.

    Ties share a rank and leave gaps; NULL scores rank after every non-null
    score.  Distinct scores are numbered inside intervals, and a running sum over
    the intervals gives the rows before each, so no task sees more than one
    interval's scores.  The result is a plain query plan: nothing is run or stored
    here, and a view of it follows its sources.
    """
    hist = df.groupBy(F.col(score).alias("_score")).agg(F.count(F.lit(1)).alias("_rows"))
    hist = hist.withColumn("_interval", _interval("_score"))
    before = lambda window, order, rows: F.coalesce(
        F.sum(rows).over(window.orderBy(order.desc_nulls_last()).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
    intervals = hist.groupBy("_interval").agg(F.sum("_rows").alias("_all"))
    intervals = intervals.select(F.col("_interval").alias("_same"),
                                 before(Window.partitionBy(), F.col("_interval"), "_all").alias("_above"))
    ranks = (hist.withColumn("_within", before(Window.partitionBy("_interval"), F.col("_score"), "_rows"))
             # few numbers, each with one sum: about 60 MB at the very most
             .join(F.broadcast(intervals), F.col("_interval").eqNullSafe(F.col("_same")))
             .select("_score", (F.col("_above") + F.col("_within") + 1).cast("long").alias(rank_name)))
    return df.join(ranks, df[score].eqNullSafe(ranks["_score"])).drop("_score")


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    position: str, salt_col: str, salt_buckets: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k.

    ``order`` must be a total order (end it with a unique column).  Stage one
    keeps k rows per (group, hash bucket of ``salt_col``); stage two orders the
    at most ``k * salt_buckets`` survivors of each group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_local", F.row_number().over(first))
                 .filter(F.col("_local") <= k).drop("_local", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(position, F.row_number().over(final))
            .filter(F.col(position) <= k))


def running_position(df: DataFrame, group_cols: list[str], coarse: Column, order: list[Column],
                     name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group under ``order``.

    ``coarse`` must never decrease along ``order`` (for example the month of a
    timestamp that leads the order).  Rows are counted per (group, coarse
    value); each group's earlier coarse values give an offset, and rows are
    numbered only inside one (group, coarse value), so a group with a large
    share of all rows is spread over many tasks.
    """
    tagged = df.withColumn("_coarse", coarse)
    counts = tagged.groupBy(*group_cols, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_coarse").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_coarse",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group_cols, "_coarse").orderBy(*order)
    return (tagged.join(offsets, [*group_cols, "_coarse"])
            .withColumn(name, (F.col("_before") + F.row_number().over(within)).cast("long"))
            .drop("_coarse", "_before"))
