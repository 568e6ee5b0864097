"""Half-open time intervals [start, end) within a key: overlapping pairs, overlaps, concurrency.

For pairs: Spark has no interval join, and joining on the key alone compares every pair
of intervals that share it (a venue with many events would compare them all).
Instead time is divided into cells, on several levels with ever wider cells.  An
interval lives on the level whose cells are just wide enough for it, where it touches
at most two, and looks for partners there and on all wider levels.  So an interval is
listed a few times whatever its length, and what a long one meets in its cells
is likely to overlap it.

An overlapping pair can meet in two cells; it is kept only in the one that holds the
later start (where the overlap begins), so each pair comes out once without a distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.functions.columns import hours_since_epoch

#: Hours of the narrowest cells, how much wider the next level's are, and the number of levels:
#: the widest cells hold 7,600 years.
CELL_HOURS, WIDER, LEVELS = 4, 16, 7


def _cell(ts, level) -> Column:
    return F.floor(hours_since_epoch(ts) / (CELL_HOURS * F.pow(F.lit(WIDER), level))).cast("long")


def _level(start: str, end: str) -> Column:
    """The narrowest level whose cells are as long as the interval."""
    length = hours_since_epoch(F.col(end)) - hours_since_epoch(F.col(start))
    return sum((F.when(length > CELL_HOURS * WIDER ** k, 1).otherwise(0) for k in range(LEVELS - 1)), F.lit(0))


def valid_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with both ends and a positive length."""
    return df.filter(F.col(start).isNotNull() & F.col(end).isNotNull()
                     & (F.col(end) > F.col(start)))


def overlapping_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs (a < b) of intervals with the same key that overlap.

    Returns key, ``<id>_a``, ``<id>_b``, overlap_start, overlap_end.
    """
    spans = valid_intervals(df, start, end).select(
        F.col(key).alias("_key"), F.col(id_col).alias("_id"), F.col(start).alias("_start"),
        F.col(end).alias("_end"), _level(start, end).alias("_own"))
    last = F.col("_end") - F.expr("INTERVAL 1 MICROSECOND")

    def listed(levels: Column) -> DataFrame:
        rows = spans.withColumn("_level", F.explode(levels))
        return rows.withColumn("_cell", F.explode(F.sequence(_cell(F.col("_start"), F.col("_level")),
                                                             _cell(last, F.col("_level")))))

    a, b = listed(F.array("_own")).alias("a"), listed(F.sequence("_own", F.lit(LEVELS - 1))).alias("b")
    once = (F.col("a._own") > F.col("b._own")) | (F.col("a._id") < F.col("b._id"))
    later_start = F.greatest("a._start", "b._start")
    return (a.join(b, (F.col("a._key") == F.col("b._key")) & (F.col("a._level") == F.col("b._level"))
                   & (F.col("a._cell") == F.col("b._cell")) & (F.col("a._id") != F.col("b._id")) & once
                   & (F.col("a._start") < F.col("b._end")) & (F.col("b._start") < F.col("a._end")))
            .filter(F.col("a._cell") == _cell(later_start, F.col("a._level")))
            .select(F.col("a._key").alias(key), F.least("a._id", "b._id").alias(f"{id_col}_a"),
                    F.greatest("a._id", "b._id").alias(f"{id_col}_b"), later_start.alias("overlap_start"),
                    F.least("a._end", "b._end").alias("overlap_end")))


def _month(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def overlaps_any(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Add ``overlaps``: whether a valid interval overlaps another one of the same key.

    In the order of starts an interval overlaps an earlier one if the latest end so
    far lies after its start, and a later one if the next start lies before its end.
    No pairs are formed, and a key with many intervals is split by month: only the
    latest end and the first start of each month are carried to the others.
    """
    rows = valid_intervals(df, start, end).withColumn("_month", _month(start))
    months = rows.groupBy(key, "_month").agg(F.max(end).alias("_latest"), F.min(start).alias("_first"))
    in_order = Window.partitionBy(key).orderBy("_month")
    months = months.select(
        key, "_month", F.max("_latest").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
        F.lead("_first").over(in_order).alias("_next_month"))
    within = Window.partitionBy(key, "_month").orderBy(start, id_col)
    return (rows.withColumns({
                "_before": F.max(end).over(within.rowsBetween(Window.unboundedPreceding, -1)),
                "_next": F.lead(start).over(within)})
            .join(months, [key, "_month"])
            .withColumn("overlaps", F.coalesce(F.greatest("_before", "_carried") > F.col(start), F.lit(False))
                        | F.coalesce(F.least("_next", "_next_month") < F.col(end), F.lit(False)))
            .select(*df.columns, "overlaps"))


def concurrency_at_starts(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """For every distinct interval start of each key: intervals in progress then.

    A start adds one and an end takes one away; the running sum of these changes is
    the number in progress, whatever the length of the intervals.  It only rises at a
    start, so the maximum over starts is the maximum over all instants.
    """
    valid = valid_intervals(df, start, end)
    changes = (valid.select(key, F.col(start).alias("_t"), F.lit(1).alias("_n"), F.lit(1).alias("_starts"))
               .union(valid.select(key, end, F.lit(-1), F.lit(0)))
               .groupBy(key, "_t").agg(F.sum("_n").alias("_n"), F.max("_starts").alias("_starts"))
               .withColumn("_month", _month("_t")))
    months = changes.groupBy(key, "_month").agg(F.sum("_n").alias("_all"))
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(key, "_month", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_carried"))
    so_far = Window.partitionBy(key, "_month").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.withColumn("_within", F.sum("_n").over(so_far)).filter("_starts = 1")
            .join(months, [key, "_month"])
            .select(key, "_t", (F.col("_carried") + F.col("_within")).cast("long").alias("_live")))
