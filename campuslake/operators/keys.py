"""Consecutive surrogate keys, as an identity column assigns them.

``assign_keys`` numbers rows start, start+1, ... in ascending order of the given
columns, without gaps; rows equal in them get consecutive keys in any order among
themselves.  The plain ``row_number() OVER (ORDER BY x)`` moves every row into one
partition.  Here the rows are sorted into ranges and stored once, each with its
range and its place there.  A row's key is its place plus the number of rows in
earlier ranges, which takes one small row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslake.session import fresh_folder

_PLACE_BITS = (1 << 33) - 1     # monotonically_increasing_id keeps a row's place in its lower 33 bits


def assign_keys(df: DataFrame, order_by: str | list[str], key_name: str = "surrogate_key",
                start: int = 1, ranges: int | None = None) -> DataFrame:
    """Add ``key_name``: the row's number in the order of ``order_by``, missing values first.

    The numbered rows are stored below the shared checkpoint folder, so reading
    the result again gives the same keys.  ``ranges`` is the number of ranges, by
    default that of shuffle partitions.
    """
    columns = [order_by] if isinstance(order_by, str) else order_by
    # the arrival number splits a value that a large share of all rows has
    order = [F.col(c).asc_nulls_first() for c in columns] + [F.col("_arrival")]
    split = [ranges, *order] if ranges else order
    placed = (df.withColumn("_arrival", F.monotonically_increasing_id())
              .repartitionByRange(*split).sortWithinPartitions(*order).drop("_arrival")
              .withColumns({"_range": F.spark_partition_id(),
                            "_place": F.monotonically_increasing_id().bitwiseAND(_PLACE_BITS)}))
    folder = fresh_folder(df.sparkSession, "keyed")
    placed.write.parquet(folder)
    rows = df.sparkSession.read.schema(placed.schema).parquet(folder)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg((F.max("_place") + 1).alias("_rows"))
    # one row per range: bounded by the number of partitions
    offsets = F.broadcast(sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    return (rows.join(offsets, "_range")
            .withColumn(key_name, (F.col("_before") + F.col("_place") + start).cast("long"))
            .select(*df.columns, key_name))


def next_key_after(stored: DataFrame, key_name: str) -> int:
    """The first free key after the highest stored key (1 for an empty table)."""
    highest = stored.agg(F.max(key_name)).first()[0]
    return 1 if highest is None else int(highest) + 1
