"""Venue and equipment scheduling: double bookings, peak concurrency, stock.

Only valid intervals take part: an event needs both times and an end after
its start.  Intervals are half-open, so an event ending exactly when another
starts does not overlap it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.operators.intervals import concurrency_at_starts, overlapping_pairs


def venue_double_booking(events: DataFrame) -> DataFrame:
    pairs = overlapping_pairs(events, "venue_id", "event_id", "scheduled_start", "scheduled_end")
    return pairs.select("venue_id", F.col("event_id_a").alias("event_a"),
                        F.col("event_id_b").alias("event_b"), "overlap_start", "overlap_end")


def peak_concurrent_events(events: DataFrame) -> DataFrame:
    live = concurrency_at_starts(events, "venue_id", "scheduled_start", "scheduled_end")
    peaks = live.groupBy("venue_id").agg(F.max("_live").alias("peak_events"))
    first = (live.join(peaks, "venue_id").filter(F.col("_live") == F.col("peak_events"))
             .groupBy("venue_id", "peak_events").agg(F.min("_t").alias("first_peak_at")))
    return first.select("venue_id", F.col("peak_events").cast("int"), "first_peak_at")


def _assignments(event_equipment: DataFrame) -> DataFrame:
    """Positive assignments, a repeated (event, equipment) pair once with its largest quantity."""
    return (event_equipment.filter(F.col("quantity_assigned") > 0)
            .groupBy("event_id", "equipment_id")
            .agg(F.max("quantity_assigned").alias("quantity_assigned")))


def equipment_overallocation(event_equipment: DataFrame, equipment: DataFrame,
                             events: DataFrame) -> DataFrame:
    dated = _assignments(event_equipment).join(
        events.select("event_id", F.to_date("scheduled_start").alias("day")), "event_id")
    per_day = dated.groupBy("equipment_id", "day").agg(
        F.sum("quantity_assigned").cast("long").alias("assigned"))
    stocked = per_day.join(equipment.select("equipment_id", F.col("quantity").alias("stock")),
                           "equipment_id")
    return stocked.filter(F.col("assigned") > F.col("stock")).select(
        "equipment_id", "day", "assigned", "stock")


def equipment_demand_by_item(event_equipment: DataFrame, equipment: DataFrame) -> DataFrame:
    demand = _assignments(event_equipment).groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("quantity_assigned").cast("long").alias("total_assigned"),
        F.max("quantity_assigned").alias("max_assigned"))
    return (equipment.select("equipment_id", "name").join(demand, "equipment_id", "left")
            .select("equipment_id", "name",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    F.coalesce("total_assigned", F.lit(0)).cast("long").alias("total_assigned"),
                    "max_assigned"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
_VALID = "scheduled_end IS NOT NULL AND scheduled_end > scheduled_start"

VENUE_DOUBLE_BOOKING_SQL = f"""
WITH v AS (SELECT * FROM campus_event WHERE {_VALID})
SELECT a.venue_id, a.event_id AS event_a, b.event_id AS event_b,
       greatest(a.scheduled_start, b.scheduled_start) AS overlap_start,
       least(a.scheduled_end, b.scheduled_end) AS overlap_end
FROM v a JOIN v b ON a.venue_id = b.venue_id AND a.event_id < b.event_id
 AND a.scheduled_start < b.scheduled_end AND b.scheduled_start < a.scheduled_end
"""

PEAK_CONCURRENT_EVENTS_SQL = f"""
WITH v AS (SELECT * FROM campus_event WHERE {_VALID}),
c AS (SELECT s.venue_id, s.scheduled_start AS t, count(*) AS live
      FROM (SELECT DISTINCT venue_id, scheduled_start FROM v) s
      JOIN v ON v.venue_id = s.venue_id AND v.scheduled_start <= s.scheduled_start
            AND s.scheduled_start < v.scheduled_end
      GROUP BY s.venue_id, s.scheduled_start)
SELECT venue_id, CAST(max(live) AS INTEGER) AS peak_events, arg_min(t, (-live, t)) AS first_peak_at
FROM c GROUP BY venue_id
"""

_ASSIGN = """a AS (SELECT event_id, equipment_id, max(quantity_assigned) AS q
      FROM event_equipment WHERE quantity_assigned > 0 GROUP BY event_id, equipment_id)"""

EQUIPMENT_OVERALLOCATION_SQL = f"""
WITH {_ASSIGN}
SELECT a.equipment_id, CAST(e.scheduled_start AS DATE) AS day, CAST(sum(a.q) AS BIGINT) AS assigned,
       q.quantity AS stock
FROM a JOIN campus_event e ON e.event_id = a.event_id
JOIN equipment q ON q.equipment_id = a.equipment_id
GROUP BY a.equipment_id, CAST(e.scheduled_start AS DATE), q.quantity
HAVING sum(a.q) > q.quantity
"""

EQUIPMENT_DEMAND_BY_ITEM_SQL = f"""
WITH {_ASSIGN}
SELECT q.equipment_id, q.name, count(a.q) AS events, CAST(coalesce(sum(a.q), 0) AS BIGINT)
       AS total_assigned, max(a.q) AS max_assigned
FROM equipment q LEFT JOIN a ON a.equipment_id = q.equipment_id
GROUP BY q.equipment_id, q.name
"""
