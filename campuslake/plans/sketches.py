"""Approximate aggregates: distinct attendees, price quantiles and heavy-hitter events.

* Distinct students per organizer: one HyperLogLog sketch per event (built
  map-side, a few kilobytes each), merged per organizer.  Raw tickets never
  travel to the organizer join.
* Price quantiles: a KLL sketch of prices per event (built map-side),
  merged per category; the quantiles are actual prices with a rank error of
  about 1/4,000 of the category's tickets.
* Heavy hitters: counting tickets per event is a partial aggregate whose
  size is the number of events, so the counts are exact; the threshold is a
  scalar subquery over the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.functions.columns import status_is
from campuslake.plans.tickets import distinct_tickets

HLL_LOG_BUCKETS = 14          # about 0.8% standard error
KLL_ITEMS = 4_000             # KLL size parameter: rank error about 1/4,000 of the group size


def approx_distinct_attendees_by_organizer(registrations: DataFrame,
                                           events: DataFrame) -> DataFrame:
    kept = registrations.filter(
        F.col("student_id").isNotNull()
        & (F.col("ticket_status").isNull() | ~status_is("ticket_status", "Cancelled")))
    per_event = kept.groupBy("event_id").agg(
        F.hll_sketch_agg("student_id", HLL_LOG_BUCKETS).alias("_sketch"))
    return (per_event.join(events.select("event_id", "organizer_id"), "event_id")
            .groupBy("organizer_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("approx_students")))


def approx_price_quantiles_by_category(registrations: DataFrame, events: DataFrame) -> DataFrame:
    """Median and 90th percentile ticket price per category, from merged KLL sketches.

    Prices have two decimals, so they are sketched exactly as whole cents.
    One sketch per event is built map-side; only those sketches (one row per
    event) meet the event table, and the sketches of a category are merged.
    A KLL quantile is always one of the sketched prices.
    """
    priced = (distinct_tickets(registrations, "event_id", "price")
              .filter(F.col("price").isNotNull() & (F.col("price") >= 0)))
    cents = (F.col("price") * 100).cast("long")
    per_event = priced.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_bigint(cents, KLL_ITEMS).alias("_sketch"))
    per_category = (per_event.join(events.select("event_id", "category_id"), "event_id")
                    .groupBy("category_id")
                    .agg(F.sum("_n").cast("long").alias("tickets"),
                         F.kll_merge_agg_bigint("_sketch").alias("_sketch")))

    def price_at(rank: float):
        q = F.kll_sketch_get_quantile_bigint("_sketch", F.lit(rank))
        return (q.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")

    return per_category.select("category_id", "tickets", price_at(0.5).alias("p50"),
                               price_at(0.9).alias("p90"))


def approx_top_events(registrations: DataFrame, share: float = 0.01) -> DataFrame:
    total = registrations.select(F.count(F.lit(1))).scalar()
    counts = registrations.groupBy("event_id").agg(F.count(F.lit(1)).alias("approx_tickets"))
    return counts.filter(F.col("approx_tickets") >= F.lit(share) * total)


# Reference SQL (DuckDB dialect) over tables registered under their own names.
EXACT_DISTINCT_ATTENDEES_BY_ORGANIZER_SQL = """
SELECT e.organizer_id, count(DISTINCT r.student_id) AS approx_students
FROM registration r JOIN campus_event e ON e.event_id = r.event_id
WHERE r.student_id IS NOT NULL
  AND (r.ticket_status IS NULL OR lower(rtrim(r.ticket_status)) <> 'cancelled')
GROUP BY e.organizer_id
"""

APPROX_TOP_EVENTS_SQL = """
SELECT event_id, count(*) AS approx_tickets FROM registration GROUP BY event_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM registration)
"""

CATEGORY_PRICES_SQL = """
SELECT e.category_id, t.price
FROM (SELECT DISTINCT * FROM registration) t JOIN campus_event e ON e.event_id = t.event_id
WHERE t.price >= 0
"""
