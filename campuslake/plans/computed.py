"""The two computed columns of an event and the ticket-count function.

* ``duration_minutes``: minute boundaries crossed from start to end.
* ``total_registrations``: tickets of the event, every status, guests and
  repeated rows included; 0 for an event without tickets.

Both are evaluated on read and never stored.  The per-event count is one
partial aggregate plus a join, never a lookup per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.columns import minutes_between

TICKET_COUNT_FUNCTION = "total_registrations"


def duration_minutes(events: DataFrame) -> DataFrame:
    return events.select("event_id", minutes_between("scheduled_start", "scheduled_end")
                         .alias("duration_minutes"))


def ticket_counts(registrations: DataFrame) -> DataFrame:
    """Rows per event id in the ticket table (map-side combined, so a hot event is cheap)."""
    return registrations.groupBy("event_id").agg(F.count(F.lit(1)).alias("total_registrations"))


def total_registrations(events: DataFrame, registrations: DataFrame) -> DataFrame:
    counts = ticket_counts(registrations)
    return (events.select("event_id").join(counts, "event_id", "left")
            .select("event_id", F.coalesce("total_registrations", F.lit(0)).cast("long")
                    .alias("total_registrations")))


def with_computed_columns(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Events with ``duration_minutes`` and ``total_registrations`` added.

    A column already present under either name is kept as it is, not added twice.
    """
    out = events
    if "duration_minutes" not in out.columns:
        out = out.withColumn("duration_minutes",
                             minutes_between("scheduled_start", "scheduled_end"))
    if "total_registrations" not in out.columns:
        counts = ticket_counts(registrations)
        out = (out.join(counts, "event_id", "left")
               .withColumn("total_registrations",
                           F.coalesce("total_registrations", F.lit(0)).cast("long")))
    return out.select(*events.columns,
                      *[c for c in ("duration_minutes", "total_registrations")
                        if c not in events.columns])


def tickets_of_event(registrations: DataFrame, event_id: int | None) -> DataFrame:
    """The ticket rows of one event (a pushed-down equality filter)."""
    return registrations.filter(F.col("event_id") == F.lit(event_id).cast("long"))


def registrations_for_event(registrations: DataFrame, event_id: int | None) -> DataFrame:
    """Exactly one row: the event id and its number of ticket rows (0 when none).

    The equality filter reaches the Parquet scan as a pushed filter.
    """
    matching = tickets_of_event(registrations, event_id)
    return matching.agg(F.count(F.lit(1)).alias("registration_count")).select(
        F.lit(event_id).cast("long").alias("event_id"), "registration_count")


def register_ticket_count_function(spark: SparkSession, registrations: DataFrame,
                                   view_name: str = "registration") -> str:
    """Register the SQL function ``total_registrations(event_id)``.

    The tickets are published as a temporary view and the function counts the
    view's rows with that event id; a NULL or unknown id gives 0.  Spark
    inlines and decorrelates the call into an aggregate and a join.
    """
    registrations.createOrReplaceTempView(view_name)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {TICKET_COUNT_FUNCTION}(eid BIGINT)
        RETURNS BIGINT
        RETURN SELECT coalesce(count(*), 0) FROM {view_name} WHERE event_id = eid
    """)
    return TICKET_COUNT_FUNCTION


def ticket_counts_by_sql_function(spark: SparkSession, events: DataFrame,
                                  registrations: DataFrame) -> DataFrame:
    """Every event with the value of the registered SQL function on its id."""
    fn = register_ticket_count_function(spark, registrations)
    events.select("event_id").createOrReplaceTempView("campuslake_events_for_count")
    return spark.sql(f"SELECT event_id, {fn}(event_id) AS total_registrations "
                     "FROM campuslake_events_for_count")


# Reference SQL (DuckDB dialect) over tables registered under their own names.
DURATION_MINUTES_SQL = """
SELECT event_id,
       CAST(date_diff('minute', scheduled_start, scheduled_end) AS INTEGER) AS duration_minutes
FROM campus_event
"""

TOTAL_REGISTRATIONS_SQL = """
SELECT e.event_id, CAST(count(r.event_id) AS BIGINT) AS total_registrations
FROM campus_event e LEFT JOIN registration r ON r.event_id = e.event_id
GROUP BY e.event_id
"""

EVENT_WITH_COMPUTED_COLUMNS_SQL = """
SELECT e.*,
       CAST(date_diff('minute', e.scheduled_start, e.scheduled_end) AS INTEGER) AS duration_minutes,
       CAST((SELECT count(*) FROM registration r WHERE r.event_id = e.event_id) AS BIGINT)
         AS total_registrations
FROM campus_event e
"""

REGISTRATIONS_FOR_EVENT_7_SQL = """
SELECT CAST(7 AS BIGINT) AS event_id, CAST(count(*) AS BIGINT) AS registration_count
FROM registration WHERE event_id = 7
"""

TICKETS_OF_EVENT_7_SQL = "SELECT * FROM registration WHERE event_id = 7"
