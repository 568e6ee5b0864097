"""Ticket analytics: revenue, attendance, capacity, guests, booking lead time and trends.

Conventions shared by these jobs:

* A ticket counts once per ``registration_id``: re-sent rows are identical,
  so ``distinct_tickets`` removes them with a map-side combined ``distinct``
  over just the columns a job needs.
* Ticket status compares ignoring case and trailing spaces.
* An event has taken place when it starts before the day the ticket states
  reflect (``STATES_AS_OF``).
* Tickets are aggregated per event (or per event and student) before they
  meet the event table, so a very popular event never puts its raw tickets
  into one task; joins then carry one row per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslake.functions.columns import (STATES_AS_OF, is_past_event, normalized_email,
                                          status_is)
from campuslake.operators import keys
from campuslake.operators.ranking import running_position, top_k_per_group


def distinct_tickets(registrations: DataFrame, *columns: str) -> DataFrame:
    """One row per ticket, with ``registration_id`` and the given columns (all by default).

    Re-sent rows are identical in every column, so a plain ``distinct`` over the
    needed columns removes them; it groups in Spark's hash aggregate with
    map-side combining, unlike a keep-first deduplication over text columns.
    """
    cols = ["registration_id", *[c for c in columns if c != "registration_id"]] if columns \
        else registrations.columns
    return registrations.select(*cols).distinct()


def event_revenue(registrations: DataFrame, events: DataFrame) -> DataFrame:
    paid = distinct_tickets(registrations, "event_id", "ticket_status", "price").filter(
        status_is("ticket_status", "Confirmed", "Attended")
        & F.col("price").isNotNull() & (F.col("price") >= 0))
    per_event = paid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("paid_tickets"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"))
    return per_event.join(events.select("event_id"), "event_id", "left_semi")


def attendance_rate_by_event(registrations: DataFrame, events: DataFrame,
                             as_of: dt.date = STATES_AS_OF) -> DataFrame:
    per_event = (distinct_tickets(registrations, "event_id", "ticket_status")
                 .filter(status_is("ticket_status", "Attended", "Confirmed"))
                 .groupBy("event_id").agg(
                     F.count_if(status_is("ticket_status", "Attended")).alias("attended"),
                     F.count_if(status_is("ticket_status", "Confirmed")).alias("no_shows")))
    past = events.filter(is_past_event("scheduled_start", as_of)).select("event_id")
    return (per_event.join(past, "event_id", "left_semi")
            .withColumn("attendance_rate",
                        F.col("attended") / (F.col("attended") + F.col("no_shows"))))


def no_show_students(registrations: DataFrame, events: DataFrame, students: DataFrame,
                     as_of: dt.date = STATES_AS_OF) -> DataFrame:
    per_pair = (distinct_tickets(registrations, "student_id", "event_id", "ticket_status")
                .filter(F.col("student_id").isNotNull()
                        & status_is("ticket_status", "Attended", "Confirmed"))
                .groupBy("student_id", "event_id").agg(
                    F.count_if(status_is("ticket_status", "Confirmed")).alias("no_shows"),
                    F.count_if(status_is("ticket_status", "Attended")).alias("attended")))
    past = events.filter(is_past_event("scheduled_start", as_of)).select("event_id")
    per_student = (per_pair.join(past, "event_id", "left_semi")
                   .join(students.select("student_id"), "student_id", "left_semi")
                   .groupBy("student_id").agg(F.sum("no_shows").alias("no_shows"),
                                              F.sum("attended").alias("attended")))
    return (per_student.filter(F.col("no_shows") > 0)
            .withColumn("no_show_rate",
                        F.col("no_shows") / (F.col("no_shows") + F.col("attended"))))


def venue_utilization(events: DataFrame, venues: DataFrame, registrations: DataFrame) -> DataFrame:
    active = (distinct_tickets(registrations, "event_id", "ticket_status")
              .filter(status_is("ticket_status", "Pending", "Confirmed", "Attended"))
              .groupBy("event_id").agg(F.count(F.lit(1)).alias("active_tickets")))
    sized = (events.select("event_id", "venue_id")
             .join(venues.filter(F.col("capacity") > 0).select("venue_id", "capacity"), "venue_id"))
    out = sized.join(active, "event_id", "left").withColumn(
        "active_tickets", F.coalesce("active_tickets", F.lit(0)).cast("long"))
    return out.select("event_id", "venue_id", "capacity", "active_tickets",
                      (F.col("active_tickets") / F.col("capacity")).alias("fill_ratio"),
                      (F.col("active_tickets") > F.col("capacity")).alias("over_capacity"))


def repeat_registrations(registrations: DataFrame) -> DataFrame:
    return (distinct_tickets(registrations.filter(F.col("student_id").isNotNull()),
                             "event_id", "student_id")
            .groupBy("event_id", "student_id").agg(
                F.count(F.lit(1)).alias("tickets"),
                F.min("registration_id").alias("first_registration_id"),
                F.max("registration_id").alias("last_registration_id"))
            .filter(F.col("tickets") >= 2))


def guest_share_by_event(registrations: DataFrame) -> DataFrame:
    return (distinct_tickets(registrations, "event_id", "student_id").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("student_id").isNull()).alias("guest_tickets"))
        .withColumn("guest_share", F.col("guest_tickets") / F.col("tickets")))


def guest_contacts(registrations: DataFrame) -> DataFrame:
    guests = (distinct_tickets(registrations, "student_id", "external_email", "external_name",
                               "event_id", "registration_date")
              .filter(F.col("student_id").isNull() & F.col("external_email").isNotNull())
              .withColumn("email", normalized_email("external_email"))
              .filter(F.col("email").contains("@")))
    return guests.groupBy("email").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("event_id").alias("events"),
        F.min("registration_date").alias("first_seen"),
        F.max("registration_date").alias("last_seen"),
        F.min_by("external_name", "registration_id").alias("name"))


def registration_lead_time(registrations: DataFrame, events: DataFrame) -> DataFrame:
    """Lead days per category with an exact lower median.

    Tickets are first counted per (event, booking day), then per (category,
    lead days): the median is read from that histogram, whose size is bounded
    by the number of distinct lead times, not by the number of tickets.
    """
    per_day = (distinct_tickets(registrations, "event_id", "registration_date")
               .groupBy("event_id", "registration_date").agg(F.count(F.lit(1)).alias("_n")))
    dated = per_day.join(events.select("event_id", "category_id",
                                       F.to_date("scheduled_start").alias("_day")), "event_id")
    hist = (dated.withColumn("_lead", F.datediff("_day", "registration_date"))
            .groupBy("category_id", "_lead").agg(F.sum("_n").alias("_n")))
    upto = Window.partitionBy("category_id").orderBy("_lead").rowsBetween(
        Window.unboundedPreceding, 0)
    whole = Window.partitionBy("category_id")
    ranked = (hist.withColumn("_cum", F.sum("_n").over(upto))
              .withColumn("_total", F.sum("_n").over(whole)))
    median = (ranked.filter(F.col("_cum") >= F.ceil(F.col("_total") / 2))
              .groupBy("category_id").agg(F.min("_lead").cast("int").alias("median_lead_days")))
    stats = hist.groupBy("category_id").agg(
        F.sum("_n").cast("long").alias("tickets"),
        (F.sum(F.col("_lead") * F.col("_n")) / F.sum("_n")).cast("double").alias("mean_lead_days"),
        F.sum(F.when(F.col("_lead") < 0, F.col("_n")).otherwise(0)).cast("long")
        .alias("late_tickets"))
    return stats.join(median, "category_id").select(
        "category_id", "tickets", "mean_lead_days", "median_lead_days", "late_tickets")


def monthly_registration_trend(registrations: DataFrame) -> DataFrame:
    monthly = (distinct_tickets(registrations, "registration_date", "student_id")
               .withColumn("month", F.trunc("registration_date", "month"))
               .groupBy("month").agg(F.count(F.lit(1)).alias("tickets"),
                                     F.count_distinct("student_id").alias("students")))
    # one row per calendar month: a handful of rows ordered in one task
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_tickets", F.sum("tickets").over(so_far))


def student_running_attendance(registrations: DataFrame, events: DataFrame) -> DataFrame:
    attended = (distinct_tickets(registrations, "student_id", "event_id", "ticket_status")
                .filter(F.col("student_id").isNotNull() & status_is("ticket_status", "Attended"))
                .select("registration_id", "student_id", "event_id")
                .join(events.select("event_id", "scheduled_start"), "event_id"))
    ranked = running_position(
        attended, group_cols=["student_id"],
        coarse=F.trunc(F.to_date("scheduled_start"), "month"),
        order=[F.col("scheduled_start"), F.col("registration_id")], name="attended_so_far")
    return ranked.select("registration_id", "student_id", "event_id", "scheduled_start",
                         "attended_so_far")


def major_top_attendees(students: DataFrame, registrations: DataFrame, k: int = 3) -> DataFrame:
    pairs = (distinct_tickets(registrations, "student_id", "event_id", "ticket_status")
             .filter(F.col("student_id").isNotNull() & status_is("ticket_status", "Attended"))
             .select("student_id", "event_id").distinct())
    counts = pairs.groupBy("student_id").agg(F.count(F.lit(1)).alias("attended_events"))
    majors = students.filter(F.col("major").isNotNull()).select("student_id", "major")
    scored = counts.join(majors, "student_id").filter(F.col("attended_events") > 0)
    top = top_k_per_group(scored, ["major"], [F.desc("attended_events"), F.asc("student_id")],
                          k, "position", salt_col="student_id")
    return top.select("major", F.col("position").cast("int"), "student_id", "attended_events")


def cancellation_rate_by_organizer(registrations: DataFrame, events: DataFrame) -> DataFrame:
    per_event = distinct_tickets(registrations, "event_id", "ticket_status").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(status_is("ticket_status", "Cancelled")).alias("cancelled"))
    per_org = (per_event.join(events.select("event_id", "organizer_id"), "event_id")
               .groupBy("organizer_id").agg(F.sum("tickets").alias("tickets"),
                                            F.sum("cancelled").alias("cancelled")))
    return per_org.withColumn("cancellation_rate", F.col("cancelled") / F.col("tickets"))


def ticket_status_mix_by_event(registrations: DataFrame) -> DataFrame:
    """Distinct tickets per event by status: the four known states plus anything else."""
    t = distinct_tickets(registrations, "event_id", "ticket_status")
    known = [("pending", "Pending"), ("confirmed", "Confirmed"), ("attended", "Attended"),
             ("cancelled", "Cancelled")]
    return t.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        *[F.count_if(status_is("ticket_status", value)).alias(name) for name, value in known],
        F.count_if(F.coalesce(~status_is("ticket_status", *[v for _, v in known]), F.lit(True)))
        .alias("other"))


def top_events_by_registrations(events: DataFrame, registrations: DataFrame,
                                k: int = 10) -> DataFrame:
    """The k events with most distinct tickets; ties by event id.

    ``orderBy().limit(k)`` is a distributed top-k: each partition keeps its
    own k best rows and only those are merged.
    """
    per_event = (distinct_tickets(registrations, "event_id").groupBy("event_id")
                 .agg(F.count(F.lit(1)).alias("tickets"))
                 .join(events.select("event_id"), "event_id", "left_semi"))
    top = per_event.orderBy(F.desc("tickets"), F.asc("event_id")).limit(k)
    ranked = top.withColumn("position", F.row_number().over(
        Window.orderBy(F.desc("tickets"), F.asc("event_id"))).cast("int"))
    return ranked.join(events.select("event_id", "title"), "event_id").select(
        "position", "event_id", "title", "tickets")


def seat_allocation(registrations: DataFrame, events: DataFrame, venues: DataFrame) -> DataFrame:
    """Every active ticket's place in its event's queue, and whether that place has a seat.

    Tickets queue by booking date, then id.  All queues are numbered as one, in ranges of
    equal size, and an event's places count from its first number; so a very popular
    event is not queued in one task.
    """
    capacity = (events.select("event_id", "venue_id")
                .join(venues.filter("capacity > 0").select("venue_id", "capacity"), "venue_id"))
    active = (registrations.filter(status_is("ticket_status", "Pending", "Confirmed", "Attended"))
              .select("registration_id", "event_id", "registration_date").distinct())
    # tickets without a date come first
    numbered = keys.assign_keys(active, ["event_id", "registration_date", "registration_id"], "_number")
    first = numbered.groupBy("event_id").agg(F.min("_number").alias("_first")).join(capacity, "event_id")
    queue = numbered.join(first, "event_id").withColumn("queue_position", F.col("_number") - F.col("_first") + 1)
    return queue.select(
        "registration_id", "event_id", "queue_position", (F.col("queue_position") <= F.col("capacity")).alias("seated"),
        F.when(F.col("queue_position") > F.col("capacity"), F.col("queue_position") - F.col("capacity"))
        .alias("waiting_position"))


def attendance_retention(registrations: DataFrame, events: DataFrame) -> DataFrame:
    """Share of the students of each first attended month who attend again in later months."""
    months = events.select("event_id", F.trunc(F.to_date("scheduled_start"), "month").alias("month"))
    active = (registrations.filter(status_is("ticket_status", "Attended") & F.col("student_id").isNotNull())
              .select("student_id", "event_id").distinct().join(months, "event_id")
              .select("student_id", "month").distinct())
    cohorts = active.groupBy("student_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_students"))
    returning = (active.join(cohorts, "student_id").groupBy("cohort_month", "month")
                 .agg(F.count(F.lit(1)).alias("active_students")))
    later = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    return returning.join(sizes, "cohort_month").select(
        "cohort_month", later.alias("months_later"), "cohort_students", "active_students",
        (F.col("active_students") / F.col("cohort_students")).alias("retention"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
_T = "WITH t AS (SELECT DISTINCT * FROM registration)"
_PAST = "scheduled_start < TIMESTAMP '2025-06-30 00:00:00'"

EVENT_REVENUE_SQL = f"""{_T}
SELECT event_id, count(*) AS paid_tickets, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM t WHERE lower(rtrim(ticket_status)) IN ('confirmed', 'attended') AND price >= 0
  AND event_id IN (SELECT event_id FROM campus_event)
GROUP BY event_id
"""

ATTENDANCE_RATE_BY_EVENT_SQL = f"""{_T}
SELECT event_id, count_if(lower(rtrim(ticket_status)) = 'attended') AS attended,
       count_if(lower(rtrim(ticket_status)) = 'confirmed') AS no_shows,
       count_if(lower(rtrim(ticket_status)) = 'attended') / count(*) AS attendance_rate
FROM t WHERE lower(rtrim(ticket_status)) IN ('attended', 'confirmed')
  AND event_id IN (SELECT event_id FROM campus_event WHERE {_PAST})
GROUP BY event_id
"""

NO_SHOW_STUDENTS_SQL = f"""{_T}
SELECT student_id, count_if(lower(rtrim(ticket_status)) = 'confirmed') AS no_shows,
       count_if(lower(rtrim(ticket_status)) = 'attended') AS attended,
       count_if(lower(rtrim(ticket_status)) = 'confirmed') / count(*) AS no_show_rate
FROM t WHERE lower(rtrim(ticket_status)) IN ('attended', 'confirmed')
  AND event_id IN (SELECT event_id FROM campus_event WHERE {_PAST})
  AND student_id IN (SELECT student_id FROM student)
GROUP BY student_id HAVING count_if(lower(rtrim(ticket_status)) = 'confirmed') > 0
"""

VENUE_UTILIZATION_SQL = f"""{_T}, a AS (
  SELECT event_id, count(*) AS n FROM t
  WHERE lower(rtrim(ticket_status)) IN ('pending', 'confirmed', 'attended') GROUP BY event_id)
SELECT e.event_id, e.venue_id, v.capacity, coalesce(a.n, 0) AS active_tickets,
       coalesce(a.n, 0) / v.capacity AS fill_ratio, coalesce(a.n, 0) > v.capacity AS over_capacity
FROM campus_event e JOIN venue v ON v.venue_id = e.venue_id AND v.capacity > 0
LEFT JOIN a ON a.event_id = e.event_id
"""

REPEAT_REGISTRATIONS_SQL = f"""{_T}
SELECT event_id, student_id, count(*) AS tickets, min(registration_id) AS first_registration_id,
       max(registration_id) AS last_registration_id
FROM t WHERE student_id IS NOT NULL GROUP BY event_id, student_id HAVING count(*) >= 2
"""

GUEST_SHARE_BY_EVENT_SQL = f"""{_T}
SELECT event_id, count(*) AS tickets, count_if(student_id IS NULL) AS guest_tickets,
       count_if(student_id IS NULL) / count(*) AS guest_share
FROM t GROUP BY event_id
"""

GUEST_CONTACTS_SQL = f"""{_T}, g AS (
  SELECT *, lower(regexp_replace(external_email, '^\\s+|\\s+$', '', 'g')) AS email FROM t
  WHERE student_id IS NULL AND external_email IS NOT NULL)
SELECT email, count(*) AS tickets, count(DISTINCT event_id) AS events,
       min(registration_date) AS first_seen, max(registration_date) AS last_seen,
       arg_min(external_name, registration_id) AS name
FROM g WHERE contains(email, '@') GROUP BY email
"""

REGISTRATION_LEAD_TIME_SQL = f"""{_T}, l AS (
  SELECT e.category_id, date_diff('day', t.registration_date, CAST(e.scheduled_start AS DATE)) AS lead
  FROM t JOIN campus_event e ON e.event_id = t.event_id)
SELECT category_id, count(*) AS tickets, avg(lead) AS mean_lead_days,
       CAST(quantile_disc(lead, 0.5) AS INTEGER) AS median_lead_days,
       count_if(lead < 0) AS late_tickets
FROM l GROUP BY category_id
"""

MONTHLY_REGISTRATION_TREND_SQL = f"""{_T}, m AS (
  SELECT date_trunc('month', registration_date) AS month, count(*) AS tickets,
         count(DISTINCT student_id) AS students FROM t GROUP BY 1)
SELECT CAST(month AS DATE) AS month, tickets, students,
       CAST(sum(tickets) OVER (ORDER BY month) AS BIGINT) AS cumulative_tickets FROM m
"""

STUDENT_RUNNING_ATTENDANCE_SQL = f"""{_T}
SELECT t.registration_id, t.student_id, t.event_id, e.scheduled_start,
       row_number() OVER (PARTITION BY t.student_id
                          ORDER BY e.scheduled_start, t.registration_id) AS attended_so_far
FROM t JOIN campus_event e ON e.event_id = t.event_id
WHERE t.student_id IS NOT NULL AND lower(rtrim(t.ticket_status)) = 'attended'
"""

MAJOR_TOP_ATTENDEES_SQL = f"""{_T}, c AS (
  SELECT s.major, s.student_id, count(DISTINCT t.event_id) AS attended_events
  FROM t JOIN student s ON s.student_id = t.student_id
  WHERE lower(rtrim(t.ticket_status)) = 'attended' AND s.major IS NOT NULL
  GROUP BY s.major, s.student_id), r AS (
  SELECT *, row_number() OVER (PARTITION BY major ORDER BY attended_events DESC, student_id)
    AS position FROM c)
SELECT major, CAST(position AS INTEGER) AS position, student_id, attended_events
FROM r WHERE position <= 3
"""

CANCELLATION_RATE_BY_ORGANIZER_SQL = f"""{_T}
SELECT e.organizer_id, count(*) AS tickets,
       count_if(lower(rtrim(t.ticket_status)) = 'cancelled') AS cancelled,
       count_if(lower(rtrim(t.ticket_status)) = 'cancelled') / count(*) AS cancellation_rate
FROM t JOIN campus_event e ON e.event_id = t.event_id GROUP BY e.organizer_id
"""

TOP_EVENTS_BY_REGISTRATIONS_SQL = """
WITH c AS (SELECT e.event_id, e.title, count(DISTINCT r.registration_id) AS tickets
           FROM registration r JOIN campus_event e ON e.event_id = r.event_id
           GROUP BY e.event_id, e.title)
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, event_id) AS INTEGER) AS position,
       event_id, title, tickets
FROM c ORDER BY tickets DESC, event_id LIMIT 10
"""

TICKET_STATUS_MIX_BY_EVENT_SQL = f"""{_T}
SELECT event_id, count(*) AS tickets,
       count_if(lower(rtrim(ticket_status)) = 'pending') AS pending,
       count_if(lower(rtrim(ticket_status)) = 'confirmed') AS confirmed,
       count_if(lower(rtrim(ticket_status)) = 'attended') AS attended,
       count_if(lower(rtrim(ticket_status)) = 'cancelled') AS cancelled,
       count_if(ticket_status IS NULL OR lower(rtrim(ticket_status))
                NOT IN ('pending', 'confirmed', 'attended', 'cancelled')) AS other
FROM t GROUP BY event_id
"""

_ACTIVE = "lower(rtrim(ticket_status)) IN ('pending', 'confirmed', 'attended')"

SEAT_ALLOCATION_SQL = f"""
WITH q AS (SELECT registration_id, event_id, row_number() OVER (
             PARTITION BY event_id ORDER BY registration_date, registration_id) AS queue_position
           FROM (SELECT DISTINCT registration_id, event_id, registration_date, ticket_status FROM registration)
           WHERE {_ACTIVE})
SELECT registration_id, event_id, queue_position, queue_position <= capacity AS seated,
       CASE WHEN queue_position > capacity THEN queue_position - capacity END AS waiting_position
FROM q JOIN campus_event USING (event_id) JOIN venue USING (venue_id) WHERE capacity > 0
"""

ATTENDANCE_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT student_id, CAST(date_trunc('month', scheduled_start) AS DATE) AS month
           FROM registration JOIN campus_event USING (event_id)
           WHERE lower(rtrim(ticket_status)) = 'attended' AND student_id IS NOT NULL),
c AS (SELECT student_id, min(month) AS cohort_month FROM a GROUP BY student_id)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later,
       cohort_students, count(*) AS active_students, count(*) / cohort_students AS retention
FROM a JOIN c USING (student_id)
JOIN (SELECT cohort_month, count(*) AS cohort_students FROM c GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, month, cohort_students
"""
