"""Student activity: participation summaries, inactivity, shared emails, volunteering.

Each source is reduced to one row per student (or per student and event)
with partial aggregates before it meets the student table; the per-student
aggregates share the student-id partitioning, so joining them adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.functions.columns import normalized_email, status_is
from campuslake.plans.tickets import distinct_tickets

# Volunteer hours are stored as decimal(5,2): valid hours round below 999.995.
HOURS_LIMIT = 999.995


def student_participation_summary(students: DataFrame, registrations: DataFrame,
                                  feedback: DataFrame, volunteers: DataFrame) -> DataFrame:
    paid = status_is("ticket_status", "Confirmed", "Attended") & (F.col("price") >= 0)
    per_pair = (distinct_tickets(registrations, "student_id", "event_id", "ticket_status", "price")
                .filter(F.col("student_id").isNotNull())
                .groupBy("student_id", "event_id").agg(
                    F.count(F.lit(1)).alias("_tickets"),
                    F.count_if(status_is("ticket_status", "Attended")).alias("_attended"),
                    F.sum(F.when(paid, F.col("price"))).alias("_spent")))
    tickets = per_pair.groupBy("student_id").agg(
        F.sum("_tickets").alias("tickets"), F.count(F.lit(1)).alias("events"),
        F.sum("_attended").alias("attended"), F.sum("_spent").alias("spent"))
    ratings = (feedback.filter(F.col("rating").between(1, 5))
               .select("student_id", "event_id").distinct()
               .groupBy("student_id").agg(F.count(F.lit(1)).alias("ratings_given")))
    volunteering = (volunteers.select("student_id", "event_id").distinct()
                    .groupBy("student_id").agg(F.count(F.lit(1)).alias("volunteer_events")))
    out = (students.select("student_id")
           .join(tickets, "student_id", "left")
           .join(ratings, "student_id", "left")
           .join(volunteering, "student_id", "left"))
    zero = F.lit(0)
    return out.select(
        "student_id",
        F.coalesce("tickets", zero).cast("long").alias("tickets"),
        F.coalesce("events", zero).cast("long").alias("events"),
        F.coalesce("attended", zero).cast("long").alias("attended"),
        F.coalesce("ratings_given", zero).cast("long").alias("ratings_given"),
        F.coalesce("volunteer_events", zero).cast("long").alias("volunteer_events"),
        F.coalesce("spent", F.lit(0)).cast("decimal(20,2)").alias("spent"))


def inactive_students(students: DataFrame, registrations: DataFrame, feedback: DataFrame,
                      surveys: DataFrame, volunteers: DataFrame) -> DataFrame:
    active = (registrations.select("student_id")
              .unionByName(feedback.select("student_id"))
              .unionByName(surveys.select("student_id"))
              .unionByName(volunteers.select("student_id"))
              .filter(F.col("student_id").isNotNull()).distinct())
    return students.select("student_id", "name", "email").join(active, "student_id", "left_anti")


def duplicate_student_emails(students: DataFrame) -> DataFrame:
    """Normalised emails held by two or more students, with their ids ascending.

    The id list is the report itself; it is built only for emails that
    already passed the two-student filter.
    """
    keyed = students.select(normalized_email("email").alias("email"), "student_id").filter(
        F.col("email").isNotNull()).distinct()
    shared = (keyed.groupBy("email").agg(F.count(F.lit(1)).alias("students"))
              .filter(F.col("students") >= 2))
    return (keyed.join(shared, "email", "left_semi").groupBy("email")
            .agg(F.count(F.lit(1)).alias("students"),
                 F.array_sort(F.collect_list("student_id")).alias("student_ids")))


def volunteer_hours_by_student(volunteers: DataFrame, students: DataFrame) -> DataFrame:
    hours = F.col("hours_worked")
    valid = F.when(hours.isNotNull() & (hours >= 0) & (hours < HOURS_LIMIT),
                   F.round(hours, 2).cast("decimal(5,2)"))
    per_pair = (volunteers.join(students.select("student_id"), "student_id", "left_semi")
                .groupBy("student_id", "event_id").agg(F.max(valid).alias("_hours")))
    return per_pair.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("volunteer_events"),
        F.coalesce(F.sum("_hours"), F.lit(0)).cast("decimal(18,2)").alias("logged_hours"),
        F.count_if(F.col("_hours").isNull()).alias("unlogged_events"))


def volunteer_attendee_overlap(volunteers: DataFrame, registrations: DataFrame) -> DataFrame:
    pairs = volunteers.select("event_id", "student_id").distinct()
    not_cancelled = F.col("ticket_status").isNull() | ~status_is("ticket_status", "Cancelled")
    ticketed = (registrations.filter(F.col("student_id").isNotNull() & not_cancelled)
                .select("event_id", "student_id").distinct().withColumn("_ticket", F.lit(1)))
    return (pairs.join(ticketed, ["event_id", "student_id"], "left")
            .groupBy("event_id").agg(F.count(F.lit(1)).alias("volunteers"),
                                     F.count("_ticket").alias("also_ticketed")))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
STUDENT_PARTICIPATION_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM registration WHERE student_id IS NOT NULL),
tk AS (SELECT student_id, count(*) AS tickets, count(DISTINCT event_id) AS events,
              count_if(lower(rtrim(ticket_status)) = 'attended') AS attended,
              sum(CASE WHEN lower(rtrim(ticket_status)) IN ('confirmed', 'attended') AND price >= 0
                       THEN price END) AS spent
       FROM t GROUP BY student_id),
rt AS (SELECT student_id, count(DISTINCT event_id) AS ratings_given FROM feedback
       WHERE rating BETWEEN 1 AND 5 GROUP BY student_id),
vo AS (SELECT student_id, count(DISTINCT event_id) AS volunteer_events FROM event_volunteer
       GROUP BY student_id)
SELECT s.student_id, coalesce(tk.tickets, 0) AS tickets, coalesce(tk.events, 0) AS events,
       coalesce(tk.attended, 0) AS attended, coalesce(rt.ratings_given, 0) AS ratings_given,
       coalesce(vo.volunteer_events, 0) AS volunteer_events,
       CAST(coalesce(tk.spent, 0) AS DECIMAL(20,2)) AS spent
FROM student s LEFT JOIN tk USING (student_id) LEFT JOIN rt USING (student_id)
LEFT JOIN vo USING (student_id)
"""

INACTIVE_STUDENTS_SQL = """
SELECT student_id, name, email FROM student s
WHERE NOT EXISTS (SELECT 1 FROM registration r WHERE r.student_id = s.student_id)
  AND NOT EXISTS (SELECT 1 FROM feedback f WHERE f.student_id = s.student_id)
  AND NOT EXISTS (SELECT 1 FROM survey_response v WHERE v.student_id = s.student_id)
  AND NOT EXISTS (SELECT 1 FROM event_volunteer w WHERE w.student_id = s.student_id)
"""

DUPLICATE_STUDENT_EMAILS_SQL = """
WITH k AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, student_id
           FROM student WHERE email IS NOT NULL)
SELECT email, count(*) AS students, list_sort(list(student_id)) AS student_ids
FROM k GROUP BY email HAVING count(*) >= 2
"""

VOLUNTEER_HOURS_BY_STUDENT_SQL = """
WITH p AS (SELECT student_id, event_id,
                  max(CASE WHEN hours_worked >= 0 AND hours_worked < 999.995
                           THEN round(hours_worked, 2) END) AS h
           FROM event_volunteer WHERE student_id IN (SELECT student_id FROM student)
           GROUP BY student_id, event_id)
SELECT student_id, count(*) AS volunteer_events,
       CAST(coalesce(sum(h), 0) AS DECIMAL(18,2)) AS logged_hours,
       count_if(h IS NULL) AS unlogged_events
FROM p GROUP BY student_id
"""

VOLUNTEER_ATTENDEE_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT event_id, student_id FROM event_volunteer)
SELECT p.event_id, count(*) AS volunteers,
       count_if(EXISTS (SELECT 1 FROM registration r WHERE r.event_id = p.event_id
                        AND r.student_id = p.student_id
                        AND (r.ticket_status IS NULL OR lower(rtrim(r.ticket_status)) <> 'cancelled')))
         AS also_ticketed
FROM p GROUP BY p.event_id
"""
