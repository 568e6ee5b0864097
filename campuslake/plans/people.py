"""People around events: coordinators' workload, contact lists, and erasing former students."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.functions.columns import minutes_between, normalized_email, status_is
from campuslake.operators.intervals import overlaps_any, valid_intervals
from campuslake.sources.tables import table_path

#: Tables with rows about one student each; they go when the student's data is erased.
ABOUT_STUDENTS = ("feedback", "survey_response", "event_volunteer")


def coordinator_workload(coordinators: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Events, hours and overlapping events of every coordinator, also of those without any.

    A repeated assignment counts once.  Events without a valid end add no hours.
    """
    assigned = (assignments.select("event_id", "coordinator_id").distinct()
                .join(events.select("event_id", "scheduled_start", "scheduled_end"), "event_id"))
    timed = valid_intervals(assigned, "scheduled_start", "scheduled_end")
    overlaps = overlaps_any(timed, "coordinator_id", "event_id", "scheduled_start", "scheduled_end")
    events_of = assigned.groupBy("coordinator_id").agg(F.count(F.lit(1)).alias("events"))
    load = overlaps.groupBy("coordinator_id").agg(
        (F.sum(minutes_between("scheduled_start", "scheduled_end")) / 60).alias("hours"),
        F.count_if("overlaps").alias("overlapping_events"))
    return (coordinators.select("coordinator_id", "name")
            .join(events_of, "coordinator_id", "left").join(load, "coordinator_id", "left")
            .fillna(0, ["events", "hours", "overlapping_events"]))


def event_contact_list(events: DataFrame, registrations: DataFrame, students: DataFrame, volunteers: DataFrame,
                       assignments: DataFrame, coordinators: DataFrame) -> DataFrame:
    """Every address to notify about an event, once, with the roles its owners have there.

    People are reduced to distinct (event, person) pairs before their address is looked up.
    """
    active = registrations.filter(status_is("ticket_status", "Pending", "Confirmed", "Attended"))
    mailbox = lambda people, key: people.select(key, "email")
    holders = active.filter("student_id is not null").select("event_id", "student_id").distinct()
    found = [
        holders.join(mailbox(students, "student_id"), "student_id").select("event_id", "email", F.lit("student")),
        active.select("event_id", "external_email", F.lit("guest")),
        volunteers.select("event_id", "student_id").distinct().join(mailbox(students, "student_id"), "student_id")
        .select("event_id", "email", F.lit("volunteer")),
        assignments.select("event_id", "coordinator_id").distinct()
        .join(mailbox(coordinators, "coordinator_id"), "coordinator_id").select("event_id", "email", F.lit("coordinator"))]
    contacts = reduce(DataFrame.union, found).toDF("event_id", "email", "role")
    return (contacts.withColumn("email", normalized_email("email")).filter(F.col("email").contains("@"))
            .groupBy("event_id", "email").agg(F.array_sort(F.collect_set("role")).alias("roles"))
            .join(events.select("event_id"), "event_id", "left_semi"))


def erase_former_students(tables: dict[str, DataFrame], out_root: str, year: int = 2025) -> DataFrame:
    """Write the student tables below ``out_root`` without those who graduated before ``year``.

    Their student, feedback, survey and volunteer rows are left out.  Their tickets
    stay, so that events keep their counts, but lose the student and any guest's name
    and address.  Returns (table_name, rows_before, rows_deleted, rows_cleared, rows_after).
    """
    spark = tables["student"].sparkSession
    former = tables["student"].filter(F.col("year") < year).select(F.col("student_id").alias("_former")).distinct()
    results = []
    for name in ("student", "registration", *ABOUT_STUDENTS):
        table = tables[name]
        named = table.filter("student_id is not null")
        theirs = named.join(former, F.col("student_id") == F.col("_former"), "left_semi")
        others = named.join(former, F.col("student_id") == F.col("_former"), "left_anti")
        kept = others.union(table.filter("student_id is null"))
        if name == "registration":
            personal = ("student_id", "external_name", "external_email")
            kept = kept.union(theirs.withColumns({
                c: F.lit(None).cast(table.schema[c].dataType) for c in personal}))
        kept.select(*table.columns).write.mode("overwrite").parquet(table_path(out_root, name))
        before, gone = table.count(), theirs.count()
        deleted, cleared = (0, gone) if name == "registration" else (gone, 0)
        results.append((name, before, deleted, cleared, before - deleted))
    return spark.createDataFrame(results, "table_name string, rows_before bigint, rows_deleted bigint, "
                                          "rows_cleared bigint, rows_after bigint")


# Reference SQL (DuckDB dialect) over tables registered under their own names.
COORDINATOR_WORKLOAD_SQL = """
WITH a AS (SELECT DISTINCT c.coordinator_id, e.event_id, e.scheduled_start AS s, e.scheduled_end AS t,
             e.scheduled_end > e.scheduled_start AS timed
           FROM event_coordinator c JOIN campus_event e USING (event_id)),
w AS (SELECT coordinator_id, count(*) AS events,
        sum(CASE WHEN timed THEN date_diff('minute', s, t) ELSE 0 END) / 60 AS hours,
        count_if(timed AND EXISTS (FROM a b WHERE b.coordinator_id = a.coordinator_id AND b.event_id <> a.event_id
                                   AND b.timed AND b.s < a.t AND a.s < b.t)) AS overlapping_events
      FROM a GROUP BY coordinator_id)
SELECT coordinator_id, name, coalesce(events, 0) AS events, CAST(coalesce(hours, 0) AS DOUBLE) AS hours,
       coalesce(overlapping_events, 0) AS overlapping_events
FROM coordinator LEFT JOIN w USING (coordinator_id)
"""

EVENT_CONTACT_LIST_SQL = """
WITH r AS (SELECT * FROM registration WHERE lower(rtrim(ticket_status)) IN ('pending', 'confirmed', 'attended')),
c AS (SELECT event_id, email, 'student' AS role FROM r JOIN student USING (student_id)
      UNION ALL SELECT event_id, external_email, 'guest' FROM r
      UNION ALL SELECT event_id, email, 'volunteer' FROM event_volunteer JOIN student USING (student_id)
      UNION ALL SELECT event_id, email, 'coordinator' FROM event_coordinator JOIN coordinator USING (coordinator_id))
SELECT event_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, list_sort(list(DISTINCT role)) AS roles
FROM c JOIN (SELECT event_id FROM campus_event) USING (event_id)
WHERE email LIKE '%@%' GROUP BY ALL
"""
