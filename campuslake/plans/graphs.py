"""Attendance graphs: communities, event influence and co-attended event pairs.

The graph's edges are the distinct (student, event) pairs of attended
tickets (status Attended, ignoring case and trailing spaces, with a student).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.functions.columns import status_is
from campuslake.operators.graph import bipartite_walk_rank, connected_components
from campuslake.operators.ranking import rank_by_score
from campuslake.session import stored

MIN_SHARED_STUDENTS = 5
#: Event pairs that one task counts, so that its counts fit into memory.
TASK_PAIRS = 4_000_000


def attended_tickets(registrations: DataFrame) -> DataFrame:
    return (registrations.filter(F.col("student_id").isNotNull()
                                 & status_is("ticket_status", "Attended"))
            .select("student_id", "event_id"))


def attendance_edges(registrations: DataFrame) -> DataFrame:
    return attended_tickets(registrations).distinct()


def attendee_communities(registrations: DataFrame) -> DataFrame:
    """Students linked by attending a common event, as connected components."""
    comps = connected_components(attendance_edges(registrations), "student_id", "event_id")
    return comps.select("student_id", F.col("component").alias("community_id"))


def event_influence_rank(registrations: DataFrame) -> DataFrame:
    """Events scored by PageRank on the graph of events linked through shared attendees.

    Returns event_id, attendees, influence (scores sum to 1) and influence_rank
    (1 is the most central event; ties share a rank).
    """
    scored = bipartite_walk_rank(attended_tickets(registrations), "student_id", "event_id").select(
        "event_id", F.col("degree").alias("attendees"), F.col("score").alias("influence"))
    return rank_by_score(scored, "influence", "influence_rank").select(
        "event_id", "attendees", "influence", F.col("influence_rank").cast("int"))


def event_cooccurrence(registrations: DataFrame,
                       min_shared: int = MIN_SHARED_STUDENTS) -> DataFrame:
    """Pairs of events (a < b) attended by at least ``min_shared`` common students.

    Events with fewer attendees than the threshold cannot qualify and are
    removed first.  Every student's events are listed from the least to the most
    attended one, and each event receives the rest of its students' lists.  So the
    pairs are counted where their first event is, without being shuffled one by one,
    and an event with very many attendees receives only short lists.
    """
    edges = attendance_edges(registrations)
    big = (edges.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") >= min_shared))
    lists = stored(edges.join(big, "event_id").groupBy("student_id").agg(
        F.sort_array(F.collect_list(F.struct("_n", "event_id")))["event_id"].alias("_events"))
        .filter(F.size("_events") > 1).select("_events"), "attended")
    size = F.size("_events").cast("long")
    pairs = lists.agg(F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0))).first()[0]
    tasks = max(registrations.sparkSession.sparkContext.defaultParallelism, int(pairs // TASK_PAIRS) + 1)
    rest = (lists.select("_events", F.posexplode("_events").alias("_at", "_event"))
            .filter(F.col("_at") + 1 < F.size("_events"))
            .select("_event", F.slice("_events", F.col("_at") + 2, F.size("_events")).alias("_later"))
            .repartition(tasks, "_event"))
    return (rest.select("_event", F.explode("_later").alias("_other"))
            .groupBy("_event", "_other").agg(F.count(F.lit(1)).alias("shared_students"))
            .filter(F.col("shared_students") >= min_shared)
            .select(F.least("_event", "_other").alias("event_a"), F.greatest("_event", "_other").alias("event_b"),
                    "shared_students"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
_EDGES = """e AS (SELECT DISTINCT student_id, event_id FROM registration
      WHERE student_id IS NOT NULL AND lower(rtrim(ticket_status)) = 'attended')"""

EVENT_COOCCURRENCE_SQL = f"""
WITH {_EDGES}
SELECT a.event_id AS event_a, b.event_id AS event_b, count(*) AS shared_students
FROM e a JOIN e b ON a.student_id = b.student_id AND a.event_id < b.event_id
GROUP BY a.event_id, b.event_id HAVING count(*) >= 5
"""

ATTENDEE_COMMUNITIES_SQL = f"""
WITH RECURSIVE {_EDGES},
links AS (SELECT a.student_id AS s, b.student_id AS t FROM e a JOIN e b ON a.event_id = b.event_id),
reach(s, t) AS (SELECT student_id, student_id FROM e
                UNION SELECT reach.s, links.t FROM reach JOIN links ON links.s = reach.t)
SELECT s AS student_id, min(t) AS community_id FROM reach GROUP BY s
"""
