"""The event ranking and student profile reports, and their named views.

``event_ranking``: every rated event with its organizer, integer-truncated
mean rating, feedback count and rank (ties share a rank, gaps follow).

``student_profile``: every student with each of their tickets, the ticket's
event (with its length in minutes) and the student's feedback on that event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.functions.columns import minutes_between, truncated_average
from campuslake.operators.ranking import rank_by_score
from campuslake.session import ensure_checkpoint_dir
from campuslake.sources.tables import read_table, table_path

EVENT_RANKING_COLUMNS = ["Event_id", "EventName", "organizer_id", "OrganizerName",
                         "AverageRating", "TotalFeedbacks", "RateRank"]

STUDENT_PROFILE_COLUMNS = [
    "student_id", "student_name", "student_email", "major", "year",
    "registration_id", "registration_date", "ticket_status", "price",
    "event_id", "event_title", "category_id", "organizer_id", "scheduled_start",
    "scheduled_end", "duration_minutes", "feedback_id", "feedback_rating", "feedback_comment"]


def event_scores(events: DataFrame, feedback: DataFrame, organizers: DataFrame) -> DataFrame:
    """Per rated event: names, truncated mean rating and feedback count (not yet ranked).

    Feedback is aggregated per event before any join: the aggregate is partial
    (map-side), so a popular event never concentrates raw rows in one task, and
    the joins then see one row per event.  Event and organizer ids are unique,
    so this equals grouping the joined rows by event, title, organizer and name.
    """
    return scores_from_event_stats(rating_stats(feedback), events, organizers)


def rating_stats(feedback: DataFrame) -> DataFrame:
    """Per event: sum and count of non-null ratings and the number of feedback rows."""
    return feedback.groupBy("event_id").agg(
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rated"),
        F.count(F.lit(1)).alias("TotalFeedbacks"))


def scores_from_event_stats(per_event: DataFrame, events: DataFrame,
                            organizers: DataFrame) -> DataFrame:
    """Named, scored events from per-event rating statistics (see ``rating_stats``)."""
    named = (per_event
             .join(events.select("event_id", "title", "organizer_id"), "event_id")
             .join(organizers.select("organizer_id", F.col("name").alias("OrganizerName")),
                   "organizer_id"))
    return named.select(
        F.col("event_id").alias("Event_id"),
        F.col("title").alias("EventName"),
        "organizer_id", "OrganizerName",
        truncated_average("_rating_sum", "_rated").alias("AverageRating"),
        F.col("TotalFeedbacks").cast("long"))


def event_ranking(events: DataFrame, feedback: DataFrame, organizers: DataFrame) -> DataFrame:
    """Rank rated events by integer-truncated mean rating (RANK semantics, nulls last)."""
    return rank_scores(event_scores(events, feedback, organizers))


def rank_scores(scored: DataFrame) -> DataFrame:
    return rank_by_score(scored, "AverageRating", "RateRank").select(*EVENT_RANKING_COLUMNS)


def profile_students(students: DataFrame) -> DataFrame:
    """The profile's student columns under their report names."""
    return students.select("student_id", F.col("name").alias("student_name"),
                           F.col("email").alias("student_email"), "major", "year")


def student_tickets(registrations: DataFrame) -> DataFrame:
    """The profile's ticket columns of every ticket that names a student."""
    return registrations.filter(F.col("student_id").isNotNull()).select(
        F.col("student_id").alias("_holder"), "registration_id", F.col("event_id").alias("_booked"),
        "registration_date", "ticket_status", "price")


def with_ticket_events(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Looks up each ticket's event; an unknown event gives NULL event columns."""
    e = events.select("event_id", F.col("title").alias("event_title"), "category_id",
                      "organizer_id", "scheduled_start", "scheduled_end")
    return tickets.join(e, F.col("_booked") == F.col("event_id"), "left")


def with_ticket_feedback(tickets: DataFrame, feedback: DataFrame) -> DataFrame:
    """Attaches the holder's feedback on the ticket's event, if that event exists."""
    f = feedback.select("feedback_id", F.col("event_id").alias("_rated"), F.col("student_id").alias("_rater"),
                        F.col("rating").alias("feedback_rating"), F.col("comment").alias("feedback_comment"))
    same = (F.col("_holder") == F.col("_rater")) & (F.col("_booked") == F.col("_rated")) & F.col("event_id").isNotNull()
    return tickets.join(f, same, "left").drop("_rated", "_rater")


def students_with_tickets(students: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every student with each of their tickets; students without one keep one row.

    What belongs to a ticket is looked up before, so that a student without tickets
    never adds a missing key to a join.
    """
    return (profile_students(students).join(tickets, F.col("student_id") == F.col("_holder"), "left")
            .drop("_holder", "_booked"))


def student_profile(students: DataFrame, registrations: DataFrame, events: DataFrame,
                    feedback: DataFrame) -> DataFrame:
    """Students left-joined to their tickets, each ticket's event and their feedback on it.

    Feedback is reached only through a ticket whose event exists, so feedback
    without a ticket is absent and a repeated ticket repeats its feedback.
    """
    tickets = with_ticket_feedback(with_ticket_events(student_tickets(registrations), events), feedback)
    return students_with_tickets(students, tickets).withColumn(
        "duration_minutes", minutes_between("scheduled_start", "scheduled_end")).select(*STUDENT_PROFILE_COLUMNS)


def rated_event_rows(events: DataFrame, feedback: DataFrame, organizers: DataFrame) -> DataFrame:
    """One row per rating of an existing event whose organizer exists (inner joins)."""
    return (events.select("event_id", "title", "organizer_id")
            .join(feedback.select("feedback_id", "event_id", "rating"), "event_id")
            .join(organizers.select("organizer_id", F.col("name").alias("organizer_name")),
                  "organizer_id")
            .select("event_id", "title", "organizer_id", "organizer_name", "feedback_id", "rating"))


def truncated_average_rating(events: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per rated event: the integer mean rating, truncated toward zero."""
    stats = rating_stats(feedback).join(events.select("event_id"), "event_id", "left_semi")
    return stats.select("event_id",
                        truncated_average("_rating_sum", "_rated").alias("average_rating"))


def feedback_count(events: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per rated event: the number of feedback rows (non-null ids)."""
    return (feedback.join(events.select("event_id"), "event_id", "left_semi")
            .groupBy("event_id").agg(F.count("feedback_id").alias("feedbacks")))


def ranked_average_rating(events: DataFrame, feedback: DataFrame) -> DataFrame:
    """Rated events ranked by truncated mean rating (ties share a rank, NULLs last)."""
    return rank_by_score(truncated_average_rating(events, feedback), "average_rating", "rank")


def grouped_by_event_and_organizer(events: DataFrame, feedback: DataFrame,
                                   organizers: DataFrame) -> DataFrame:
    """The ranking's grouping written out: event id, title, organizer id and name as keys."""
    return (rated_event_rows(events, feedback, organizers)
            .groupBy("event_id", "title", "organizer_id", "organizer_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 truncated_average(F.sum("rating"), F.count("rating")).alias("average_rating"),
                 F.count("feedback_id").alias("feedbacks")))


def register_report_views(spark: SparkSession, events: DataFrame, feedback: DataFrame,
                          organizers: DataFrame, students: DataFrame,
                          registrations: DataFrame) -> DataFrame:
    """Publish ``event_ranking`` and ``student_profile`` as temporary views.

    Earlier views of those names are replaced.  Returns one row per view with
    the number of rows a plain ``SELECT *`` of the view gives.
    """
    event_ranking(events, feedback, organizers).createOrReplaceTempView("event_ranking")
    student_profile(students, registrations, events, feedback).createOrReplaceTempView(
        "student_profile")
    return spark.sql(
        "SELECT 'event_ranking' AS view_name, count(*) AS row_count FROM event_ranking "
        "UNION ALL "
        "SELECT 'student_profile' AS view_name, count(*) AS row_count FROM student_profile")


# The event ranking as a view over stored tables.  Spark keeps the text and plans it anew
# for every reading, so files stored later are seen.  Means are whole numbers: one row each.
LIVE_RANKING_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW {view} AS
WITH stats AS (
  SELECT event_id, CAST(sum(rating) div nullif(count(rating), 0) AS INT) AS AverageRating,
         count(*) AS TotalFeedbacks
  FROM parquet.`{feedback}` GROUP BY event_id),
scores AS (
  SELECT event_id AS Event_id, title AS EventName, organizer_id, name AS OrganizerName,
         AverageRating, TotalFeedbacks
  FROM stats JOIN parquet.`{campus_event}` USING (event_id) JOIN parquet.`{organizer}` USING (organizer_id)),
places AS (
  SELECT AverageRating AS mean, 1 + coalesce(sum(count(*)) OVER (
           ORDER BY AverageRating DESC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS RateRank
  FROM scores GROUP BY AverageRating)
SELECT scores.*, RateRank FROM scores JOIN places ON AverageRating <=> mean
"""


def publish_live_ranking(spark: SparkSession, root: str, view: str = "event_ranking") -> None:
    """Publish the event ranking over the tables stored below ``root`` as a temporary view.

    Every reading of the view shows the ranking of what is stored at that moment.
    """
    names = ("campus_event", "feedback", "organizer")
    for name in names:
        read_table(spark, root, name)       # raises if the stored columns are not the declared ones
    spark.sql(LIVE_RANKING_VIEW.format(view=view, **{n: table_path(root, n) for n in names}))


def ranking_after_feedback(new_feedback: DataFrame, root: str) -> DataFrame:
    """Store ``new_feedback`` below ``root`` and compare the published ranking before and after.

    Returns (Event_id, rank_before, rank_after) for every event ranked now;
    ``rank_before`` is missing for an event that had no feedback.
    """
    spark = new_feedback.sparkSession
    ensure_checkpoint_dir(spark)
    publish_live_ranking(spark, root)
    before = spark.table("event_ranking").select("Event_id", F.col("RateRank").alias("rank_before")).checkpoint()
    new_feedback.write.mode("append").parquet(table_path(root, "feedback"))
    after = spark.table("event_ranking").select("Event_id", F.col("RateRank").alias("rank_after"))
    return after.join(before, "Event_id", "left").select("Event_id", "rank_before", "rank_after")


# Reference SQL (DuckDB dialect) over tables registered under their own names.
TRUNCATED_AVERAGE_RATING_SQL = f"""
SELECT e.event_id,
       CAST(CASE WHEN count(f.rating) > 0 THEN trunc(sum(f.rating) / count(f.rating)) END AS INTEGER)
         AS average_rating
FROM campus_event e JOIN feedback f ON e.event_id = f.event_id GROUP BY e.event_id
"""

FEEDBACK_COUNT_SQL = """
SELECT e.event_id, count(f.feedback_id) AS feedbacks
FROM campus_event e JOIN feedback f ON e.event_id = f.event_id GROUP BY e.event_id
"""

PROFILE_STUDENTS_SQL = """
SELECT student_id, name AS student_name, email AS student_email, major, year FROM student
"""

STUDENTS_WITH_TICKETS_SQL = """
SELECT s.student_id, s.name AS student_name, s.email AS student_email, s.major, s.year,
       r.registration_id, r.registration_date, r.ticket_status, r.price
FROM student s LEFT JOIN registration r ON s.student_id = r.student_id
"""

RANKED_AVERAGE_RATING_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY average_rating DESC NULLS LAST) AS BIGINT) AS rank
FROM ({TRUNCATED_AVERAGE_RATING_SQL})
"""
