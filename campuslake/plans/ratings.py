"""Feedback analytics: coverage, rating distributions, organizer and category rankings,
comment vocabulary and review samples.

Valid ratings are 1 to 5.  A feedback row counts once per ``feedback_id``
(re-sent rows are identical).  Ratings are aggregated per event first and only
then joined to events, organizers and categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslake.functions.columns import status_is
from campuslake.operators.ranking import rank_by_score
from campuslake.plans.tickets import distinct_tickets

RATINGS = (1, 2, 3, 4, 5)
# A word is a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def valid_feedback(feedback: DataFrame) -> DataFrame:
    """Valid ratings once per feedback_id (re-sent rows are identical)."""
    return (feedback.select("feedback_id", "event_id", "student_id", "rating").distinct()
            .filter(F.col("rating").between(1, 5)))


def feedback_without_registration(feedback: DataFrame, registrations: DataFrame) -> DataFrame:
    held = registrations.select("event_id", "student_id").filter(
        F.col("student_id").isNotNull()).distinct()
    return (feedback.select("feedback_id", "event_id", "student_id", "rating").distinct()
            .join(held, ["event_id", "student_id"], "left_anti")
            .select("feedback_id", "event_id", "student_id", "rating"))


def feedback_coverage(registrations: DataFrame, feedback: DataFrame) -> DataFrame:
    attendees = (distinct_tickets(registrations, "student_id", "event_id", "ticket_status")
                 .filter(F.col("student_id").isNotNull() & status_is("ticket_status", "Attended"))
                 .select("event_id", "student_id").distinct())
    raters = (feedback.filter(F.col("rating").between(1, 5))
              .select("event_id", "student_id").distinct().withColumn("_rated", F.lit(1)))
    return (attendees.join(raters, ["event_id", "student_id"], "left")
            .groupBy("event_id").agg(F.count(F.lit(1)).alias("attendees"),
                                     F.count("_rated").alias("raters"))
            .withColumn("coverage", F.col("raters") / F.col("attendees")))


def rating_distribution_by_category(feedback: DataFrame, events: DataFrame) -> DataFrame:
    """All five ratings of every rated category, zero counts included.

    Counts per (event, rating) are pivoted into five columns per category and
    unpivoted again, so missing ratings come out as zeros without a cross join.
    """
    per_event = valid_feedback(feedback).groupBy("event_id", "rating").agg(
        F.count(F.lit(1)).alias("_n"))
    per_cat = (per_event.join(events.select("event_id", "category_id"), "event_id")
               .groupBy("category_id").pivot("rating", list(RATINGS)).agg(F.sum("_n")))
    stacked = per_cat.select("category_id", F.expr(
        "stack(5, " + ", ".join(f"{r}, `{r}`" for r in RATINGS) + ") AS (rating, ratings)"))
    stacked = stacked.select("category_id", F.col("rating").cast("int"),
                             F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"))
    total = Window.partitionBy("category_id")
    return stacked.withColumn("share", F.col("ratings") / F.sum("ratings").over(total))


def _rated_events(feedback: DataFrame) -> DataFrame:
    return valid_feedback(feedback).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_ratings"), F.sum("rating").alias("_rating_sum"))


def organizer_rating_trend(feedback: DataFrame, events: DataFrame) -> DataFrame:
    per_month = (_rated_events(feedback)
                 .join(events.select("event_id", "organizer_id",
                                     F.trunc(F.to_date("scheduled_start"), "month").alias("month")),
                       "event_id")
                 .groupBy("organizer_id", "month").agg(
                     F.sum("_ratings").alias("ratings"), F.sum("_rating_sum").alias("_sum")))
    # one row per organizer and calendar month with ratings
    previous = Window.partitionBy("organizer_id").orderBy("month")
    mean = (F.col("_sum") / F.col("ratings")).cast("double")
    return (per_month.withColumn("mean_rating", mean)
            .withColumn("change", F.col("mean_rating") - F.lag("mean_rating").over(previous))
            .select("organizer_id", "month", F.col("ratings").cast("long"), "mean_rating",
                    "change"))


def organizer_ranking(events: DataFrame, feedback: DataFrame, organizers: DataFrame) -> DataFrame:
    per_org = (_rated_events(feedback)
               .join(events.select("event_id", "organizer_id"), "event_id")
               .groupBy("organizer_id").agg(
                   F.count(F.lit(1)).alias("rated_events"),
                   F.sum("_ratings").cast("long").alias("ratings"),
                   (F.sum("_rating_sum") / F.sum("_ratings")).cast("double").alias("mean_rating")))
    named = per_org.join(organizers.select("organizer_id", F.col("name").alias("organizer_name")),
                         "organizer_id")
    ranked = rank_by_score(named, "mean_rating", "rating_rank")
    return ranked.select("organizer_id", "organizer_name", "rated_events", "ratings",
                         "mean_rating", F.col("rating_rank").cast("int"))


def category_ranking(events: DataFrame, categories: DataFrame, registrations: DataFrame,
                     feedback: DataFrame) -> DataFrame:
    tickets = distinct_tickets(registrations, "event_id").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_tickets"))
    per_event = (events.select("event_id", "category_id")
                 .join(tickets, "event_id", "left").join(_rated_events(feedback), "event_id", "left"))
    per_cat = per_event.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("_tickets").alias("tickets"),
        F.sum("_ratings").alias("ratings"), F.sum("_rating_sum").alias("_sum"))
    out = categories.select("category_id", "category_name").join(per_cat, "category_id", "left")
    zero = F.lit(0)
    return out.select(
        "category_id", "category_name",
        F.coalesce("events", zero).cast("long").alias("events"),
        F.coalesce("tickets", zero).cast("long").alias("tickets"),
        F.coalesce("ratings", zero).cast("long").alias("ratings"),
        F.when(F.col("ratings") > 0, F.col("_sum") / F.col("ratings")).cast("double")
        .alias("mean_rating"))


def organizer_portfolio(organizers: DataFrame, events: DataFrame, registrations: DataFrame,
                        feedback: DataFrame) -> DataFrame:
    """One summary row per organizer: events, categories, tickets, attendance and rating.

    attended_share is attended tickets over all distinct tickets of the
    organizer's events (NULL without tickets); mean_rating is the exact mean of
    valid ratings (NULL without any).
    """
    per_event_tickets = (distinct_tickets(registrations, "event_id", "ticket_status")
                         .groupBy("event_id").agg(
                             F.count(F.lit(1)).alias("_tickets"),
                             F.count_if(status_is("ticket_status", "Attended")).alias("_attended")))
    per_event = (events.select("event_id", "organizer_id", "category_id")
                 .join(per_event_tickets, "event_id", "left")
                 .join(_rated_events(feedback), "event_id", "left"))
    per_org = per_event.groupBy("organizer_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("category_id").alias("categories"),
        F.sum("_tickets").alias("_t"), F.sum("_attended").alias("_a"),
        F.sum("_ratings").alias("_r"), F.sum("_rating_sum").alias("_s"))
    out = organizers.select("organizer_id", F.col("name").alias("organizer_name")).join(
        per_org, "organizer_id", "left")
    zero = F.lit(0)
    return out.select(
        "organizer_id", "organizer_name",
        F.coalesce("events", zero).cast("long").alias("events"),
        F.coalesce("categories", zero).cast("long").alias("categories"),
        F.coalesce("_t", zero).cast("long").alias("tickets"),
        F.when(F.col("_t") > 0, F.col("_a") / F.col("_t")).alias("attended_share"),
        F.coalesce("_r", zero).cast("long").alias("ratings"),
        F.when(F.col("_r") > 0, F.col("_s") / F.col("_r")).cast("double").alias("mean_rating"))


def comment_word_counts(feedback: DataFrame) -> DataFrame:
    """Word frequencies over whole comments.

    Each comment's words are sorted, so that the first of equal ones stands for the
    comment.  Both counts are then sums per word, combined before the shuffle.
    """
    comments = feedback.select("feedback_id", "comment").filter(
        F.col("comment").isNotNull()).distinct()
    found = F.regexp_extract_all("comment", F.lit(WORD_PATTERN), 0)
    words = comments.select(F.array_sort(F.transform(found, F.lower)).alias("words"))
    each = words.select(F.explode(F.transform("words", lambda word, i: F.struct(
        word.alias("word"), ((i == 0) | (F.get("words", i - 1) != word)).alias("first")))).alias("w"))
    return each.groupBy("w.word").agg(F.count(F.lit(1)).alias("occurrences"),
                                      F.count_if("w.first").alias("comments"))


def sample_feedback_by_event(feedback: DataFrame, fraction: float = 0.1,
                             seed: int = 17) -> DataFrame:
    """Keep each distinct feedback row independently with probability ``fraction``.

    The draw is a hash of the seed and the row, so it is repeatable for a seed
    and does not depend on partitioning or on which task reads the row.
    """
    rows = feedback.distinct()
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "feedback_id", "event_id", "student_id", "rating", "comment"),
        11) / float(1 << 53)
    return rows.filter(draw < fraction)


# Reference SQL (DuckDB dialect) over tables registered under their own names.
_VF = "vf AS (SELECT DISTINCT * FROM feedback WHERE rating BETWEEN 1 AND 5)"

FEEDBACK_WITHOUT_REGISTRATION_SQL = """
SELECT DISTINCT feedback_id, event_id, student_id, rating FROM feedback f
WHERE NOT EXISTS (SELECT 1 FROM registration r WHERE r.event_id = f.event_id
                  AND r.student_id = f.student_id)
"""

FEEDBACK_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT event_id, student_id FROM registration
           WHERE student_id IS NOT NULL AND lower(rtrim(ticket_status)) = 'attended'),
r AS (SELECT DISTINCT event_id, student_id FROM feedback WHERE rating BETWEEN 1 AND 5)
SELECT a.event_id, count(*) AS attendees, count(r.student_id) AS raters,
       count(r.student_id) / count(*) AS coverage
FROM a LEFT JOIN r ON r.event_id = a.event_id AND r.student_id = a.student_id
GROUP BY a.event_id
"""

RATING_DISTRIBUTION_BY_CATEGORY_SQL = f"""
WITH {_VF},
c AS (SELECT e.category_id, vf.rating FROM vf JOIN campus_event e ON e.event_id = vf.event_id),
k AS (SELECT DISTINCT category_id FROM c),
g AS (SELECT k.category_id, r.rating FROM k, (SELECT unnest([1, 2, 3, 4, 5]) AS rating) r)
SELECT g.category_id, CAST(g.rating AS INTEGER) AS rating, count(c.rating) AS ratings,
       count(c.rating) / sum(count(c.rating)) OVER (PARTITION BY g.category_id) AS share
FROM g LEFT JOIN c ON c.category_id = g.category_id AND c.rating = g.rating
GROUP BY g.category_id, g.rating
"""

ORGANIZER_RATING_TREND_SQL = f"""
WITH {_VF},
m AS (SELECT e.organizer_id, CAST(date_trunc('month', e.scheduled_start) AS DATE) AS month,
             count(*) AS ratings, avg(vf.rating) AS mean_rating
      FROM vf JOIN campus_event e ON e.event_id = vf.event_id GROUP BY 1, 2)
SELECT *, mean_rating - lag(mean_rating) OVER (PARTITION BY organizer_id ORDER BY month) AS change
FROM m
"""

ORGANIZER_RANKING_SQL = f"""
WITH {_VF},
o AS (SELECT e.organizer_id, o.name AS organizer_name, count(DISTINCT e.event_id) AS rated_events,
             count(*) AS ratings, avg(vf.rating) AS mean_rating
      FROM vf JOIN campus_event e ON e.event_id = vf.event_id
      JOIN organizer o ON o.organizer_id = e.organizer_id
      GROUP BY e.organizer_id, o.name)
SELECT *, CAST(rank() OVER (ORDER BY mean_rating DESC) AS INTEGER) AS rating_rank FROM o
"""

CATEGORY_RANKING_SQL = f"""
WITH {_VF},
t AS (SELECT e.category_id, count(DISTINCT r.registration_id) AS tickets
      FROM registration r JOIN campus_event e ON e.event_id = r.event_id GROUP BY 1),
f AS (SELECT e.category_id, count(*) AS ratings, avg(vf.rating) AS mean_rating
      FROM vf JOIN campus_event e ON e.event_id = vf.event_id GROUP BY 1),
n AS (SELECT category_id, count(*) AS events FROM campus_event GROUP BY 1)
SELECT c.category_id, c.category_name, coalesce(n.events, 0) AS events,
       coalesce(t.tickets, 0) AS tickets, coalesce(f.ratings, 0) AS ratings, f.mean_rating
FROM event_category c LEFT JOIN n USING (category_id) LEFT JOIN t USING (category_id)
LEFT JOIN f USING (category_id)
"""

COMMENT_WORD_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT feedback_id, comment FROM feedback WHERE comment IS NOT NULL),
w AS (SELECT feedback_id, lower(unnest(regexp_extract_all(comment, '[\\p{L}\\p{N}]+'))) AS word
      FROM c)
SELECT word, count(*) AS occurrences, count(DISTINCT feedback_id) AS comments
FROM w GROUP BY word
"""

ORGANIZER_PORTFOLIO_SQL = f"""
WITH {_VF},
t AS (SELECT e.organizer_id, count(*) AS tickets,
             count_if(lower(rtrim(r.ticket_status)) = 'attended') AS attended
      FROM (SELECT DISTINCT registration_id, event_id, ticket_status FROM registration) r
      JOIN campus_event e ON e.event_id = r.event_id GROUP BY 1),
f AS (SELECT e.organizer_id, count(*) AS ratings, avg(vf.rating) AS mean_rating
      FROM vf JOIN campus_event e ON e.event_id = vf.event_id GROUP BY 1),
n AS (SELECT organizer_id, count(*) AS events, count(DISTINCT category_id) AS categories
      FROM campus_event GROUP BY 1)
SELECT o.organizer_id, o.name AS organizer_name, coalesce(n.events, 0) AS events,
       coalesce(n.categories, 0) AS categories, coalesce(t.tickets, 0) AS tickets,
       CASE WHEN t.tickets > 0 THEN t.attended / t.tickets END AS attended_share,
       coalesce(f.ratings, 0) AS ratings, f.mean_rating
FROM organizer o LEFT JOIN n USING (organizer_id) LEFT JOIN t USING (organizer_id)
LEFT JOIN f USING (organizer_id)
"""
