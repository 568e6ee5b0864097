"""Prediction quality on held-out rows, and the shape of recommendations."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from campuslake import jobs
from campuslake.functions.columns import is_past_event, status_is
from campuslake.plans.tickets import distinct_tickets


def _auc(pairs):
    pos = sorted(p for p, y in pairs if y == 1)
    neg = sorted(p for p, y in pairs if y == 0)
    wins = 0.0
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg, p)
        hi = bisect.bisect_right(neg, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_attendance_auc(spark, sf001):
    pred = jobs.attendance_prediction(spark, sf001)
    regs = jobs.scan_table(spark, sf001, "registration")
    events = jobs.scan_table(spark, sf001, "campus_event")
    labels = (distinct_tickets(regs).filter(status_is("ticket_status", "Attended", "Confirmed"))
              .join(events.filter(is_past_event("scheduled_start")).select("event_id"), "event_id",
                    "left_semi")
              .filter(F.col("registration_id") % 5 == 0)
              .select("registration_id",
                      status_is("ticket_status", "Attended").cast("int").alias("y")))
    rows = pred.join(labels, "registration_id", "full").collect()
    assert all(r.p_attend is not None and r.y is not None for r in rows)
    assert all(0.0 <= r.p_attend <= 1.0 for r in rows)
    auc = _auc([(r.p_attend, r.y) for r in rows])
    assert auc >= 0.65, auc


def test_rating_rmse_beats_mean(spark, sf001):
    pred = jobs.rating_prediction(spark, sf001)
    fb = jobs.scan_table(spark, sf001, "feedback").dropDuplicates(["feedback_id"])
    events = jobs.scan_table(spark, sf001, "campus_event").select("event_id")
    labelled = fb.filter(F.col("rating").between(1, 5)).join(events, "event_id", "left_semi")
    train_mean = labelled.filter(F.col("feedback_id") % 5 != 0).agg(F.avg("rating")).first()[0]
    test = labelled.filter(F.col("feedback_id") % 5 == 0).select("feedback_id", "rating")
    rows = pred.join(test, "feedback_id", "full").collect()
    assert all(r.predicted_rating is not None and r.rating is not None for r in rows)
    assert all(1.0 <= r.predicted_rating <= 5.0 for r in rows)
    rmse = math.sqrt(sum((r.predicted_rating - r.rating) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((train_mean - r.rating) ** 2 for r in rows) / len(rows))
    assert rmse <= 0.98 * base, (rmse, base)


def test_recommendations_are_upcoming_and_unticketed(spark, sf001):
    recs = jobs.event_recommendations(spark, sf001)
    events = jobs.scan_table(spark, sf001, "campus_event")
    regs = jobs.scan_table(spark, sf001, "registration")
    assert recs.count() > 0
    assert recs.join(events.filter(is_past_event("scheduled_start")), "event_id",
                     "left_semi").count() == 0
    held = regs.filter(F.col("student_id").isNotNull()).select("student_id", "event_id")
    assert recs.join(held, ["student_id", "event_id"], "left_semi").count() == 0
    per_student = recs.groupBy("student_id").agg(F.max("position").alias("m"),
                                                  F.count(F.lit(1)).alias("n"))
    assert per_student.filter("m > 5 OR m != n").count() == 0
