"""Physical-plan properties the jobs rely on to scale.

Plans are read with ``explain``: heavy jobs must not funnel rows through a
single partition, filters and column selections must reach the Parquet scan,
and the large tables must not be forced into broadcasts.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from campuslake import jobs

# Jobs whose plans contain no single-partition exchange at all.
DISTRIBUTED = ["student_profile", "total_registrations", "event_with_computed_columns",
               "constraint_report", "event_revenue", "student_participation_summary",
               "comment_word_counts", "venue_double_booking",
               "peak_concurrent_events", "guest_contacts", "feedback_coverage",
               "repeat_registrations", "event_cooccurrence", "major_top_attendees",
               "student_running_attendance", "check_foreign_key", "volunteer_attendee_overlap",
               "approx_distinct_attendees_by_organizer", "survey_answer_counts"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def no_auto_broadcast(spark):
    # plan as a cluster would at scale, where no table is under the broadcast threshold
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", DISTRIBUTED)
def test_no_single_partition_exchange(spark, sf0001, no_auto_broadcast, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "SinglePartition" not in plan, name
    # nothing but proven-small inputs is broadcast once automatic broadcasts are off
    assert "BroadcastExchange" not in plan or name == "survey_answer_counts", name


def test_keys_funnel_only_the_range_totals(spark, sf0001, no_auto_broadcast):
    plan = _plan(jobs.assign_surrogate_keys(spark, sf0001))
    # one single-partition step: the prefix sum over one row per key range
    assert plan.count("SinglePartition") == 1


def test_ranking_funnels_only_the_score_histogram(spark, sf0001, no_auto_broadcast):
    plan = _plan(jobs.event_ranking(spark, sf0001))
    # the only single-partition step ranks the histogram of distinct scores
    assert plan.count("SinglePartition") == 1
    assert "BroadcastExchange" in plan


def test_event_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.registrations_for_event(spark, sf0001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(event_id,7\)", plan)


def test_scans_read_only_needed_columns(spark, sf0001):
    from campuslake.plans import reports
    events, feedback, organizers = (jobs.scan_table(spark, sf0001, n)
                                    for n in ("campus_event", "feedback", "organizer"))
    plan = _plan(reports.event_scores(events, feedback, organizers))
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert scans and all("description" not in s and "comment" not in s for s in scans)
    profile = _plan(jobs.student_profile(spark, sf0001))
    assert "description" not in profile
