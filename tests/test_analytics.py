"""Analytics jobs against their reference SQL on the sf0.01 and odd table sets."""

from __future__ import annotations

import pytest

from campuslake import jobs
from campuslake.plans import people, ratings, students, surveys, tickets, venues
from tests.oracle import assert_same

CASES = [(name, getattr(mod, f"{name.upper()}_SQL")) for mod, names in [
    (tickets, ["event_revenue", "attendance_rate_by_event", "no_show_students",
               "venue_utilization", "repeat_registrations", "guest_share_by_event",
               "guest_contacts", "registration_lead_time", "monthly_registration_trend",
               "student_running_attendance", "major_top_attendees",
               "cancellation_rate_by_organizer", "top_events_by_registrations",
               "ticket_status_mix_by_event", "seat_allocation", "attendance_retention"]),
    (people, ["coordinator_workload", "event_contact_list"]),
    (venues, ["venue_double_booking", "peak_concurrent_events", "equipment_overallocation",
              "equipment_demand_by_item"]),
    (students, ["student_participation_summary", "inactive_students", "duplicate_student_emails",
                "volunteer_hours_by_student", "volunteer_attendee_overlap"]),
    (ratings, ["feedback_without_registration", "feedback_coverage",
               "rating_distribution_by_category", "organizer_rating_trend", "organizer_ranking",
               "category_ranking", "comment_word_counts", "organizer_portfolio"]),
    (surveys, ["survey_answers_flat", "survey_answer_counts", "survey_invalid_answers",
               "survey_response_rate_by_event"]),
] for name in names]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", ["venue_double_booking", "peak_concurrent_events"])
def test_schedules_match_sql_where_venues_are_double_booked(spark, data_dir, name):
    import os
    root = os.path.join(data_dir, "sf0.1")
    assert assert_same(getattr(jobs, name)(spark, root), root,
                       getattr(venues, f"{name.upper()}_SQL")) > 0
