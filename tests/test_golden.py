"""Ranking and profile of a small campus made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from campuslake.plans import computed, reports
from campuslake.sources.tables import declared_schema

START = dt.datetime(2031, 5, 4, 9, 0)
# event: (organizer, minutes)
EVENTS = {41: (7, 45), 42: (7, 90), 43: (9, 1500), 44: (9, 10)}
# (ticket, event, student, status); student 3 has none, one ticket belongs to a guest
TICKETS = [(1, 41, 1, "Attended"), (2, 41, 1, "Cancelled"), (3, 42, 1, "Pending"),
           (4, 42, 2, "Confirmed"), (5, 42, None, "Confirmed")]
# (feedback, event, student, rating); student 3 rates an event without a ticket for it
FEEDBACK = [(1, 41, 1, 5), (2, 41, 2, 4), (3, 42, 2, 4), (4, 43, 3, 2), (5, 43, 1, None)]


@pytest.fixture(scope="module")
def campus(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, declared_schema(name))
    return {
        "events": table("campus_event", [
            (e, f"Event {e}", None, 1, 1, o, START, START + dt.timedelta(minutes=m))
            for e, (o, m) in EVENTS.items()]),
        "organizers": table("organizer", [(7, "club", "Chess"), (9, "club", "Choir")]),
        "students": table("student", [(s, f"Student {s}", f"s{s}@example.edu", "Music", 2032)
                                      for s in (1, 2, 3)]),
        "registrations": table("registration", [
            (r, e, s, None if s else "Guest", None, dt.date(2031, 4, 1), status, Decimal("3.00"))
            for r, e, s, status in TICKETS]),
        "feedback": table("feedback", [(*f, "fine") for f in FEEDBACK]),
    }


def test_ranking(campus):
    got = {r.Event_id: (r.organizer_id, r.OrganizerName, r.AverageRating, r.TotalFeedbacks, r.RateRank)
           for r in reports.event_ranking(campus["events"], campus["feedback"], campus["organizers"]).collect()}
    # the mean of 5 and 4 is cut to 4 and ties with 42; a row without a rating counts as feedback only
    assert got == {41: (7, "Chess", 4, 2, 1), 42: (7, "Chess", 4, 1, 1), 43: (9, "Choir", 2, 2, 3)}


def test_computed_columns(campus):
    got = {r.event_id: (r.duration_minutes, r.total_registrations)
           for r in computed.with_computed_columns(campus["events"], campus["registrations"]).collect()}
    assert got == {41: (45, 2), 42: (90, 3), 43: (1500, 0), 44: (10, 0)}


def test_profile(campus):
    rows = reports.student_profile(campus["students"], campus["registrations"], campus["events"],
                                   campus["feedback"]).collect()
    got = sorted(((r.student_id, r.registration_id, r.event_id, r.duration_minutes, r.feedback_id)
                  for r in rows), key=str)
    # both tickets of student 1 for event 41 carry the same feedback
    assert got == [(1, 1, 41, 45, 1), (1, 2, 41, 45, 1), (1, 3, 42, 90, None), (2, 4, 42, 90, 3),
                   (3, None, None, None, None)]
    alone = next(r for r in rows if r.student_id == 3)
    assert all(alone[c] is None for c in reports.STUDENT_PROFILE_COLUMNS[5:])
