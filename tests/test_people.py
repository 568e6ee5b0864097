"""Workload, seats, retention, forecasts, contacts and erasure on rows worked out by hand.

All names, addresses and bookings are made up.
"""

from __future__ import annotations

import datetime as dt
import random

from campuslake import jobs
from campuslake.operators.intervals import overlaps_any
from campuslake.plans import people, tickets
from campuslake.sources.tables import declared_schema, read_table

DAY = dt.datetime(2024, 3, 1)


def table(spark, name, rows):
    """Rows of a declared table; columns that are not given are NULL."""
    schema = declared_schema(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def event(i, hour=10, hours=1.0, **more):
    start = DAY + dt.timedelta(hours=hour)
    return {"event_id": i, "scheduled_start": start, "scheduled_end": start + dt.timedelta(hours=hours), **more}


def ticket(i, event_id, student=None, status="Attended", day=1, email=None):
    return {"registration_id": i, "event_id": event_id, "student_id": student, "ticket_status": status,
            "registration_date": dt.date(2024, 1, day), "external_email": email}


def test_touching_events_do_not_overlap(spark):
    events = table(spark, "campus_event", [
        event(1, 10, 2), event(2, 12, 1), event(3, 12.5, 0.25), event(4, 9, 0), event(5, 9, -1), event(6, 800, 1)])
    assigned = table(spark, "event_coordinator", [
        {"event_id": e, "coordinator_id": c} for e, c in
        [(1, 1), (2, 1), (2, 1), (2, 2), (3, 2), (4, 2), (5, 2), (99, 2), (6, 9)]])
    staff = table(spark, "coordinator", [{"coordinator_id": i, "name": f"C{i}"} for i in (1, 2, 3)])
    found = {tuple(r) for r in people.coordinator_workload(staff, assigned, events).collect()}
    assert found == {(1, "C1", 2, 3.0, 0), (2, "C2", 4, 1.25, 2), (3, "C3", 0, 0.0, 0)}


def test_overlaps_equal_all_pairs(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.randrange(3), DAY + dt.timedelta(hours=rnd.randrange(4000))) for i in range(150)]
    rows = [(i, k, s, s + dt.timedelta(hours=2000 if i % 50 == 7 else rnd.choice([1, 5, 90]))) for i, k, s in rows]
    frame = spark.createDataFrame(rows, "id long, k long, s timestamp_ntz, e timestamp_ntz")
    found = {r.id: r.overlaps for r in overlaps_any(frame, "k", "id", "s", "e").collect()}
    assert found == {i: any(j != i and k == m and s < f and t < e for j, m, t, f in rows) for i, k, s, e in rows}
    assert 20 < sum(found.values()) < 150


def test_last_seat_and_first_in_waiting(spark):
    events = table(spark, "campus_event", [event(1, venue_id=1), event(2, venue_id=2), event(3, venue_id=9)])
    venues = table(spark, "venue", [{"venue_id": 1, "capacity": 2}, {"venue_id": 2, "capacity": 0}])
    rows = [ticket(5, 1, day=1), ticket(4, 1, day=2), ticket(3, 1, day=2, status="pending "), ticket(2, 1, status="Cancelled"),
            ticket(6, 2), ticket(7, 3), ticket(8, 9), ticket(5, 1, day=1)]
    found = {tuple(r) for r in tickets.seat_allocation(table(spark, "registration", rows), events, venues).collect()}
    assert found == {(5, 1, 1, True, None), (3, 1, 2, True, None), (4, 1, 3, False, 1)}


def test_the_queue_of_one_event_is_not_numbered_in_one_task(spark):
    events = table(spark, "campus_event", [event(1, venue_id=1)])
    venues = table(spark, "venue", [{"venue_id": 1, "capacity": 150}])
    rows = [ticket(i, 1, day=1 + i % 2) for i in range(200)]
    queue = tickets.seat_allocation(table(spark, "registration", rows), events, venues)
    assert "row_number" not in queue._jdf.queryExecution().toString()
    found = {r.registration_id: (r.queue_position, r.seated, r.waiting_position) for r in queue.collect()}
    order = sorted(range(200), key=lambda i: (i % 2, i))
    assert found == {i: (n, n <= 150, n - 150 if n > 150 else None) for n, i in enumerate(order, 1)}


def test_students_return_in_a_later_year(spark):
    months = table(spark, "campus_event", [event(1), event(2, 24 * 31), event(3, 24 * 366)])
    rows = [ticket(1, 1, 1), ticket(2, 1, 1), ticket(3, 3, 1), ticket(4, 1, 2), ticket(5, 2, 3, "attended "),
            ticket(6, 3, 3, "Confirmed"), ticket(7, 1, None), ticket(8, 9, 4)]
    found = {tuple(r) for r in tickets.attendance_retention(table(spark, "registration", rows), months).collect()}
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    assert found == {(march, 0, 2, 2, 1.0), (march, 12, 2, 1, 0.5), (april, 0, 1, 1, 1.0)}


def test_one_row_for_people_who_share_an_address(spark):
    staff = [{"coordinator_id": 1, "email": "A@x "}, {"coordinator_id": 2, "email": "none"}]
    found = people.event_contact_list(
        table(spark, "campus_event", [event(1), event(2)]),
        table(spark, "registration", [ticket(1, 1, 1, email="G@x"), ticket(2, 1, 2, "Cancelled"), ticket(3, 9, 1),
                                      ticket(4, 1, 7), ticket(5, 1, None, "pending", email=" a@X")]),
        table(spark, "student", [{"student_id": 1, "email": "a@x"}, {"student_id": 2, "email": "b@x"}]),
        table(spark, "event_volunteer", [{"event_id": 1, "student_id": 2}, {"event_id": 1, "student_id": 2}]),
        table(spark, "event_coordinator", [{"event_id": 1, "coordinator_id": c} for c in (1, 2, 3)]),
        table(spark, "coordinator", staff))
    assert {(r.event_id, r.email): r.roles for r in found.collect()} == {
        (1, "a@x"): ["coordinator", "guest", "student"], (1, "g@x"): ["guest"], (1, "b@x"): ["volunteer"]}


def test_nothing_names_a_former_student(spark, odd_dir, scratch):
    first = jobs.erase_former_students(spark, odd_dir, scratch).collect()
    assert all(r.rows_after == r.rows_before - r.rows_deleted for r in first)
    assert sum(r.rows_deleted for r in first) > 0 and sum(r.rows_cleared for r in first) > 0
    former = read_table(spark, odd_dir, "student").filter("year < 2025").select("student_id").distinct()
    for r in first:
        now, before = (read_table(spark, root, r.table_name) for root in (scratch, odd_dir))
        assert now.count() == r.rows_after and now.join(former, "student_id").isEmpty()
        others = before.join(former, "student_id", "left_anti").select(*before.columns)
        assert others.exceptAll(now).isEmpty()
    per_event = lambda root: sorted(read_table(spark, root, "registration").groupBy("event_id").count().collect())
    assert per_event(scratch) == per_event(odd_dir)
    again = jobs.erase_former_students(spark, scratch, scratch + "-again").collect()
    assert sum(r.rows_deleted + r.rows_cleared for r in again) == 0
