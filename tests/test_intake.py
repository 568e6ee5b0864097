"""Batches taken row by row and list by list equal inserting one row at a time."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from campuslake import model
from campuslake.plans import intake
from campuslake.sources.tables import declared_schema, read_table, table_path


def same_text(value):
    return value.lower().rstrip(" ") if isinstance(value, str) else value


def broken_rules(spec, row, parents):
    """Every rule but those on keys that a row breaks, stated once more in plain Python."""
    bad = set()
    for c in spec.columns:
        v = row[c.name]
        if v is None:
            if c.required:
                bad.add(f"not_null:{c.name}")
            continue
        if c.max_chars and len(v.rstrip(" ").encode("utf-16-le")) // 2 > c.max_chars:
            bad.add(f"length:{c.name}")
        if c.max_bytes and len(v.rstrip(" ").encode()) > c.max_bytes:
            bad.add(f"length:{c.name}")
        if c.stored_decimal and abs(v.quantize(Decimal("0.01"), ROUND_HALF_UP)) >= 10 ** (
                c.stored_decimal[0] - c.stored_decimal[1]):
            bad.add(f"type_bounds:{c.name}")
    for r in spec.ranges:
        v = row[r.column]
        if v is not None and (r.minimum is not None and (v < r.minimum or r.exclusive_minimum and v == r.minimum)
                              or r.maximum is not None and v > r.maximum):
            bad.add(f"range:{r.column}")
    for column, values in spec.allowed:
        if row[column] is not None and same_text(row[column]) not in [v.lower() for v in values]:
            bad.add(f"allowed:{column}")
    if spec.time_order:
        start, end = (row[c] for c in spec.time_order)
        if start and end and end <= start:
            bad.add("time_order:" + "+".join(spec.time_order))
    return bad | {f"foreign_key:{fk.column}" for fk in spec.foreign_keys
                  if row[fk.column] is not None and row[fk.column] not in parents[fk.parent]}


def insert_one_by_one(batches):
    """{table: (stored rows, rejected rows with their rules)} of inserting every row in order."""
    parents, out = {}, {}
    for name in model.load_order(batches):
        spec, seen, kept, rejected = model.table(name), {}, [], []
        rules = {"primary_key:" + "+".join(spec.key): spec.key} | {"unique:" + "+".join(u): u for u in spec.unique}
        rows = sorted(batches[name], key=lambda r: (r[0] is not None, r[0] or 0))
        for row in rows:
            bad = broken_rules(spec, row, parents)
            values = {rule: tuple(same_text(row[c]) for c in cols) for rule, cols in rules.items()}
            bad |= {rule for rule, value in values.items() if (rule, value) in seen}
            if bad:
                rejected.append((row, bad))
            else:
                seen |= {item: True for item in values.items()}
                kept.append(row)
        parents[name] = {row[0] for row in kept}
        out[name] = kept, rejected
    return out


def compare(spark, batches, root, exact_rows=True):
    """Tables whose repeats all agree in the first column may keep any of them."""
    expected = insert_one_by_one({n: df.collect() for n, df in batches.items()})
    found = {r.table_name: tuple(r)[1:] for r in intake.refresh_with_quarantine(spark, batches, root).collect()}
    assert found == {n: (len(k) + len(r), len(k), len(r)) for n, (k, r) in expected.items()}
    for name, (kept, rejected) in expected.items():
        key = model.table(name).key
        stored = read_table(spark, root, name, loaded=True).collect()
        aside = spark.read.parquet(intake.rejected_path(root, name)).collect()
        keys_of = lambda rows: Counter(tuple(r[c] for c in key) for r in rows)
        assert keys_of(stored) == keys_of(kept)
        assert keys_of(aside) == keys_of(r for r, _ in rejected)
        received = Counter(map(tuple, batches[name].collect()))
        assert not Counter(tuple(r)[:-1] for r in aside) - received
        if exact_rows:
            assert Counter((tuple(r)[:-1], frozenset(r.broken_rules)) for r in aside) == Counter(
                (tuple(r), frozenset(bad)) for r, bad in rejected)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_refresh_keeps_what_single_inserts_keep(spark, scratch, request, folder):
    root = request.getfixturevalue(folder)
    batches = {n: read_table(spark, root, n) for n in model.ALL_TABLES}
    compare(spark, batches, scratch, exact_rows=False)
    first = {n: sorted(map(str, read_table(spark, scratch, n, loaded=True).collect())) for n in batches}
    intake.refresh_with_quarantine(spark, {n: b.repartition(3) for n, b in batches.items()}, scratch)
    for name, rows in first.items():
        assert sorted(map(str, read_table(spark, scratch, name, loaded=True).collect())) == rows


def test_rows_that_share_either_of_two_keys(spark, scratch):
    """Feedback made up so that whether a row stays depends on a long chain of earlier rows."""
    rnd, when = random.Random(5), dt.datetime(2024, 1, 1)
    events = [(i, "E", None, 1, 1, 1, when, when + dt.timedelta(hours=1)) for i in range(1, 9)]
    feedback = [(i, 1 + i // 2 % 8, 1 + i // 16, rnd.choice([0, 3, 5]), None) for i in range(1, 60)]
    feedback += [(i // 2, rnd.randrange(1, 10), rnd.randrange(1, 6), rnd.randrange(1, 6), None) for i in range(200, 700)]
    feedback += [(5, None, 1, 3, None), (None, 1, 1, 3, None)]
    tables = {"event_category": [(1, "Music"), (2, "MUSIC "), (3, "x" * 51), (4, "Art")],
              "venue": [(1, "Hall", "Main", 10)], "organizer": [(1, "club", "Org")],
              "student": [(i, "S", "s@x", None, None) for i in range(1, 6)],
              "campus_event": events, "feedback": list(dict((r[:3], r) for r in feedback).values())}
    batches = {n: spark.createDataFrame(rows, declared_schema(n)) for n, rows in tables.items()}
    kept_ids = insert_one_by_one({n: b.collect() for n, b in batches.items()})["feedback"][0]
    assert 20 < len(kept_ids) < 60
    # ids are unique here, so single inserts leave no choice between equal ids
    unique = {r[0]: r for r in tables["feedback"]}
    batches["feedback"] = spark.createDataFrame(list(unique.values()), declared_schema("feedback"))
    compare(spark, batches, scratch)


def test_hours_are_rounded_to_their_stored_width(spark, scratch):
    when = dt.datetime(2024, 1, 1)
    batches = {"student": [(i, "S", "s@x", None, None) for i in (1, 2, 3)], "event_category": [(1, "Art")],
               "venue": [(1, "Hall", "Main", 10)], "organizer": [(1, "club", "Org")],
               "campus_event": [(1, "E", None, 1, 1, 1, when, when + dt.timedelta(hours=1))],
               "event_volunteer": [(1, 1, Decimal("1.005"), None), (1, 2, Decimal("-1.005"), None),
                                   (1, 3, Decimal("999.995"), None)]}
    batches = {n: spark.createDataFrame(rows, declared_schema(n)) for n, rows in batches.items()}
    compare(spark, batches, scratch)
    hours = {r.student_id: r.hours_worked for r in read_table(spark, scratch, "event_volunteer", loaded=True).collect()}
    assert hours == {1: Decimal("1.01"), 2: Decimal("-1.01")}


TEXT = "list_id long, line long, event_id string, student_id string, ticket_status string, price string"


def test_one_bad_row_keeps_its_list_out(spark, scratch):
    events, students = spark.range(1, 6).toDF("event_id"), spark.range(1, 4).toDF("student_id")
    rows = [(2, 1, "2", "1", "Pending", "1.50"), (2, 2, "2", None, "attended ", "0"),
            (3, 1, "3", "1", "Pending", "1"), (3, 2, "3", "abc", "Pending", "1"),     # not a number
            (1, 7, "1", "2", "Pending", "2"), (1, 3, "1", "3", "Confirmed", "3"),
            (4, 1, "4", "9", "Pending", "1"), (4, 2, "4", "9", "Lost", "-1"),         # unknown student
            (5, 1, "5", "1", None, "1")]                                             # explicit null
    lists = spark.createDataFrame(rows, TEXT).repartition(4)
    found = {r.list_id: tuple(r)[1:] for r in intake.load_ticket_lists(
        lists, scratch, events, students, dt.date(2025, 6, 30)).collect()}
    assert found == {1: (2, 0, True, 1, 2), 2: (2, 0, True, 3, 4), 3: (2, 1, False, None, None),
                     4: (2, 2, False, None, None), 5: (1, 1, False, None, None)}
    stored = sorted(tuple(r) for r in spark.read.parquet(scratch).collect())
    day = dt.date(2025, 6, 30)
    assert stored == [(1, 1, 3, None, None, day, "Confirmed", Decimal("3.00")),
                      (2, 1, 2, None, None, day, "Pending", Decimal("2.00")),
                      (3, 2, 1, None, None, day, "Pending", Decimal("1.50")),
                      (4, 2, None, None, None, day, "attended ", Decimal("0.00"))]
    again = intake.load_ticket_lists(lists.filter("list_id = 1"), scratch, events, students).first()
    assert (again.first_key, again.last_key) == (5, 6) and spark.read.parquet(scratch).count() == 6


def test_changes_replace_and_add_tickets(spark, scratch):
    events, students = spark.range(1, 4).toDF("event_id"), spark.range(1, 4).toDF("student_id")
    day, schema = dt.date(2025, 1, 1), declared_schema("registration")
    ticket = lambda i, event, status, price="1.00": (i, event, None, None, None, day, status, Decimal(price))
    stored = spark.createDataFrame([ticket(i, 1, "Pending") for i in range(1, 6)], schema)
    batch = spark.createDataFrame(
        [ticket(1, 1, "Pending"), ticket(2, 1, "pending"), ticket(2, 1, "pending"), ticket(3, 2, "Lost"),
         ticket(9, 2, "Attended"), ticket(4, 8, "Pending"), ticket(5, 3, "Pending", "2.00"), ticket(5, 3, "Attended")],
        schema)
    found = sorted(map(tuple, intake.apply_ticket_changes(stored, batch, events, students, scratch).collect()))
    assert found == [(1, 0, 1, 1, 0), (2, 1, 0, 0, 1), (3, 0, 0, 0, 2), (8, 0, 0, 0, 1)]
    now = read_table(spark, scratch, "registration")
    assert {r.registration_id: r.ticket_status for r in now.collect()} == {
        1: "Pending", 2: "pending", 3: "Pending", 4: "Pending", 5: "Pending", 9: "Attended"}
    aside = spark.read.parquet(intake.rejected_path(scratch, "registration")).collect()
    assert Counter(rule for r in aside for rule in r.broken_rules) == {
        "allowed:ticket_status": 1, "foreign_key:event_id": 1, "primary_key:registration_id": 2}
    second = intake.apply_ticket_changes(now, batch, events, students, scratch + "-again").collect()
    assert sum(r.inserted + r.updated for r in second) == 0
    assert sorted(now.collect()) == sorted(read_table(spark, scratch + "-again", "registration").collect())
