"""Validation jobs: every rule against its SQL statement, and planted faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campuslake import jobs, model
from campuslake.plans import quality
from campuslake.sources.tables import read_table
from tests.oracle import assert_same

CHECK_JOBS = [(name, getattr(jobs, name)) for name in quality.CHECKS]


@pytest.mark.parametrize("name,job", CHECK_JOBS)
def test_check_matches_sql(spark, sf001, name, job):
    found = assert_same(job(spark, sf001), sf001, quality.CHECK_SQL[name])
    # the tables break every rule on purpose; an empty match would prove nothing
    assert found > 0 or name == "check_type_bounds"


def test_type_bounds_on_the_larger_tables(spark, data_dir):
    import os
    root = os.path.join(data_dir, "sf0.1")
    assert assert_same(jobs.check_type_bounds(spark, root), root,
                       quality.CHECK_SQL["check_type_bounds"]) > 0


@pytest.mark.parametrize("name,job", CHECK_JOBS)
def test_check_matches_sql_on_odd_rows(spark, odd_dir, name, job):
    assert_same(job(spark, odd_dir), odd_dir, quality.CHECK_SQL[name])


def test_constraint_report_matches_sql(spark, sf001):
    assert assert_same(jobs.constraint_report(spark, sf001), sf001,
                       quality.CONSTRAINT_REPORT_SQL) > 10


def _one(spark, name, rows):
    from campuslake.sources.tables import declared_schema
    return spark.createDataFrame(rows, declared_schema(name))


def _rules(df):
    return {(r.rule, r.row_key) for r in df.collect()}


def test_planted_faults_and_boundaries(spark):
    ts = dt.datetime.fromisoformat
    tables = {
        "event_category": _one(spark, "event_category", [
            (1, "Music"), (2, "MUSIC "), (3, "x" * 50), (4, "y" * 51), (5, "z" * 50 + "   "),
            (6, "\U0001F600" * 25), (7, "\U0001F600" * 26)]),
        "venue": _one(spark, "venue", [(1, "Hall", "Main", 0), (2, "Room", "Side", 1)]),
        "equipment": _one(spark, "equipment", [
            (1, "Chair", -1, "available"), (2, "Desk", 0, "In Use "), (3, "Lamp", 3, " In Use"),
            (4, "Mic", 1, "Broken"), (5, "Fan", 1, None)]),
        "organizer": _one(spark, "organizer", [(1, "club", "Org")]),
        "student": _one(spark, "student", [(1, "Ann", "a@x", None, None)]),
        "campus_event": _one(spark, "campus_event", [
            (1, "A", None, 1, 1, 1, ts("2024-01-01 10:00"), ts("2024-01-01 10:00")),
            (2, "B", None, 99, 2, 1, ts("2024-01-01 10:00"), ts("2024-01-01 10:01")),
            (3, "C", None, 1, 1, 1, ts("2024-01-01 10:00"), None)]),
        "registration": _one(spark, "registration", [
            (1, 1, None, "Guest", "g@x", dt.date(2024, 1, 1), "confirmed ", Decimal("0.00")),
            (2, 1, 9, None, None, dt.date(2024, 1, 1), "Refunded", Decimal("-0.01")),
            (3, 1, 1, None, None, dt.date(2024, 1, 1), None, Decimal("5.00")),
            (3, 1, 1, None, None, dt.date(2024, 1, 1), None, Decimal("5.00"))]),
        "feedback": _one(spark, "feedback", [
            (1, 1, 1, 0, None), (2, 1, 1, 6, None), (3, 2, 1, 1, None), (4, 8, 1, 5, None)]),
        "survey_response": _one(spark, "survey_response", [(1, 1, 1, "{}")]),
        "event_volunteer": _one(spark, "event_volunteer", [
            (1, 1, Decimal("1.005"), None), (2, 1, Decimal("1000.000"), None),
            (3, 1, Decimal("-1.000"), None), (3, 1, Decimal("-999.994"), None)]),
        "event_equipment": _one(spark, "event_equipment", [(1, 1, 0), (1, 2, 1), (2, 45, 3)]),
    }
    got = _rules(quality.violations(tables))
    expected = {
        ("unique:category_name", "1"), ("unique:category_name", "2"),
        ("length:category_name", "4"), ("length:category_name", "7"),
        ("range:capacity", "1"), ("range:quantity", "1"),
        ("allowed:status", "3"), ("allowed:status", "4"), ("not_null:status", "5"),
        ("time_order:scheduled_start+scheduled_end", "1"), ("not_null:scheduled_end", "3"),
        ("foreign_key:category_id", "2"),
        ("allowed:ticket_status", "2"), ("range:price", "2"), ("foreign_key:student_id", "2"),
        ("not_null:ticket_status", "3"), ("primary_key:registration_id", "3"),
        ("range:rating", "1"), ("range:rating", "2"),
        ("unique:event_id+student_id", "1"), ("unique:event_id+student_id", "2"),
        ("foreign_key:event_id", "4"),
        ("type_bounds:hours_worked", "2:1"), ("primary_key:event_id+student_id", "3:1"),
        ("range:quantity_assigned", "1:1"), ("foreign_key:equipment_id", "2:45"),
    }
    assert got == expected


def test_rule_names_cover_every_declared_rule():
    names = set()
    for spec in model.TABLES.values():
        names |= {r for r, _ in quality.row_rules(spec)}
    assert "time_order:scheduled_start+scheduled_end" in names
    assert "type_bounds:price" in names and "length:external_email" in names


def test_staff_tables_are_validated_and_loaded(spark, scratch):
    from campuslake.plans import loading
    ts = dt.datetime.fromisoformat
    staff = {
        "coordinator": _one(spark, "coordinator", [
            (1, "Dana", "d@x", None, None, "555-0100"), (2, "Eli", "e@x", None, None,
                                                          "5" * 21)]),
        "event_coordinator": _one(spark, "event_coordinator", [(1, 1, "lead"), (1, 3, None)]),
        "campus_event": _one(spark, "campus_event", [
            (1, "A", None, 1, 1, 1, ts("2024-01-01 10:00"), ts("2024-01-01 11:00"))]),
    }
    got = _rules(quality.violations(staff))
    assert got == {("length:phone", "2"), ("foreign_key:coordinator_id", "1:3"),
                   ("foreign_key:category_id", "1"), ("foreign_key:venue_id", "1"),
                   ("foreign_key:organizer_id", "1")}
    batches = {**staff,
               "coordinator": _one(spark, "coordinator", [(1, "Dana", "d@x", None, None, None)])}
    out = {r.table_name: r for r in loading.full_refresh(spark, batches, scratch).collect()}
    assert list(out) == ["coordinator", "campus_event", "event_coordinator"]
    assert out["coordinator"].written and not out["event_coordinator"].written
    # the event's category, venue and organizer batches were not given: its references fail
    assert out["campus_event"].violations == 3


def test_valid_references_are_not_shuffled_however_many_parents_there_are(spark):
    """The set of 200,000 ids is far smaller than the table; the limit lies between them."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "200k")
    try:
        students = spark.range(200_000).withColumnRenamed("id", "student_id")
        events = spark.range(200_000).withColumnRenamed("id", "event_id")
        parents = {"student": quality.known_ids(students, "student"), "campus_event": quality.known_ids(events, "campus_event")}
        rows = spark.range(5, 300_000, 99_999).select(
            F.col("id").alias("event_id"), F.col("id").alias("student_id"), F.col("id").alias("registration_id"))
        broken = quality.broken_references(rows, model.REGISTRATION, parents, "registration_id")
        assert "SortMergeJoin" not in broken._jdf.queryExecution().toString()
        assert {tuple(r) for r in broken.collect()} == {
            (200_003, "foreign_key:event_id"), (200_003, "foreign_key:student_id")}
    finally:
        spark.conf.set(limit, before)


@pytest.mark.parametrize("name", ["registration", "feedback", "event_volunteer", "event_category"])
def test_violations_are_counted_as_they_are_listed(spark, sf0001, name):
    """Without stored events every reference to one is broken."""
    rows = read_table(spark, sf0001, name)
    parents = {"student": read_table(spark, sf0001, "student"), "campus_event": read_table(spark, sf0001, "campus_event").limit(0)}
    rows = rows.union(rows.limit(3)).union(rows.limit(2).withColumn(rows.columns[0], F.lit(None).cast("long")))
    listed = quality.violations({name: rows}, parents=parents).count()
    assert quality.count_violations(rows, model.table(name), parents) == listed > 0
