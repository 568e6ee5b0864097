"""Loading: typed batches, defaults, repeats, identity keys, appends and refreshes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from campuslake import jobs, model
from campuslake.operators import keys
from campuslake.plans import loading
from campuslake.sources.tables import declared_schema, read_table, table_path

REG = declared_schema("registration")


def _regs(spark, rows):
    return spark.createDataFrame(rows, REG)


def _ticket(i, event=1, student=1, status="Confirmed", price="1.00", day=dt.date(2024, 5, 1)):
    return (i, event, student, None, None, day, status, None if price is None else Decimal(price))


def test_text_batch_round_trips(spark, sf0001):
    regs = read_table(spark, sf0001, "registration")
    text = regs.select(*[F.col(c).cast("string").alias(c) for c in reversed(regs.columns)])
    back = loading.conform_text_batch(text, "registration")
    assert back.schema == regs.schema
    assert back.exceptAll(regs).count() == 0 and regs.exceptAll(back).count() == 0


def test_text_that_does_not_convert_becomes_null(spark):
    text = spark.createDataFrame([("1", "x", None, None, None, "2024-13-01", "Pending", "1e99")],
                                 ", ".join(f"{c} string" for c in model.table("registration")
                                           .column_names))
    row = loading.conform_text_batch(text, "registration").first()
    assert row.registration_id == 1 and row.event_id is None
    assert row.registration_date is None and row.price is None


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, 2, None, "Guest", None, None)],
                                  "registration_id bigint, event_id bigint, student_id bigint, "
                                  "external_name string, external_email string, ticket_status string")
    row = loading.apply_defaults(batch, "registration", dt.date(2025, 6, 30)).first()
    assert row.registration_date == dt.date(2025, 6, 30)
    assert row.price == Decimal("0.00")
    assert row.ticket_status is None   # present but NULL: left for the not-null rule
    full = loading.apply_defaults(batch.drop("ticket_status"), "registration",
                                  dt.date(2025, 6, 30)).first()
    assert full.ticket_status == "Pending"


def test_drop_repeated_rows_keeps_near_copies(spark):
    rows = [_ticket(1), _ticket(1), _ticket(2, status="confirmed "), _ticket(2, status="Confirmed"),
            _ticket(3, price=None), _ticket(3, price=None)]
    out = loading.drop_repeated_rows(_regs(spark, rows))
    assert out.count() == 4


def _check_keys(df, order_col, key, start=1):
    rows = df.select(order_col, key).collect()
    ks = sorted(r[key] for r in rows)
    assert ks == list(range(start, start + len(rows)))
    by_order = sorted(rows, key=lambda r: (r[order_col], r[key]))
    assert [r[key] for r in by_order] == ks


def test_keys_are_consecutive_and_follow_order(spark):
    # id 5 repeated across many partitions: a hot group of copies
    ids = [5] * 300 + list(range(1000, 1400, 3)) + [7, 7, 2]
    df = spark.createDataFrame([(i,) for i in ids], "registration_id bigint").repartition(13)
    _check_keys(keys.assign_keys(df, "registration_id", ranges=4), "registration_id",
                "surrogate_key")
    _check_keys(keys.assign_keys(df, "registration_id", start=101, ranges=1), "registration_id",
                "surrogate_key", start=101)


def test_keys_do_not_depend_on_partitioning(spark, sf0001):
    regs = read_table(spark, sf0001, "registration").select("registration_id")
    a = keys.assign_keys(regs, "registration_id")
    b = keys.assign_keys(regs.repartition(7), "registration_id", ranges=3)
    assert a.exceptAll(b).count() == 0
    w = Window.orderBy("registration_id")
    exact = regs.select("registration_id", F.row_number().over(w).alias("surrogate_key"))
    # ties hold identical rows, so comparing (id, key) pairs is exact
    assert a.exceptAll(exact).count() == 0


def test_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "registration_id bigint")
    assert keys.assign_keys(df, "registration_id").count() == 0
    assert keys.next_key_after(df.withColumn("surrogate_key", F.lit(1)), "surrogate_key") == 1


def test_validated_append_is_all_or_nothing(spark, scratch):
    events = spark.createDataFrame([(1,)], "event_id bigint")
    students = spark.createDataFrame([(1,)], "student_id bigint")
    stored = _regs(spark, [_ticket(1), _ticket(2)])
    stored.write.parquet(scratch)
    before = sorted(spark.read.parquet(scratch).collect())
    bad = _regs(spark, [_ticket(3), _ticket(2)])          # repeats a stored key
    out = loading.validated_append(bad, scratch, events, students).first()
    assert (out.batch_rows, out.violations, out.appended, out.rows_after) == (2, 1, False, 2)
    assert sorted(spark.read.parquet(scratch).collect()) == before
    guest = _ticket(4, student=None, status="attended ")  # guest, status variant: both fine
    good = _regs(spark, [_ticket(3), guest])
    out = loading.validated_append(good, scratch, events, students).first()
    assert (out.violations, out.appended, out.rows_after) == (0, True, 4)


def test_refresh_rejects_dirty_tables_and_is_repeatable(spark, sf0001, scratch):
    batches = {n: read_table(spark, sf0001, n) for n in model.LOAD_ORDER}
    first = {r.table_name: r for r in loading.full_refresh(spark, batches, scratch).collect()}
    second = {r.table_name: r for r in loading.full_refresh(spark, batches, scratch).collect()}
    assert first == second and list(first) == model.LOAD_ORDER
    for name, r in first.items():
        assert r.written == (r.violations == 0)
        stored = spark.read.parquet(table_path(scratch, name))
        assert stored.count() == r.rows_written
        if r.written:
            assert stored.exceptAll(batches[name]).count() == 0


def test_refresh_child_of_rejected_parent_is_rejected(spark, scratch):
    from campuslake.sources.tables import declared_schema as ds
    ts = dt.datetime(2024, 1, 1, 10)
    batches = {n: spark.createDataFrame([], ds(n)) for n in model.LOAD_ORDER}
    batches["event_category"] = spark.createDataFrame([(1, "Music"), (2, "MUSIC")], ds("event_category"))
    batches["venue"] = spark.createDataFrame([(1, "Hall", "Main", 10)], ds("venue"))
    batches["organizer"] = spark.createDataFrame([(1, "club", "Org")], ds("organizer"))
    batches["campus_event"] = spark.createDataFrame(
        [(1, "A", None, 1, 1, 1, ts, ts + dt.timedelta(hours=1))], ds("campus_event"))
    out = {r.table_name: r for r in loading.full_refresh(spark, batches, scratch).collect()}
    assert not out["event_category"].written
    assert out["campus_event"].violations == 1 and not out["campus_event"].written
    assert out["venue"].written and out["venue"].rows_written == 1


def test_refresh_loads_all_thirteen_tables(spark, sf0001, scratch):
    out = {r.table_name: r for r in jobs.full_refresh(spark, sf0001, scratch).collect()}
    assert len(out) == 13 and set(out) == set(model.ALL_TABLES)
    for name, r in out.items():
        assert r.rows_read == read_table(spark, sf0001, name).count() > 0
        assert spark.read.parquet(table_path(scratch, name)).count() == r.rows_written


def test_resume_finishes_interrupted_refresh(spark, sf0001, scratch):
    batches = {n: read_table(spark, sf0001, n) for n in model.ALL_TABLES}
    loading.full_refresh(spark, batches, scratch, stop_before="registration").collect()
    # half-written output of the interrupted table, without its completion log
    batches["registration"].limit(50).write.parquet(table_path(scratch, "registration"))
    untouched = spark.read.parquet(table_path(scratch, "student")).inputFiles()
    resumed = sorted(loading.resume_refresh(spark, batches, scratch).collect())
    fresh = sorted(jobs.full_refresh(spark, sf0001).collect())
    assert resumed == fresh
    assert spark.read.parquet(table_path(scratch, "student")).inputFiles() == untouched
    r = {x.table_name: x for x in resumed}["registration"]
    assert spark.read.parquet(table_path(scratch, "registration")).count() == r.rows_written
