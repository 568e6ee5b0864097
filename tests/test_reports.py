"""Event ranking, student profile, named views and computed columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campuslake import jobs
from campuslake.operators.ranking import rank_by_score
from campuslake.sources.tables import read_table, table_path
from campuslake.plans import computed, reports
from tests.oracle import assert_same

EVENT_DDL = ("event_id bigint, title string, description string, category_id bigint, "
             "venue_id bigint, organizer_id bigint, scheduled_start timestamp_ntz, "
             "scheduled_end timestamp_ntz")
FEEDBACK_DDL = "feedback_id bigint, event_id bigint, student_id bigint, rating int, comment string"
ORGANIZER_DDL = "organizer_id bigint, org_type string, name string"


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _events(spark, n):
    rows = [(i, f"E{i}", None, 1, 1, 1, _ts("2024-01-01 10:00"), _ts("2024-01-01 12:00"))
            for i in range(1, n + 1)]
    return spark.createDataFrame(rows, EVENT_DDL)


def test_truncated_mean_and_rank_with_ties(spark):
    events = _events(spark, 4)
    organizers = spark.createDataFrame([(1, "club", "Org")], ORGANIZER_DDL)
    feedback = spark.createDataFrame(
        [(1, 1, 1, 5, None), (2, 2, 1, 5, None), (3, 3, 1, 4, None), (4, 3, 2, 5, None),
         (5, 4, 1, None, None)], FEEDBACK_DDL)
    got = {r.Event_id: (r.AverageRating, r.TotalFeedbacks, r.RateRank)
           for r in reports.event_ranking(events, feedback, organizers).collect()}
    # {5}, {5}, {4,5} average 5, 5, 4 and rank 1, 1, 3; an event with only a null rating ranks last
    assert got == {1: (5, 1, 1), 2: (5, 1, 1), 3: (4, 2, 3), 4: (None, 1, 4)}


def test_ratings_with_their_event_and_organizer(spark):
    """Worked out by hand: event 3 has no ratings, event 9 does not exist, event 4's organizer neither."""
    events = _events(spark, 3).union(_events(spark, 4).filter("event_id = 4").withColumn("organizer_id", F.lit(8).cast("long")))
    organizers = spark.createDataFrame([(1, "club", "Org"), (2, "club", "Idle")], ORGANIZER_DDL)
    feedback = spark.createDataFrame([(1, 1, 1, 5, None), (2, 1, 2, 2, None), (3, 2, 1, None, None),
                                      (4, 9, 1, 5, None), (5, 4, 1, 5, None)], FEEDBACK_DDL)
    rows = sorted(tuple(r) for r in reports.rated_event_rows(events, feedback, organizers).collect())
    assert rows == [(1, "E1", 1, "Org", 1, 5), (1, "E1", 1, "Org", 2, 2), (2, "E2", 1, "Org", 3, None)]
    groups = sorted(tuple(r) for r in reports.grouped_by_event_and_organizer(events, feedback, organizers).collect())
    assert groups == [(1, "E1", 1, "Org", 2, 3, 2), (2, "E2", 1, "Org", 1, None, 1)]


def test_ranks_match_a_plain_window(spark):
    from pyspark.sql import Window
    special = [0.0, -0.0, 1e-320, -1e-320, 1e308, float("inf"), float("-inf"), float("nan"), None]
    scores = special * 2 + [s * (i * 7919 % 101) / 7 for i in range(300) for s in (1, -1)] + [4.5 + i * 1e-9 for i in range(50)]
    for kind in ("double", "decimal(20,3)", "int"):
        kept = [s for s in scores if kind == "double" or s is None or abs(s) < 1e6]
        df = spark.createDataFrame(list(enumerate(kept)), "id long, score double").withColumn(
            "score", F.col("score").cast(kind))
        ranked = {r.id: r.rk for r in rank_by_score(df, "score", "rk").collect()}
        window = {r.id: r.rk for r in df.select(
            "id", F.rank().over(Window.orderBy(F.col("score").desc_nulls_last())).alias("rk")).collect()}
        assert ranked == window


def test_published_ranking_follows_stored_feedback(spark, scratch):
    """Feedback and names are made up."""
    _events(spark, 3).write.parquet(table_path(scratch, "campus_event"))
    spark.createDataFrame([(1, "club", "Org")], ORGANIZER_DDL).write.parquet(table_path(scratch, "organizer"))
    old = spark.createDataFrame([(1, 1, 1, 4, None), (2, 2, 1, 5, None)], FEEDBACK_DDL)
    old.write.parquet(table_path(scratch, "feedback"))
    new = spark.createDataFrame([(3, 2, 2, 2, None), (4, 3, 1, None, None)], FEEDBACK_DDL)
    moved = {tuple(r) for r in reports.ranking_after_feedback(new, scratch).collect()}
    assert moved == {(1, 2, 1), (2, 1, 2), (3, None, 3)}
    # stored by someone else, without publishing the view again
    new.write.mode("append").parquet(table_path(scratch, "feedback"))
    tables = [read_table(spark, scratch, n) for n in ("campus_event", "feedback", "organizer")]
    assert sorted(spark.table("event_ranking").collect()) == sorted(reports.event_ranking(*tables).collect())


def test_named_views(spark, sf0001):
    counts = {r.view_name: r.row_count for r in jobs.query_named_views(spark, sf0001).collect()}
    assert counts["event_ranking"] == spark.table("event_ranking").count()
    assert counts["student_profile"] == jobs.student_profile(spark, sf0001).count()


def test_duration_is_minute_boundaries_and_zone_free(spark):
    rows = [(1, _ts("2024-01-01 10:00:59"), _ts("2024-01-01 10:01:00")),
            (2, _ts("2024-01-01 10:00:00"), _ts("2024-01-01 10:00:59")),
            (3, _ts("2024-03-10 01:00:00"), _ts("2024-03-10 02:30:00")),
            (4, _ts("2024-01-02 00:00:00"), _ts("2024-01-01 23:00:00")),
            (5, _ts("2024-01-01 10:00:00"), None)]
    df = spark.createDataFrame(rows, "event_id bigint, scheduled_start timestamp_ntz, "
                                     "scheduled_end timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r.event_id: r.duration_minutes for r in computed.duration_minutes(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {1: 1, 2: 0, 3: 90, 4: -60, 5: None}


@pytest.mark.parametrize("job,sql", [
    (jobs.duration_minutes, computed.DURATION_MINUTES_SQL),
    (jobs.total_registrations, computed.TOTAL_REGISTRATIONS_SQL),
    (jobs.event_with_computed_columns, computed.EVENT_WITH_COMPUTED_COLUMNS_SQL),
    (jobs.registrations_for_event, computed.REGISTRATIONS_FOR_EVENT_7_SQL),
    (jobs.sql_udf_total_registrations, computed.TOTAL_REGISTRATIONS_SQL),
])
def test_computed_columns_match_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_sql_function_equals_aggregate_and_handles_unknown_ids(spark, sf0001):
    events = jobs.scan_table(spark, sf0001, "campus_event")
    regs = jobs.scan_table(spark, sf0001, "registration")
    by_fn = {r.event_id: r.total_registrations
             for r in computed.ticket_counts_by_sql_function(spark, events, regs).collect()}
    by_agg = {r.event_id: r.total_registrations
              for r in computed.total_registrations(events, regs).collect()}
    assert by_fn == by_agg
    assert spark.sql("SELECT total_registrations(NULL) AS a, total_registrations(-5) AS b") \
        .first() == (0, 0)


def test_count_for_one_event_is_always_one_row(spark, sf0001):
    regs = jobs.scan_table(spark, sf0001, "registration")
    assert computed.registrations_for_event(regs, -1).collect() == [(-1, 0)]
    assert computed.registrations_for_event(regs, None).collect() == [(None, 0)]


def test_existing_computed_column_is_kept(spark):
    events = _events(spark, 2).withColumn("duration_minutes", F.lit(-1))
    regs = spark.createDataFrame([(1, 1)], "registration_id bigint, event_id bigint")
    out = computed.with_computed_columns(events, regs)
    assert out.columns.count("duration_minutes") == 1
    assert {r.event_id: (r.duration_minutes, r.total_registrations) for r in out.collect()} == \
        {1: (-1, 1), 2: (-1, 0)}


def test_scan_refuses_a_file_with_other_types(spark, scratch):
    from campuslake.sources.tables import SchemaMismatch, read_table
    # event ids stored as 32-bit integers, not the declared 64-bit ids
    spark.createDataFrame([(1, "A", None, 1, 1, 1, dt.datetime(2024, 1, 1), None)],
                          "event_id int, title string, description string, category_id bigint, "
                          "venue_id bigint, organizer_id bigint, scheduled_start timestamp_ntz, "
                          "scheduled_end timestamp_ntz") \
        .write.parquet(f"{scratch}/campus_event.parquet")
    with pytest.raises(SchemaMismatch, match="event_id is int"):
        read_table(spark, scratch, "campus_event")


def test_scan_keeps_declared_order_and_repeats(spark, scratch):
    from campuslake.sources.tables import read_table
    df = _events(spark, 2)
    df.unionByName(df).select(*reversed(df.columns)).write.parquet(f"{scratch}/campus_event.parquet")
    out = read_table(spark, scratch, "campus_event")
    assert out.columns == df.columns and out.count() == 4
