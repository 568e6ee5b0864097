"""Streaming jobs: final results equal the batch results, across restarts and batch splits."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from campuslake import jobs
from campuslake.plans import reports
from campuslake.sources.tables import read_table
from campuslake.streaming import changelog, jobs as streams
from tests.oracle import assert_same


def _split_into_files(df, folder, parts, seed=5):
    """Write ``df`` as ``parts`` files in shuffled order, repeating some rows across files."""
    rows = df.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(parts)))
    for i in random.Random(seed).sample(range(parts), parts):
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append") \
            .parquet(folder)
    # re-sent copies of some rows, arriving in a later file
    df.limit(40).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, table, files_per_batch):
    return streams.table_stream(spark, folder, table, files_per_batch=files_per_batch)


def test_counts_survive_restart(spark, sf0001, scratch):
    regs = read_table(spark, sf0001, "registration")
    src = f"{scratch}/src"
    _split_into_files(regs, src, 4)
    folders = streams.StreamFolders(f"{scratch}/run")
    # first run sees only part of the files, the restart sees the rest
    streams.registration_counts(spark, _stream(spark, src, "registration", 2), folders)
    extra = regs.filter(F.col("registration_id") % 3 == 0)
    extra.coalesce(1).write.mode("append").parquet(src)
    got = streams.registration_counts(spark, _stream(spark, src, "registration", 1), folders)
    want = regs.dropDuplicates(["registration_id"]).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.lower(F.rtrim("ticket_status")) == "cancelled").alias("cancelled"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_daily_counts_include_late_rows(spark, sf0001, scratch):
    regs = read_table(spark, sf0001, "registration")
    src = f"{scratch}/src"
    late = F.col("registration_date") < F.lit("2023-06-01").cast("date")
    regs.filter(~late).coalesce(1).write.parquet(src)
    regs.filter(late).coalesce(1).write.mode("append").parquet(src)
    got = streams.daily_registrations(spark, _stream(spark, src, "registration", 1),
                                      streams.StreamFolders(f"{scratch}/run"))
    want = regs.dropDuplicates(["registration_id"]).groupBy(F.col("registration_date").alias("day")) \
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("student_id").isNull()).alias("guests"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_live_ranking_equals_batch_ranking(spark, sf0001, scratch):
    fb = read_table(spark, sf0001, "feedback")
    src = f"{scratch}/src"
    fb.coalesce(1).write.parquet(src)
    fb.limit(30).coalesce(1).write.mode("append").parquet(src)
    events = read_table(spark, sf0001, "campus_event")
    orgs = read_table(spark, sf0001, "organizer")
    got = streams.event_ranking(spark, _stream(spark, src, "feedback", 1), events, orgs,
                                streams.StreamFolders(f"{scratch}/run"))
    want = reports.event_ranking(events, spark.read.parquet(src), orgs)
    assert sorted(got.collect()) == sorted(want.collect())


def test_registered_streams_match_batch(spark, sf001):
    ranking = jobs.stream_event_ranking(spark, sf001)
    assert sorted(ranking.collect(), key=str) == sorted(jobs.event_ranking(spark, sf001).collect(), key=str)
    counts = jobs.stream_registration_counts(spark, sf001)
    regs = read_table(spark, sf001, "registration").dropDuplicates(["registration_id"])
    assert counts.count() == regs.select("event_id").distinct().count()


def test_validation_quarantines_bad_tickets(spark, sf0001, scratch):
    regs = read_table(spark, sf0001, "registration")
    src = f"{scratch}/src"
    _split_into_files(regs, src, 3)
    events = read_table(spark, sf0001, "campus_event")
    studs = read_table(spark, sf0001, "student")
    folders = streams.StreamFolders(f"{scratch}/run")
    got = streams.ticket_validation(spark, _stream(spark, src, "registration", 1), events, studs,
                                    folders)
    want = streams.ticket_violations(regs, events, studs)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() > 0
    clean = spark.read.parquet(folders.output("clean")).drop("batch_id")
    assert clean.join(got, "registration_id", "left_semi").count() == 0
    assert clean.select("registration_id").distinct().count() + \
        got.select("registration_id").distinct().count() == \
        regs.select("registration_id").distinct().count()


def test_validation_restart_has_no_loss_or_repeats(spark, sf0001, scratch):
    regs = read_table(spark, sf0001, "registration")
    events = read_table(spark, sf0001, "campus_event")
    studs = read_table(spark, sf0001, "student")
    src = f"{scratch}/src"
    first = F.col("registration_id") % 2 == 0
    regs.filter(first).coalesce(1).write.parquet(src)
    folders = streams.StreamFolders(f"{scratch}/run")
    streams.ticket_validation(spark, _stream(spark, src, "registration", 1), events, studs, folders)
    regs.filter(~first).coalesce(1).write.mode("append").parquet(src)
    got = streams.ticket_validation(spark, _stream(spark, src, "registration", 1), events, studs,
                                    folders)
    want = streams.ticket_violations(regs, events, studs)
    assert sorted(got.collect()) == sorted(want.collect())
    clean = spark.read.parquet(folders.output("clean")).drop("batch_id")
    expected_clean = regs.filter(F.col("registration_id").isNotNull()).join(
        want.select("registration_id"), "registration_id", "left_anti")
    assert clean.exceptAll(expected_clean).count() == 0
    assert expected_clean.exceptAll(clean).count() == 0


def test_live_ranking_survives_restart(spark, sf0001, scratch):
    fb = read_table(spark, sf0001, "feedback")
    events = read_table(spark, sf0001, "campus_event")
    orgs = read_table(spark, sf0001, "organizer")
    src = f"{scratch}/src"
    early = F.col("feedback_id") % 3 == 0
    fb.filter(early).coalesce(1).write.parquet(src)
    folders = streams.StreamFolders(f"{scratch}/run")
    streams.event_ranking(spark, _stream(spark, src, "feedback", 1), events, orgs, folders)
    fb.filter(~early).coalesce(1).write.mode("append").parquet(src)
    got = streams.event_ranking(spark, _stream(spark, src, "feedback", 1), events, orgs, folders)
    assert sorted(got.collect()) == sorted(reports.event_ranking(events, fb, orgs).collect())


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, scratch):
    for name in ("registration", "feedback", "campus_event", "organizer", "student"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    # a left-over copy beside the table is not part of it
    read_table(spark, sf0001, "registration").limit(5).write.parquet(f"{scratch}/registration.parquet.bak")
    for job in (jobs.stream_registration_counts, jobs.stream_daily_registrations,
                jobs.stream_event_ranking, jobs.stream_ticket_validation):
        one_file = sorted(map(str, job(spark, sf0001).collect()))
        assert one_file and sorted(map(str, job(spark, scratch).collect())) == one_file


def test_readers_see_only_finished_snapshots(spark, sf0001, scratch):
    schema = "event_id bigint, tickets bigint"
    assert changelog.latest_snapshot(spark, f"{scratch}/counts", schema).collect() == []
    for batch_id, tickets in ((9, 1), (10, 2)):
        changelog.write_batch(spark.createDataFrame([(7, tickets)], schema), batch_id, f"{scratch}/counts")
    # a batch that is still being written has no success marker
    spark.createDataFrame([(7, 3)], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/counts/batch_id=11")
    assert [tuple(r) for r in changelog.latest_snapshot(spark, f"{scratch}/counts", schema).collect()] == [(7, 2)]
