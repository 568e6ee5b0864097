"""Distributed operators against brute-force versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from campuslake.operators.intervals import concurrency_at_starts, overlapping_pairs
from campuslake.operators.ranking import running_position, top_k_per_group
from campuslake.plans import ratings

BASE = dt.datetime(2024, 3, 9, 22, 0)


def _intervals():
    rng = random.Random(7)
    rows = [
        (1, 1, BASE, BASE + dt.timedelta(hours=2)),
        (2, 1, BASE + dt.timedelta(hours=2), BASE + dt.timedelta(hours=3)),   # touches 1
        (3, 1, BASE + dt.timedelta(minutes=90), BASE + dt.timedelta(days=2)),  # long, many buckets
        (4, 1, BASE + dt.timedelta(hours=30), BASE + dt.timedelta(hours=31, seconds=1)),
        (5, 1, BASE, BASE),                                                     # empty: ignored
        (6, 1, BASE, None),                                                     # no end: ignored
        (7, 2, BASE, BASE + dt.timedelta(hours=1)),
        (8, 2, BASE + dt.timedelta(minutes=59, seconds=59), BASE + dt.timedelta(hours=5)),
        (80, 4, BASE, dt.datetime(9999, 12, 31)),                              # never really ends
        (81, 4, BASE + dt.timedelta(days=300), BASE + dt.timedelta(days=700)),
    ]
    for i in range(9, 80):
        start = BASE + dt.timedelta(minutes=rng.randrange(0, 3000))
        rows.append((i, rng.randrange(3, 6), start,
                     start + dt.timedelta(minutes=rng.randrange(45, 2880))))
    return rows


def test_overlap_pairs_equal_brute_force(spark):
    rows = _intervals()
    df = spark.createDataFrame(rows, "id long, venue long, s timestamp_ntz, e timestamp_ntz")
    got = {(r.venue, r.id_a, r.id_b, r.overlap_start, r.overlap_end)
           for r in overlapping_pairs(df, "venue", "id", "s", "e").collect()}
    valid = [r for r in rows if r[3] is not None and r[3] > r[2]]
    want = {(a[1], a[0], b[0], max(a[2], b[2]), min(a[3], b[3]))
            for a, b in itertools.combinations(sorted(valid), 2)
            if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]}
    assert got == want and (1, 1, 2, BASE + dt.timedelta(hours=2), BASE + dt.timedelta(hours=2)) \
        not in got


def test_concurrency_equals_brute_force(spark):
    rows = _intervals()
    df = spark.createDataFrame(rows, "id long, venue long, s timestamp_ntz, e timestamp_ntz")
    got = {(r.venue, r._t): r._live for r in concurrency_at_starts(df, "venue", "s", "e").collect()}
    valid = [r for r in rows if r[3] is not None and r[3] > r[2]]
    want = {}
    for v in valid:
        want[(v[1], v[2])] = sum(1 for x in valid if x[1] == v[1] and x[2] <= v[2] < x[3])
    assert got == want


def test_sample_is_repeatable_and_within_bounds(spark, sf001):
    from campuslake import jobs
    a = jobs.sample_feedback_by_event(spark, sf001)
    b = jobs.sample_feedback_by_event(spark, sf001).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = jobs.scan_table(spark, sf001, "feedback").distinct()
    assert a.exceptAll(rows).count() == 0
    n_all = rows.count()
    n = a.count()
    assert abs(n - 0.1 * n_all) <= 4 * math.sqrt(0.09 * n_all)
    per_event = {r.event_id: r["count"] for r in rows.groupBy("event_id").count().collect()}
    sampled = {r.event_id: r["count"] for r in a.groupBy("event_id").count().collect()}
    for event, total in per_event.items():
        assert abs(sampled.get(event, 0) - 0.1 * total) <= 4 * math.sqrt(0.09 * total) + 1e-9
    assert ratings.sample_feedback_by_event(rows, seed=18).exceptAll(a).count() > 0


def test_top_k_and_running_position_equal_plain_windows(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c"]) if i % 7 else "hot", i, rng.randrange(0, 20),
             BASE + dt.timedelta(days=rng.randrange(0, 400), minutes=rng.randrange(0, 600)))
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, id long, score long, t timestamp_ntz")
    order = [F.desc("score"), F.asc("id")]
    top = {(r.g, r.pos, r.id) for r in top_k_per_group(df, ["g"], order, 3, "pos", "id",
                                                           salt_buckets=8).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    plain = {(r.g, r.pos, r.id) for r in df.withColumn("pos", F.row_number().over(w))
             .filter("pos <= 3").collect()}
    assert top == plain
    run = running_position(df, ["g"], F.trunc(F.to_date("t"), "month"),
                           [F.col("t"), F.col("id")], "n")
    w2 = Window.partitionBy("g").orderBy("t", "id")
    exact = df.withColumn("n", F.row_number().over(w2).cast("long"))
    assert run.exceptAll(exact).count() == 0 and run.count() == 600
