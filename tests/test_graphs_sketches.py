"""Graph jobs and approximate aggregates against exact versions."""

from __future__ import annotations

import math

import numpy as np

from campuslake import jobs
from campuslake.operators.graph import bipartite_walk_rank, connected_components
from campuslake.plans import graphs, sketches
from tests.oracle import assert_same, duck


def test_components_on_built_graph(spark):
    edges = spark.createDataFrame(
        [(1, 10), (2, 10), (2, 11), (3, 11), (7, 12), (8, 13), (9, 13), (4, 14)],
        "student_id long, event_id long")
    got = {r.student_id: r.component
           for r in connected_components(edges, "student_id", "event_id").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 8: 8, 9: 8, 4: 4}


def test_components_chain_needs_many_rounds(spark):
    rows = [(i, 100 + i) for i in range(1, 12)] + [(i + 1, 100 + i) for i in range(1, 12)]
    edges = spark.createDataFrame(rows, "student_id long, event_id long")
    got = {r.component for r in connected_components(edges, "student_id", "event_id").collect()}
    assert got == {1}


def test_communities_match_sql(spark, sf0001):
    assert assert_same(jobs.attendee_communities(spark, sf0001), sf0001,
                       graphs.ATTENDEE_COMMUNITIES_SQL) > 0


def test_cooccurrence_matches_sql(spark, sf001):
    assert_same(jobs.event_cooccurrence(spark, sf001), sf001, graphs.EVENT_COOCCURRENCE_SQL)


def test_event_pairs_are_counted_without_a_shuffle_of_pairs(spark, capsys):
    attended = [(s, e) for s in range(6) for e in (1, 2, 3)] + [(s, 4) for s in range(4)] + [(9, 1), (9, 1)]
    tickets = spark.createDataFrame([(i, s, e, "Attended") for i, (s, e) in enumerate(attended)],
                                    "registration_id long, student_id long, event_id long, ticket_status string")
    pairs = graphs.event_cooccurrence(tickets)
    assert sorted(map(tuple, pairs.collect())) == [(1, 2, 6), (1, 3, 6), (2, 3, 6)]
    assert len(graphs.event_cooccurrence(tickets, min_shared=4).collect()) == 6
    capsys.readouterr()
    graphs.event_cooccurrence(tickets).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1     # of the students' lists


def test_walk_rank_equals_dense_power_iteration(spark):
    import numpy as np
    pairs = [(1, 10), (1, 11), (2, 11), (3, 11), (3, 12), (4, 12), (4, 13), (5, 10)]
    edges = spark.createDataFrame(pairs, "student_id long, event_id long")
    got = {r.event_id: r.score for r in bipartite_walk_rank(edges, "student_id", "event_id").collect()}
    events = sorted({e for _, e in pairs})
    studs = sorted({s for s, _ in pairs})
    a = np.zeros((len(events), len(studs)))
    for s, e in pairs:
        a[events.index(e), studs.index(s)] = 1
    to_s = a / a.sum(axis=1, keepdims=True)           # event -> student
    to_e = (a / a.sum(axis=0, keepdims=True))         # student -> event
    walk = (to_e @ to_s.T)                             # column-stochastic event -> event
    x = np.full(len(events), 1 / len(events))
    for _ in range(500):
        x = 0.15 / len(events) + 0.85 * walk @ x
    for i, e in enumerate(events):
        assert math.isclose(got[e], x[i], rel_tol=1e-6)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_walk_rank_settles_in_few_rounds_on_a_long_chain(spark):
    """Event i shares one student with event i + 1; repeated edges change nothing."""
    n = 40
    edges = [(s, e) for s in range(n - 1) for e in (s, s + 1)]
    rows = bipartite_walk_rank(spark.createDataFrame(edges + edges[:9], "student_id long, event_id long"),
                               "student_id", "event_id").collect()
    walk = np.zeros((n, n))
    for s in range(n - 1):
        for a in (s, s + 1):
            walk[[s, s + 1], a] += 0.5 / (1 if a in (0, n - 1) else 2)
    exact = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    assert len(rows) == n and all(math.isclose(r.score, exact[r.event_id], rel_tol=1e-6) for r in rows)
    assert {r.event_id: r.degree for r in rows} == {e: 1 if e in (0, n - 1) else 2 for e in range(n)}
    assert rows[0].rounds <= 30


def test_influence_rank_columns(spark, sf0001):
    out = jobs.event_influence_rank(spark, sf0001)
    rows = out.collect()
    assert out.columns == ["event_id", "attendees", "influence", "influence_rank"]
    assert math.isclose(sum(r.influence for r in rows), 1.0, rel_tol=1e-6)
    assert min(r.influence_rank for r in rows) == 1


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.organizer_id: r.approx_students
           for r in jobs.approx_distinct_attendees_by_organizer(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(sketches.EXACT_DISTINCT_ATTENDEES_BY_ORGANIZER_SQL).fetchall())
    assert set(got) == set(exact)
    for org, n in exact.items():
        assert abs(got[org] - n) <= 0.05 * n


def test_price_quantiles_are_actual_prices_near_target_rank(spark, sf001):
    out = {r.category_id: r for r in jobs.approx_price_quantiles_by_category(spark, sf001).collect()}
    prices = {}
    for cat, price in duck(sf001).sql(sketches.CATEGORY_PRICES_SQL).fetchall():
        prices.setdefault(cat, []).append(price)
    assert set(out) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert out[cat].tickets == n
        for q, got in ((0.5, out[cat].p50), (0.9, out[cat].p90)):
            assert got in values
            lo, hi = values.index(got) + 1, n - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_events_are_exact_heavy_hitters(spark, sf001):
    assert assert_same(jobs.approx_top_events(spark, sf001), sf001,
                       sketches.APPROX_TOP_EVENTS_SQL) > 0
