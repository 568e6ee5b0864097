"""Periodic runs equal those that comparing every word at every lag finds."""

from __future__ import annotations

import random

import pytest

from campuslake.llm.periodic_runs import collapse_runs, digest_runs


def runs_of_all_lags(words, shortest, repeats):
    smallest = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(shortest, repeats * period):
                smallest.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in smallest.items())


def made_up_text(rnd):
    """Words made up for this test: cycles of many lengths between loose words."""
    words = []
    for _ in range(rnd.randrange(6)):
        letters = rnd.choice(["ab", "abc", [f"w{i}" for i in range(60)]])
        cycle = [rnd.choice(letters) for _ in range(rnd.choice([1, 2, 5, 12, 13, 18, 19, 27, 41, 90, 200]))]
        words += [cycle[i % len(cycle)] for i in range(rnd.randrange(5 * len(cycle)))]
        words += [rnd.choice(letters) for _ in range(rnd.randrange(9))]
    return " ".join(words)


@pytest.mark.parametrize("shortest, repeats", [(24, 3), (1, 4)])
def test_runs_equal_those_of_all_lags(spark, shortest, repeats):
    rnd = random.Random(shortest)
    texts = [made_up_text(rnd) for _ in range(150)] + [None, "", " \n", "one", "  a b " * 9]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    total = 0
    for row in collapse_runs(frame, shortest=shortest, repeats=repeats).collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        expected = runs_of_all_lags(words, shortest, repeats)
        assert [tuple(r) for r in row.repeats.runs] == expected and row.repeats.n_runs == len(expected)
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.repeats.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        total += len(expected)
    assert total > 100


def test_strongest_run_and_odd_rows(spark):
    # 8 periods of 3 words beat 4 periods of 10; the later of two equal runs does not count
    text = " ".join(["a b c"] * 8 + ["x"] + [" ".join("defghijklm")] * 4 + ["y"] + ["n o p"] * 8)
    frame = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, None, None)],
                                  "doc_id long, text string, repeats int")
    found = sorted(digest_runs(collapse_runs(frame)).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 3, 0, 24, 3, 8000)] * 2 + [(None, 0, None, None, None, None)]
    assert digest_runs(collapse_runs(frame.limit(0))).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(frame, repeats=2)
