"""The near-duplicate join finds the groups that comparing all pairs finds."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from campuslake.llm import near_duplicates
from campuslake.llm.near_duplicates import find_groups


def groups_of_all_pairs(rows, least, size):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in combinations(range(len(rows)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= least * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    first = {}
    for i, (key, _) in enumerate(rows):
        first[find(i)] = min(first.get(find(i), key), key)
    return Counter((key, len(sets[i]), first[find(i)]) for i, (key, _) in enumerate(rows))


def made_up_texts(seed):
    """Texts made up for this test: a crowd of edited copies, pairs, and a passage many share."""
    rnd = random.Random(seed)
    word = lambda: "w%d" % rnd.randrange(100_000)
    base = [word() for _ in range(90)]
    passage = [word() for _ in range(12)]
    texts = [None, "", "  \n", "one", "One", "two words", " ".join(base), " ".join(base)]
    for _ in range(90):
        copy = list(base)
        for _ in range(rnd.randrange(5)):
            at = rnd.randrange(len(copy))
            copy[at:at + rnd.randrange(2)] = [word()] * rnd.randrange(2)
        texts.append(" ".join(copy))
    for _ in range(60):
        own = [word() for _ in range(rnd.randrange(5, 60))]
        texts += [" ".join(own + passage), " ".join(own[1:] + passage)]
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("least, size", [(85, 4), (80, 5)])
def test_groups_equal_those_of_all_pairs(spark, least, size):
    rows = made_up_texts(least)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, find_groups(frame, least, size).collect()))
    assert found == groups_of_all_pairs(rows, least, size)
    assert len({r[2] for r in found}) > 20


def test_odd_rows(spark):
    frame = spark.createDataFrame([(5, "a b c d e", 1), (5, "a b c d e", 1), (None, "a b c d e", 1),
                                   (7, None, 1), (8, "", 1)], "doc_id long, text string, component_id int")
    found = Counter(map(tuple, find_groups(frame).collect()))
    assert found == Counter([(5, 1, 5), (5, 1, 5), (None, 1, 5), (7, 0, 7), (8, 0, 8)])
    assert find_groups(frame.limit(0)).count() == 0


def test_more_pivots_leave_the_groups_whole(spark, monkeypatch):
    rounds = []
    inside = near_duplicates._pairs_inside
    monkeypatch.setattr(near_duplicates, "_pairs_inside", lambda members: rounds.append(inside(members)) or rounds[-1])
    monkeypatch.setattr(near_duplicates, "PIVOT_ROUNDS", 1)
    monkeypatch.setattr(near_duplicates, "DIRECT_PAIRS", 0)
    monkeypatch.setattr(near_duplicates, "RADIUS", 0.0)     # no text is settled around a pivot, so more must follow
    rows = made_up_texts(3)
    found = find_groups(spark.createDataFrame(rows, "doc_id long, text string"), 85, 4)
    assert Counter(map(tuple, found.collect())) == groups_of_all_pairs(rows, 85, 4)
    assert len(rounds) > 1
