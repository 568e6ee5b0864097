"""Fingerprints equal their definition, and groups those that comparing all pairs finds."""

from __future__ import annotations

import random

import pytest
import xxhash

from campuslake.llm.fingerprints import group_by_fingerprint, near_fingerprints
from campuslake.operators.graph import link_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of_all_pairs(prints, distance):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= distance:
                x, y = sorted([find(a), find(b)])
                root[y] = x
    return {p: find(p) for p in prints}


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("distance, crowd", [(4, 700), (2, 300), (4, 20)])
def test_links_connect_what_all_pairs_connect(spark, distance, crowd):
    """Made up: crowds around common centres, chains of small steps, and loose fingerprints."""
    rnd = random.Random(crowd)
    flip = lambda value, n: value ^ sum(1 << b for b in rnd.sample(range(64), n))
    prints = {rnd.getrandbits(64) for _ in range(300)}
    for _ in range(2):
        center = rnd.getrandbits(64)
        prints |= {flip(center, rnd.randrange(1, 2 * distance)) for _ in range(crowd)}
    step = rnd.getrandbits(64)
    for _ in range(60):
        step = flip(step, rnd.choice([distance, distance, distance + 1]))
        prints.add(step)
    frame = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    links = near_fingerprints(frame, distance)
    for a, b in links.collect():
        assert 0 < ((a ^ b) & (2**64 - 1)).bit_count() <= distance
    found = {}
    for node, component in link_components(links, "a", "b").collect():
        found.setdefault(component, set()).add(node)
    expected = {}
    for node, component in components_of_all_pairs(prints, distance).items():
        expected.setdefault(component, set()).add(signed(node))
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_groups_of_texts(spark):
    rnd = random.Random(3)
    texts = [None, "", " \n", "One", "one", "two Words", "É a b c", "é a b c"]
    for _ in range(40):
        words = [f"w{rnd.randrange(900)}" for _ in range(rnd.randrange(3, 400))]
        texts += [" ".join(words), "\t".join(words), " ".join(words + ["end"])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, print int")
    prints = [plain_fingerprint(t) for t in texts]
    component = components_of_all_pairs(set(prints), 4)
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(component[p], i)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in group_by_fingerprint(frame).collect()}
    assert found == {i: (f"{p:016x}", first[component[p]]) for i, p in enumerate(prints)}


def test_odd_rows(spark):
    frame = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in group_by_fingerprint(frame).collect())
    assert found == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert group_by_fingerprint(frame.limit(0)).count() == 0
