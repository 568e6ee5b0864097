"""Phrases equal those that counting every word sequence finds."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from campuslake.llm.phrases import find_phrases


def phrases_by_counting(rows, least, top):
    words, counts = Counter(), Counter()
    for lang, text in rows:
        lowered = (text or "").encode().lower().decode()
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            tokens = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(tokens)
            for n in range(1, 5):
                counts.update((lang or "und", *tokens[i:i + n]) for i in range(len(tokens) - n + 1))
    scored = {}
    for (lang, *phrase), a in counts.items():
        if len(phrase) > 1 and a >= least:
            parts = [(counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2_000_000 * a // sum(part), k) for k, part in enumerate(parts))
            scored[lang, *phrase] = (score, a, *parts[k])
    inside = set()
    for (lang, *phrase), (_, a, *_) in scored.items():
        for n in range(2, len(phrase)):
            for i in range(len(phrase) - n + 1):
                part = (lang, *phrase[i:i + n])
                if 100 * a >= 80 * counts[part]:
                    inside.add(part)
    out = []
    for lang in words:
        mine = sorted((-score, -a, " ".join(p[1:]).encode(), l, r) for p, (score, a, l, r) in scored.items()
                      if p[0] == lang and p not in inside)[:top]
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(mine)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(30, 2000), (3, 40)])
def test_phrases_equal_those_of_counting(spark, least, top):
    rnd = random.Random(least)
    rows = [(None, None), ("en", ""), ("en", "\n,"), (None, "é É x" * 3)]
    for i in range(400):        # made up: few words, some always together
        words = [rnd.choice(["a", "B", "c", "New York", "il y a des", "é", "x\ty", f"w{rnd.randrange(50)}"])
                 for _ in range(rnd.randrange(60))]
        rows.append((rnd.choice(["en", "fr", None]), rnd.choice([" ", "  ", ", ", "\v"]).join(words) + "."))
    rows += [("en", "of the same old story")] * 40
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = sorted(map(tuple, find_phrases(frame, least, top).collect()))
    assert found == phrases_by_counting(rows, least, top)
    assert len(found) > 20
    assert find_phrases(frame.limit(0)).count() == 0
