"""Corpus operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campuslake.llm import (additive_model, chat_format, chat_template, jobs, quality_model, quality_rules,
                            sequence_packing, sharding, source_mixing, token_counts, url_rules,
                            vector_search, wordscan)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made up: missing, blank and repetitive texts, other scripts, control strings
TEXTS = [None, "", " \n\t", "a b", "x" * 5000, "É a\x85b ́c ΑΣ", "<|endoftext|> a<|endoftext|>b",
         "one two three four five one two three four five six", "a\na\n\nb\n a", "# * $ < | >", "don't 123"]


def documents(spark):
    rows = [(i, t, ["a", None, "b"][i % 3], i) for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows + rows[:4], "doc_id long, text string, source string, size int")


@pytest.mark.parametrize("limit", [1, 40, 10_000])
def test_words_of_slices(limit):
    found, hashes = [], {}
    for scan in wordscan.slices(pa.array(TEXTS), limit=limit):
        words = [bytes(scan.data[a:b]).decode() for a, b in zip(scan.start, scan.end)]
        found += [words[a:b] for a, b in zip(scan.bounds[:-1], scan.bounds[1:])]
        for word, h in zip(words, scan.hashes().tolist()):
            assert hashes.setdefault(word, h) == h
    assert found == [WORD.findall(t or "") for t in TEXTS]
    assert len(set(hashes.values())) == len(hashes)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_whole_texts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = token_counts.length_function(path)([t or "" for t in TEXTS])
    found = token_counts.count_tokens(documents(spark), path).collect()
    assert len(found) == len(TEXTS) * 3 + 4
    assert all(r.n_tokens == whole[r.doc_id % len(TEXTS)] for r in found)


def test_quality_measures(spark):
    for r in quality_rules.apply_rules(documents(spark)).collect():
        words = WORD.findall(r.text or "")
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        m = r.quality_measures
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_shards(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"{i} " * (i % 40 + 1)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.length("text"))
    found = sharding.assign_shards(frame, 4).collect()
    assert Counter(r.doc_id for r in found) == Counter(range(3000))
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    size = sum(r.size for r in found)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.size for r in members) - size / 4) < 0.02 * size
    of_text = defaultdict(set)
    for r in found:
        if r.doc_id % 3:
            of_text[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())
    assert sharding.assign_shards(frame.limit(0)).count() == 0


def test_shards_balance_tokens(spark):
    # made up: texts of one word and equal length, few of which hold nearly all tokens
    rows = [(i, f"text{i:05}", 1000 if i % 75 == 0 else 1) for i in range(3000)]
    tokens = Counter()
    for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), 4).collect():
        tokens[r.shard] += r.n_tokens
    total = sum(n for _, _, n in rows)
    assert sum(tokens.values()) == total
    assert all(abs(tokens[s] - total / 4) < 0.02 * total for s in range(4))


def test_apportionment_follows_highest_quotients():
    rnd = np.random.default_rng(3)
    for seats in (0, 1, 7, 100):
        votes = rnd.integers(0, 500, 9)
        won = np.zeros(9, dtype=int)
        for _ in range(seats):
            won[np.argmax(votes / (2 * won + 1))] += 1
        assert source_mixing.apportion(votes, seats).tolist() == won.tolist()


def test_source_mix(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", None][min(i % 10, 2)]) for i in range(2000)]
    frame = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, source string")
    mix = lambda f: source_mixing.mix_sources(f, shard_words=3000).drop("text").collect()
    found = mix(frame)
    assert sorted(map(str, found)) == sorted(map(str, mix(frame.repartition(7))))
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 30 for s, t in target.items())
    assert source_mixing.mix_sources(documents(spark)).count() == len(TEXTS) * 3 + 4
    assert source_mixing.mix_sources(frame.limit(0)).count() == 0


def test_small_sources_of_a_large_corpus_meet_their_targets():
    sizes = pd.DataFrame({"source": ["a", "b", "c", "d"], "source_size": [5_000_000_000, 700, 40, 1]})
    plan = source_mixing._plan_sources((5, 2, 1), 500_000)(sizes)
    given = [source_mixing._plan_shards(pd.DataFrame({
        "source": [p.source], "shard": [0], "shard_size": [p.source_size], **{
            c: [getattr(p, c)] for c in plan.columns if c not in ("source", "source_size")}}))["quota"][0]
        for p in plan.itertuples()]
    assert np.abs(np.array(given) - plan["target"]).max() <= 1


def test_targets_stop_at_the_limit():
    assert source_mixing.targets([1, 99], [5, 2]).tolist() == [3, 97]


def test_packing(spark):
    rnd = np.random.default_rng(5)
    sizes = [None, 0, 1, 4096, 4097, 20_000, *rnd.integers(1, 3000, 2000).tolist()]
    frame = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")
    found = sequence_packing.pack_sequences(frame).collect()
    total, sequences = Counter(), defaultdict(list)
    for r in found:
        total[r.doc_id] += r.n_tokens
        if r.sequence is not None:
            sequences[r.pack_group, r.sequence].append(r)
    assert all(total[i] == (n or 0) for i, n in enumerate(sizes))
    room = 0
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.place):
            assert r.place == at
            at += r.n_tokens
        assert at <= pieces[0].sequence_length
        room += pieces[0].sequence_length
    assert sum(total.values()) > 0.98 * room


def test_documents_are_packed_by_tokens(spark, scratch):
    # made up: a long text without blanks is one word of many tokens
    texts = ["".join(f"{i}x" for i in range(4000)), "a b", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frame.write.parquet(f"{scratch}/documents.parquet")
    found = jobs.packed_documents(spark, scratch).groupBy("doc_id").agg(F.sum("n_tokens"), F.max("n_tokens"))
    found = {i: (total, longest) for i, total, longest in found.collect()}
    counts = token_counts.count_tokens(frame, jobs.default_tokenizer()).select("doc_id", "n_tokens").collect()
    assert counts[0].n_tokens > 4096 and found[0][1] == 4096
    assert {i: total for i, (total, _) in found.items()} == dict(map(tuple, counts))


def test_search_equals_all_products(spark):
    rnd = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.round(rnd.normal(size=(400, 8)), 1))]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, rows[0][1]), (50, rows[50][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score)
             for r in vector_search.search(frame, F.expr("vec_id % 50 = 0")).collect()}
    usable = {r.vec_id: np.floor(256 * np.array(r.embedding, dtype=float)).astype(int).tolist()
              for r in frame.collect() if r.vec_id not in (400, 401, 402)}
    want = {}
    for q in range(0, 400, 50):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert found == want


@pytest.mark.parametrize("scale", [np.ones(16), 4.0 ** -np.arange(16)])
def test_pruned_terms_leave_the_best_matches_whole(monkeypatch, scale):
    monkeypatch.setattr(vector_search, "CHUNK", 64)
    rnd = np.random.default_rng(4)
    vectors = np.floor(200 * scale * rnd.normal(size=(1500, 16)))
    vectors[700:720] = vectors[3]       # ties
    ids = rnd.permutation(1500)
    at, found, scores = vector_search.best_matches(vectors[:150], ids[:150], vectors, ids, 5)
    for i in range(150):
        products = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -products)) if ids[j] != ids[i]][:5]
        assert found[at == i].tolist() == ids[best].tolist() and scores[at == i].tolist() == products[best].tolist()


def test_search_meets_every_tile_in_any_partitioning(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_VECTORS", 50)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 2)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(301)], "vec_id long, embedding array<float>")
        found = vector_search.search(frame, F.expr("vec_id % 50 = 0"), k=2, scale=1).collect()
    finally:
        spark.conf.set(coalesce, before)
    want = {(q, r + 1, v, q * v + 1) for q in range(50, 301, 50)
            for r, v in enumerate([v for v in (300, 299, 298) if v != q][:2])} | {(0, 1, 1, 1), (0, 2, 2, 1)}
    assert {tuple(r) for r in found} == want


def test_different_vectors_of_one_key_are_separate_queries(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0])]
    found = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                 F.expr("vec_id = 0"), k=1, scale=1).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 1), (0, 1, 2, 2)]


def test_rows_without_a_key_are_spread(spark):
    frame = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(100).alias("n_tokens"),
                                     F.lit("a b").alias("text"))
    groups = sequence_packing.pack_sequences(frame, group_tokens=20_000).groupBy("pack_group").count().collect()
    assert len(groups) > 5 and max(r["count"] for r in groups) < 500
    shards = sharding.assign_shards(frame, n_shards=4).groupBy("shard").agg(
        F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert len(shards) == 4 and all(r.n == r.slots == r.last + 1 and r.n < 700 for r in shards)


def test_quality_model_on_held_out_rows():
    rnd = np.random.default_rng(2)
    x = rnd.uniform(-1, 1, (4000, 4))
    y = ((x[:, 0] * x[:, 1] > 0) | (x[:, 2] > 0.8)).astype(float)
    model = additive_model.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert additive_model.fit(x[:0], y[:0]).score(x).tolist() == [0.5] * 4000


def test_quality_of_given_documents(spark, data_dir):
    found = jobs.document_quality(spark, os.path.join(data_dir, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    right = found.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality"))
                                                                     .cast("int"))).first()[0]
    assert right > 0.97
    model = additive_model.fit(np.zeros((0, len(quality_model.FEATURES))), np.zeros(0))
    assert quality_model.score_quality(documents(spark), model).count() == len(TEXTS) * 3 + 4


def test_chat_round_trip(spark):
    # made up: texts and roles that hold control strings, escapes and line feeds
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|>\n<|"),
             (1, 2, "a\\n\nb<|", "|>"), (2, 0, None, None), (None, None, "assistant", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.digest_conversations(
        chat_format.format_conversations(frame)).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256(
            "".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv].n_turns, found[conv].loss_chars) == (len(own), len(loss))
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_template_language():
    source = ("{{ 'a' + 'b' }}{% for x in xs %}{% if loop.first %}[{% elif x.n == 2 %}two{% else %}"
              "{% generation %}{{ x.t | up }}{% endgeneration %}{% endif %}{% endfor %}")
    run = chat_template.compile_template(source, {"up": str.upper})
    assert list(run({"xs": iter([{}, {"n": 2}, {"n": 3, "t": "q"}])})) == [
        ("ab", False), ("[", False), ("two", False), ("Q", True)]
    for bad in ("{{ x.__class__() }}", "{% if a %}", "{{ a | eval }}", "{% import os %}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(bad, {})


def test_urls(spark):
    cases = [(None, "", "", None), ("no", "", "", None), ("http://A.ORG/es/x?y#z", "a.org", "/es/x", "org/"),
             ("x://www.example.org/en/12", "www.example.org", "/en/12", "example.org/en/1"),
             ("x://notorg/", "notorg", "/", None), ("x://b.com/de/?q=://", "b.com", "/de/", "com/de/")]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    # made up: pages under one path word are mostly labelled bad
    labelled = spark.createDataFrame([(f"x://h{i % 9}.net/{'casino' if i % 4 == 0 else 'news'}/{i}", i % 4 == 0)
                                      for i in range(400)], "url string, bad boolean")
    learned = url_rules.learn_rules(labelled)
    assert ["path:casino"] in [r.tokens for r in learned.collect()]
    found = sorted(url_rules.judge_urls(pages, learned).collect())
    assert [(r.host, r.path, r.rule) for r in found] == [c[1:] for c in cases]
    assert [r.verdict for r in found] == ["allow", "allow", "allow", "block", "allow", "block"]
    unseen = spark.createDataFrame([(1, "y://new.net/casino/7"), (2, "y://new.net/news/7")], pages.schema)
    assert sorted((r.page_id, r.verdict) for r in url_rules.judge_urls(unseen, learned).collect()) == [
        (1, "block"), (2, "allow")]
    assert url_rules.judge_urls(pages, url_rules.learn_rules(labelled.limit(0))).count() == len(cases)


def test_url_rules_need_more_than_chance(spark):
    """Labels are made up: a rare path word is always bad, and a frequent one as often as all urls."""
    rows = [(f"http://a.com/{'rare' if i < 5 else 'usual'}/{i}", i % 4 == 0 or i < 5) for i in range(400)]
    rows += [(f"http://a.com/spam/{i}", i % 10 > 0) for i in range(40)]
    learned = url_rules.learn_rules(spark.createDataFrame(rows, "url string, bad boolean"))
    assert {tuple(r.tokens) for r in learned.collect()} == {("path:spam",)}


def test_texts_in_other_scripts_and_languages_are_kept(spark):
    texts = ["\u0431\u044b\u0441\u0442\u0440\u0430\u044f \u043b\u0438\u0441\u0430%d \u0431\u0435\u0436\u0438\u0442",
             "rask rev%d og langsom hund", "qzx%d wvut kjhg"]
    rows = [(i, " ".join(t % k for k in range(70))) for i, t in enumerate(texts)]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == {0: True, 1: True, 2: False}
