"""Stages of the corpus pipeline on rows with odd ids."""

from __future__ import annotations

import pytest

import corpus_pipeline

CLASHING = ["kept", "score", "size", "target", "taken", "source_size", "rank", "_rank", "copy", "copies", "base_failed"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_rows_as_they_were(spark, sf0001, name, stage):
    """Extra columns whose names the operators use come back with their own values."""
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr(
        "*", *[f"concat('{c}', doc_id) as {c}" for c in CLASHING])
    found = stage(spark, documents, sf0001)
    assert found.columns == documents.columns and found.dtypes == documents.dtypes
    assert not found.isEmpty() and found.distinct().exceptAll(documents).isEmpty()
    assert stage(spark, documents.limit(0), sf0001).isEmpty()


def test_near_copies_with_repeated_and_missing_ids(spark):
    # made up: numbered words; a near copy differs in its last word
    text = lambda name, last="end": " ".join(f"{name}{i}" for i in range(100)) + " " + last
    rows = [(2, text("a", "other")), (1, text("a")), (2, text("b")), (None, text("a", "third")),
            (None, text("c")), (None, text("c", "other")), (3, text("d")), (3, text("d"))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_copies(spark, frame, "")
    assert found.columns == frame.columns
    kept = [(r.doc_id, r.text.split()[0]) for r in found.collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, "a0"), (2, "b0"), (None, "c0"), (3, "d0")]
