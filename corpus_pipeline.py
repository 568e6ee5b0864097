"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order.  Each takes (spark, documents, root), works
on all documents that the one before kept, and returns a DataFrame; all but the
last return documents with their original columns.  ``run`` writes every result
as Parquet below ``spark.checkpoint.dir`` and reads it back, so a failure repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm import (near_duplicates, quality_model, quality_rules, sequence_packing,
                            source_mixing, token_counts)
from campuslake.llm.jobs import default_tokenizer
from campuslake.llm.storage import read, stored


def _boxed(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns``, and the whole row as one more, which no column that a stage adds can replace."""
    return documents.select(*columns, F.struct("*").alias("_document"))


def drop_poor_texts(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality rules accept.

    Missing and empty texts go; repeated rows are judged alike.
    """
    return quality_rules.apply_rules(_boxed(documents, "text")).filter("kept").select("_document.*")


def drop_low_scores(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality model, taught by all labelled documents, accepts.

    A missing or empty text has the score of a text without words.
    """
    model = quality_model.fit_quality(read(spark, root, "documents"), read(spark, root, "labels"))
    return quality_model.score_quality(_boxed(documents, "text"), model).filter("score >= 0.5").select("_document.*")


def drop_near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: the smallest id, missing ids last.

    Rows are told apart by a stored number, as ids may be missing or repeated.  Texts
    without words stay.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                    F.monotonically_increasing_id().alias("row"))
    ranked = stored(_boxed(documents, rank.alias("rank")), "pipeline-rows")
    copies = near_duplicates.find_groups(ranked, text="_document.text", key="rank").filter("rank.row != component_id.row")
    return ranked.join(copies.select(F.col("rank.row").alias("copy")),
                       F.col("rank.row") == F.col("copy"), "left_anti").select("_document.*")


def mix_by_source(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources follow their target weights.

    Texts without words go.  A missing source is a source of its own.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.greatest("size", F.lit(1)))).otherwise(0)
    mixed = source_mixing.mix_sources(_boxed(documents, "doc_id", "text", "source")).withColumn("copies", copies.cast("int"))
    return (mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("_document.*"))


def pack(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences; those without tokens take no place."""
    counted = token_counts.count_tokens(documents.select("doc_id", "text"), default_tokenizer())
    return sequence_packing.pack_sequences(counted.drop("text"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("quality classifier", drop_low_scores),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_source),
    ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``; returns the packed pieces."""
    documents = read(spark, root, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, root), "pipeline-" + name.replace(" ", "-"))
    return documents
