"""The corpus operators applied to stored tables.

Every job is a function of (spark, root) that reads ``<root>/<table>.parquet``
and returns a DataFrame with one row per document, page, query or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm import (fingerprints, near_duplicates, phrases, quality_model, quality_rules,
                            sequence_packing, sharding, source_mixing, token_counts, url_rules,
                            vector_search)
from campuslake.llm.storage import read

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, default_tokenizer()).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85 % common runs of four words."""
    return near_duplicates.find_groups(read(spark, root, "documents"), least=85, shingle_words=4)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every 50th vector among all others."""
    return vector_search.search(read(spark, root, "embeddings"), F.expr("vec_id % 50 = 0"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of eight with near-equal bytes and tokens, and its slot there."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    return sharding.assign_shards(token_counts.count_tokens(documents, default_tokenizer()), n_shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "n_words")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents by a model that never saw a third of the labels."""
    held_out = F.expr("coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, false)")
    documents = read(spark, root, "documents").select("doc_id", "text")
    model = quality_model.fit_quality(documents, read(spark, root, "labels").filter(~held_out))
    return quality_model.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences by their tokens."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    return sequence_packing.pack_sequences(
        token_counts.count_tokens(documents, default_tokenizer()).drop("text"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    return source_mixing.mix_sources(read(spark, root, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether the rules keep it."""
    documents = quality_rules.apply_rules(read(spark, root, "documents").select("doc_id", "text"))
    return documents.select("doc_id", *[f"quality_measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url filters allow every page; labels of the same id teach the learned rules."""
    pages = read(spark, root, "pages").select("page_id", "url")
    labels = read(spark, root, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    learned = url_rules.learn_rules(pages.join(labels, F.col("page_id") == F.col("doc_id")))
    return url_rules.judge_urls(pages, learned)


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    return fingerprints.group_by_fingerprint(read(spark, root, "documents"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.find_phrases(read(spark, root, "documents"))
