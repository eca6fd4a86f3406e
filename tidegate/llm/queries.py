"""Predefined jobs that run the operators on a folder with one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tidegate.llm import (
    chat_format,
    chat_layouts,
    chat_turns,
    decontamination,
    exact_dedup,
    jaccard,
    mixing,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from tidegate.llm.shingles import Similarity
from tidegate.session import make_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each page as allowed or blocked, using the longest match in ``URL_RULES``."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = url_filter.apply_url_rules(
        read_table(spark, folder, "pages"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def token_length_histogram(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count documents by token length, and report what each length retains as a context limit.

    The vocabulary defaults to ``VOCABULARY_FILE`` in the directory given by ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counts_df = token_counts.count_tokens(read_table(spark, folder, "documents"), path)
    return token_counts.length_histogram(counts_df)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, and identify the one to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))


def similarity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    docs_df = read_table(spark, folder, "documents")
    return jaccard.find_near_duplicates(docs_df, Similarity(words=3, threshold=0.9))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards and return each document's shard assignment."""
    docs_df = read_table(spark, folder, "documents")
    sharded_df = sharding.write_shards(docs_df, make_scratch_path(spark, "shards"))
    return sharded_df.select("doc_id", *sharding.SHARD_COLUMNS)


def build_formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as training text with loss spans, splitting very large ones into parts."""
    turns_df = chat_turns.aggregate_turns(read_table(spark, folder, "conversations"))
    records_df = turns_df.withColumn(
        "record", chat_layouts.to_messages_record(col("turns"))
    )
    return chat_format.format_conversations(records_df, keys=chat_format.PART_KEYS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    return decontamination.detect_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document's text."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated_df = substring_dedup.remove_duplicate_spans(docs_df)
    return deduplicated_df.select("doc_id", *substring_dedup.ADDED_COLUMNS, "text")


def build_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a mix the same size as the corpus."""
    return mixing.mix_sources(
        read_table(spark, folder, "documents"), rotating_weights
    ).taken()


def compute_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out for evaluation."""
    docs_df = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs_df, read_training_labels(spark, folder))
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "passages"
    )


def rotating_weights(sources: list[mixing.Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + index % 3 for index in range(len(sources))]


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training labels, excluding a deterministic 25% holdout set."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
