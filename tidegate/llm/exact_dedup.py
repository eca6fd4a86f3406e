"""Exact deduplication that shuffles only candidate duplicates.

The first pass sets Bloom filter bits for the hash of every text and keeps the bits that were set
twice. In the second pass, a row with any unset bit is guaranteed unique and skips the shuffle. The
remaining rows are grouped by SHA-256, so false positives affect performance but not the result.

Texts are compared after collapsing each run of ASCII whitespace (space and U+0009 to U+000D) to one
space. Null text is treated as empty. Each group of duplicates keeps the row with the smallest
``doc_id``, nulls last, and only one row is kept on a tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from tidegate.llm import bloom
from tidegate.llm.documents import ROW_COLUMN
from tidegate.operators.joins import with_group_aggregates
from tidegate.session import temporary_table, write_scratch

DIGEST_COLUMN = "text_sha256"


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_BYTES
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row of ``docs``."""
    digests = write_scratch(
        docs.select(
            "doc_id", _text_digest(), monotonically_increasing_id().alias("row_id")
        )
    )
    is_candidate = _is_duplicate_candidate(digests, max_filter_bytes)
    unique_docs = digests.filter(~is_candidate).select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        DIGEST_COLUMN,
    )
    candidates = with_group_aggregates(
        digests.filter(is_candidate),
        [DIGEST_COLUMN],
        ["row_id"],
        first=(F.min, struct(isnull("doc_id"), "doc_id", "row_id")),
        group_size=(F.sum, lit(1)),
    )
    is_kept = col("row_id") == col("first.row_id")
    return unique_docs.union(
        candidates.select(
            "doc_id", "first.doc_id", "group_size", is_kept, DIGEST_COLUMN
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = bloom.MAX_BYTES
) -> DataFrame:
    """Drop rows of ``docs`` with duplicate text, preserving all columns."""
    with temporary_table(docs.select(_text_digest())) as digests:
        is_candidate = _is_duplicate_candidate(digests, max_filter_bytes)
    rows = docs.select(_text_digest(), struct("*").alias(ROW_COLUMN))
    # Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    digest_window = Window.partitionBy(DIGEST_COLUMN).orderBy(
        asc_nulls_last(f"{ROW_COLUMN}.doc_id")
    )
    ranked = rows.filter(is_candidate).withColumn(
        "nth", row_number().over(digest_window)
    )
    deduplicated = ranked.filter(col("nth") == 1).drop("nth")
    return rows.filter(~is_candidate).union(deduplicated).select(f"{ROW_COLUMN}.*")


def _text_digest() -> Column:
    # Single spaces are already normalized, and skipping them avoids nearly all replacements.
    normalized = regexp_replace(
        coalesce("text", lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return sha2(normalized, 256).alias(DIGEST_COLUMN)


def _is_duplicate_candidate(digests: DataFrame, max_bytes: int) -> Column:
    key = xxhash64(DIGEST_COLUMN)
    return bloom.build_filter(digests, key, times=2, max_bytes=max_bytes).might_contain(
        key
    )
