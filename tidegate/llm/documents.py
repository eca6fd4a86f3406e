"""Document keys, and helpers to join and filter by key without shuffling the whole corpus.

Filtering decisions are computed on narrow tables keyed by ``doc_key``: the document's id and a hash
of its text. Rows with a null or shared id are therefore still handled separately, while rows with
the same id and text count as one document. Keys sort by id, with nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tidegate.llm.bloom import build_filter

DOC_KEY_COLUMN = "doc_key"
DOC_KEY_TYPE = "struct<id: long, tag: int>"
ROW_COLUMN = "row"
NULL_ID_SENTINEL = 2**63 - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_key(*extra_columns: str) -> Column:
    """Build the document key. ``extra_columns`` are hashed with the text to distinguish rows."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    # Match the nullable fields of a stored key, so joins need no cast and thus no extra shuffle.
    return (
        struct(doc_id, F.hash("text", *extra_columns))
        .cast(DOC_KEY_TYPE)
        .alias(DOC_KEY_COLUMN)
    )


def text_bytes() -> Column:
    """Return the document text as binary, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def sanitized_text() -> Column:
    """Return the document text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def has_words() -> Column:
    """Return whether the document text contains a non-whitespace character; false for null."""
    return col("text").rlike(WORD_PATTERN).eqNullSafe(True)


def split_by_keys(
    docs: DataFrame, keys: DataFrame, *extra_columns: str, only: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split documents into candidates that may match ``keys`` and the rest, using a Bloom filter.

    Both outputs have ``doc_key`` and ``row`` columns, and only the candidates need to be joined.
    ``keys`` is read several times and should be materialized. Documents for which ``only`` is false
    are never candidates.
    """
    id_hash = xxhash64(col(DOC_KEY_COLUMN)["id"])
    is_candidate = build_filter(keys, id_hash).might_contain(id_hash)
    is_eligible = lit(True) if only is None else only
    rows = docs.select(
        doc_key(*extra_columns),
        struct("*").alias(ROW_COLUMN),
        is_eligible.alias("eligible"),
    )
    is_candidate &= col("eligible")
    return rows.filter(is_candidate).select(DOC_KEY_COLUMN, ROW_COLUMN), rows.filter(
        ~is_candidate
    ).select(DOC_KEY_COLUMN, ROW_COLUMN)


def join_documents(docs: DataFrame, keys: DataFrame, *extra_columns: str) -> DataFrame:
    """Join each row of ``keys`` to its document's ``row``. ``keys`` must be unique on ``doc_key``."""
    candidates, _ = split_by_keys(docs, keys, *extra_columns)
    return deduplicate_by_key(candidates).join(keys, DOC_KEY_COLUMN)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose keys are not in ``excluded_keys``."""
    candidates, passthrough = split_by_keys(docs, excluded_keys)
    return (
        candidates.join(excluded_keys, DOC_KEY_COLUMN, "left_anti")
        .union(passthrough)
        .select(f"{ROW_COLUMN}.*")
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per document key. Each task shuffles at most one row per key."""
    row_number = F.row_number().over(
        Window.partitionBy(DOC_KEY_COLUMN).orderBy(DOC_KEY_COLUMN)
    )
    return df.withColumn("nth", row_number).filter(col("nth") == 1).drop("nth")
