"""Detect benchmark contamination in training text using spaced seeds, allowing word substitutions.

A mask such as ``1110010111`` hashes the words at its 1 positions and ignores the rest. The masks are
chosen so that at least one avoids every substitution, wherever the allowed ones fall in a window.
Documents and benchmark items are joined on seed hash, and each hit is verified against its context.
A Bloom filter of the benchmark's seeds prunes nearly all of the corpus before that join, and the
benchmark may be of any size.

A seed shared by many items, as in a prompt template, would pair each of them with every document
containing it. Windows around such a *hot* seed are instead verified by a second join, on masks that
ignore only the substituted words. This finds the same passages without enumerating pairs.

Words are lowercased and stripped of punctuation for comparison, and positions are 0-based word
offsets. Null or too-short texts never match. Duplicate rows get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from tidegate.llm import documents
from tidegate.llm.bloom import build_filter
from tidegate.llm.documents import DOC_KEY_COLUMN
from tidegate.llm.ranges import merge_ranges
from tidegate.llm.spaced_seeds import (
    SeedScheme,
    add_agreement_hashes,
    find_seeds,
    verify_hits,
    explode_seed_windows,
)
from tidegate.operators.joins import salted_join
from tidegate.session import write_scratch

DEFAULT_SEED_SCHEME = SeedScheme()
# A seed is hot if it occurs in more than this many distinct benchmark contexts.
MAX_CONTEXTS = 32

_BITS_PER_KEY = 256


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = DEFAULT_SEED_SCHEME,
    max_contexts: int = MAX_CONTEXTS,
) -> DataFrame:
    """Return maximal benchmark overlaps as doc_key, word range [start, end) and item_id.

    ``benchmark`` must have ``item_id`` and ``text``. Each overlap reports the smallest matching item
    id, or null if no matching item has one. ``max_contexts`` affects performance only.
    """
    item_seeds = write_scratch(
        _extract_benchmark_seeds(benchmark, scheme)
        .groupBy("seed", "item_context", "n_words")
        .agg(_min_item_id())
    )
    doc_seeds = _extract_document_seeds(docs, item_seeds, scheme)
    hot_seeds = write_scratch(
        item_seeds.groupBy("seed").count().filter(col("count") > max_contexts)
    )
    if hot_seeds.isEmpty():
        return merge_ranges(
            _verify_pairs(doc_seeds, item_seeds, scheme),
            [DOC_KEY_COLUMN],
            _min_item_id(),
        )
    doc_seeds = write_scratch(doc_seeds)
    pair_matches = _verify_pairs(
        doc_seeds, item_seeds.join(hot_seeds, "seed", "left_anti"), scheme
    )
    hot_seed_matches = _verify_hot_seeds(
        *(df.join(hot_seeds, "seed", "left_semi") for df in (doc_seeds, item_seeds)),
        scheme,
    )
    return merge_ranges(
        pair_matches.unionByName(hot_seed_matches), [DOC_KEY_COLUMN], _min_item_id()
    )


def item_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SEED_SCHEME
) -> DataFrame:
    """Return maximal overlaps per benchmark item as doc_key, item_id and word range [start, end).

    Items that share an id, including null, are treated as one. The output is pairwise: a passage
    produces a row for every combination of document and item that contains it.
    """
    item_seeds = write_scratch(_extract_benchmark_seeds(benchmark, scheme).distinct())
    matches = _verify_pairs(
        _extract_document_seeds(docs, item_seeds, scheme), item_seeds, scheme
    )
    return merge_ranges(matches, [DOC_KEY_COLUMN, "item_id"])


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SEED_SCHEME
) -> DataFrame:
    """Return doc_id, contaminated, longest_overlap and overlaps for each row of ``docs``."""
    overlaps_by_doc = (
        benchmark_overlaps(docs, benchmark, scheme)
        .groupBy(DOC_KEY_COLUMN)
        .agg(
            F.max(col("end") - col("start")).alias("longest_overlap"),
            sort_array(collect_list(struct("start", "end", "item_id"))).alias(
                "overlaps"
            ),
        )
    )
    return (
        docs.select("doc_id", documents.doc_key())
        .join(overlaps_by_doc, DOC_KEY_COLUMN, "left")
        .select(
            "doc_id",
            isnotnull("overlaps").alias("contaminated"),
            zeroifnull("longest_overlap").alias("longest_overlap"),
            coalesce("overlaps", array()).alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SEED_SCHEME
) -> DataFrame:
    """Drop rows of ``docs`` that overlap any benchmark item, preserving all columns."""
    overlaps = benchmark_overlaps(docs, benchmark, scheme)
    return documents.exclude_documents(
        docs, write_scratch(overlaps.select(DOC_KEY_COLUMN).distinct())
    )


def _extract_benchmark_seeds(benchmark: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Extract seeds from items that meet the minimum length, capping ``n_words`` at the window size."""
    seeds = find_seeds(benchmark.select("item_id", documents.sanitized_text()), scheme)
    return seeds.filter(col("n_words") >= scheme.min_words).select(
        "item_id",
        "seed",
        col("context").alias("item_context"),
        least("n_words", lit(scheme.window)).alias("n_words"),
    )


def _extract_document_seeds(
    docs: DataFrame, item_seeds: DataFrame, scheme: SeedScheme
) -> DataFrame:
    seed_filter = build_filter(item_seeds, col("seed"), bits_per_key=_BITS_PER_KEY)
    texts = docs.select(documents.doc_key(), documents.sanitized_text())
    return find_seeds(texts, scheme, seed_filter).drop("n_words")


def _verify_pairs(
    doc_seeds: DataFrame, item_seeds: DataFrame, scheme: SeedScheme
) -> DataFrame:
    # Both sides are shuffled only for this join, which lets Spark split skewed partitions.
    return verify_hits(doc_seeds.join(item_seeds, "seed"), scheme).distinct()


def _verify_hot_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, scheme: SeedScheme
) -> DataFrame:
    """Verify hot seeds with one lookup per distinct window, however many documents and items share it."""
    contexts = item_seeds.withColumns(
        {"context": col("item_context"), "context_start": lit(0)}
    )
    item_windows = (
        explode_seed_windows(contexts, scheme)
        .groupBy("words", "n_words")
        .agg(_min_item_id())
    )
    item_index = write_scratch(
        add_agreement_hashes(item_windows, scheme)
        .filter(col("length") == col("n_words"))
        .groupBy("agreement")
        .agg(_min_item_id())
    )
    agreement_filter = build_filter(
        item_index, col("agreement"), bits_per_key=_BITS_PER_KEY
    )
    doc_windows = write_scratch(
        explode_seed_windows(doc_seeds, scheme)
        .select(DOC_KEY_COLUMN, "start", "words")
        .distinct()
    )
    window_hashes = write_scratch(
        add_agreement_hashes(
            doc_windows.select("words").distinct(), scheme, agreement_filter
        )
    )
    matches = (
        salted_join(window_hashes, item_index, ["agreement"])
        .groupBy("words", "length")
        .agg(_min_item_id())
    )
    return salted_join(
        doc_windows, matches, ["words"], row_key=[DOC_KEY_COLUMN, "start"]
    ).select(
        DOC_KEY_COLUMN, "item_id", "start", (col("start") + col("length")).alias("end")
    )


def _min_item_id() -> Column:
    return F.min("item_id").alias("item_id")
