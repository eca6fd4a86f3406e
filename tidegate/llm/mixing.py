"""Weighted source mixing, interleaved so that any range of the output follows the target weights.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into fixed-size blocks. The training order is a sequence of slots. Slot ``i`` maps to the
point ``i / golden ratio`` modulo 1 and is assigned to the source whose cumulative weight interval
contains that point. The n-th slot of a source is then joined with its n-th block.

Sizes are word counts, 0 for null text; documents with no words are never sampled. A null source is
treated as a separate source and sorts last. Duplicate rows and null ids get no special treatment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidegate.llm import documents
from tidegate.llm.documents import DOC_KEY_COLUMN, ROW_COLUMN, WORD_PATTERN
from tidegate.llm.ranges import build_range_lookup
from tidegate.llm.words import TokenizedTexts
from tidegate.operators.joins import salted_join
from tidegate.operators.ordering import assign_row_numbers, with_running_totals
from tidegate.session import write_scratch

MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing the sources in ``docs``.

    ``sizes`` has one row per document. ``pieces`` lists the training spans, with order defined by
    ``slot`` and ``offset``. Each is ``n_words`` words of a document from the 0-based ``first_word``.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame
    seed: int

    def taken(self) -> DataFrame:
        """Return each row's doc_id, size, source_size, source target, sampled word count and source."""
        taken_df = self.pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        joined_df = self.sizes.join(taken_df, "row_id", "left").fillna(0, "taken")
        return joined_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents with all columns, one row per sampled occurrence.

        The document at which a source reaches its target is included if at least half is sampled.
        To avoid shuffling text, each row's sort key is compared with the cutoff for its source.
        Duplicate rows are numbered, in slices, only when the cutoff falls among them.
        """
        cutoffs_df = self._ends()
        rows_df = (
            self.docs.filter(documents.has_words())
            .select(
                documents.doc_key("source"),
                _source_column(),
                struct("*").alias(ROW_COLUMN),
            )
            .join(broadcast(cutoffs_df), _source_join_condition())
        )
        sort_key = _shuffle_sort_key(self.seed)
        cutoff = col("end")
        is_partial = expr("reached < repeats")
        in_last_epoch = when(is_partial, sort_key < cutoff).otherwise(
            sort_key <= cutoff
        )
        num_copies = col("epoch").cast("int") + in_last_epoch.cast("int")
        mixed_df = rows_df.select(
            ROW_COLUMN, explode(array_repeat(lit(0), num_copies))
        ).select(f"{ROW_COLUMN}.*")
        if cutoffs_df.filter(is_partial).isEmpty():
            return mixed_df
        boundary_df = rows_df.filter(is_partial & (sort_key == cutoff))
        duplicates_df = write_scratch(
            boundary_df.withColumn("copy", monotonically_increasing_id())
        )
        numbered_df = assign_row_numbers(
            duplicates_df, ["source"], ["copy"], "nth", [ROW_COLUMN, "reached"]
        )
        return mixed_df.union(
            numbered_df.filter("nth <= reached").select(f"{ROW_COLUMN}.*")
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: slot, source and the ordered ``texts`` of its pieces."""
        piece = struct("slot", "offset", "first_word", "n_words")
        doc_pieces_df = write_scratch(
            self.pieces.groupBy(DOC_KEY_COLUMN, "row_id").agg(
                collect_list(piece).alias("pieces")
            )
        )
        keys_df = write_scratch(doc_pieces_df.select(DOC_KEY_COLUMN).distinct())
        texts_df = documents.join_documents(
            self.docs.select("doc_id", "text", "source"), keys_df, "source"
        )
        joined_df = salted_join(
            doc_pieces_df, texts_df, [DOC_KEY_COLUMN], row_key=["row_id"]
        )
        text = array_join(F.slice("words", col("first_word") + 1, col("n_words")), " ")
        text_with_offset = struct("offset", text.alias("text"))
        return (
            joined_df.withColumn(
                "words", regexp_extract_all(f"{ROW_COLUMN}.text", lit(WORD_PATTERN), 0)
            )
            .select(f"{ROW_COLUMN}.source", "words", inline("pieces"))
            .groupBy("slot", "source")
            .agg(sort_array(collect_list(text_with_offset))["text"].alias("texts"))
        )

    def _ends(self) -> DataFrame:
        """Return the sort key and epoch of the last included document for each source ``name``.

        ``repeats`` is that document's row count, and ``reached`` is how many of its rows are included.
        """
        included_df = (
            self.pieces.groupBy(
                "source", "row_id", "size", _shuffle_sort_key(self.seed).alias("end")
            )
            .agg(F.sum("n_words").alias("taken"))
            .filter("2 * taken >= size")
        )
        cutoffs_df = write_scratch(
            included_df.groupBy(col("source").alias("name"), "end")
            .agg(F.count("*").alias("reached"))
            .groupBy("name")
            .agg(F.max(struct("end", "reached")).alias("last"))
            .select("name", "last.end.epoch", "last.*")
        )
        is_last_doc = _source_join_condition() & (
            col(DOC_KEY_COLUMN) == col("end")[DOC_KEY_COLUMN]
        )
        boundary_df = self.sizes.drop("name").join(broadcast(cutoffs_df), is_last_doc)
        return write_scratch(
            boundary_df.groupBy(*cutoffs_df.columns).agg(F.count("*").alias("repeats"))
        )


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total word count, from up to ``MAX_SOURCES`` sources.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a function
    of the sorted sources. Each source contributes its target, rounded to whole words; only its last
    block may be partial. The mix is deterministic for given rows and seed, regardless of partitioning.
    """
    if budget_share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the budget must not be negative; epochs and block size must be positive"
        )
    spark = docs_df.sparkSession
    sizes_df = write_scratch(
        docs_df.select(
            "doc_id",
            documents.doc_key("source"),
            _source_column(),
            arrow_udf(_count_words, "long")(documents.text_bytes()).alias("size"),
        ).withColumn("row_id", monotonically_increasing_id())
    )
    names, totals = _collect_source_sizes(sizes_df)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    caps = [max_epochs * total for total in totals]
    targets = allocate_capped_budget(
        Fraction(budget_share) * sum(totals), source_weights, caps
    )
    sources_table = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_number": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(totals, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
        }
    )
    sizes_df = sizes_df.join(
        broadcast(spark.createDataFrame(sources_table)), _source_join_condition()
    )
    schedule_df = build_source_schedule(
        spark, [-(-round(target) // block_words) for target in targets]
    )
    pieces_df = _assign_documents_to_blocks(sizes_df, block_words, seed).join(
        schedule_df, ["source_number", "block"]
    )
    return MixPlan(docs_df, sizes_df, pieces_df.drop("source_number", "block"), seed)


def allocate_capped_budget(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess over a cap to the other sources."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight of at least 0")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(nonzero_weights.values())
    # Process sources in the order they hit their caps, so one pass redistributes all excess.
    for index in sorted(
        nonzero_weights, key=lambda index: caps[index] / nonzero_weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]), budget * nonzero_weights[index] / remaining_weight
        )
        budget = budget - targets[index]
        remaining_weight = remaining_weight - nonzero_weights[index]
    return targets


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Assign a ``source_number`` and a 0-based ``block`` to each ``slot``.

    The golden ratio is approximated so that the points hit each multiple of ``1 / num_slots``
    exactly once. Every source therefore gets exactly as many slots as it has blocks.
    """
    *range_starts, num_slots = accumulate(block_counts, initial=0)
    product = col("id").cast("decimal(19,0)") * _golden_ratio_step(num_slots)
    source_number = build_range_lookup(spark, range_starts)(
        (product % max(num_slots, 1)).cast("long")
    )
    assigned_df = write_scratch(
        spark.range(num_slots).select("id", source_number.alias("source_number"))
    )
    return assign_row_numbers(
        assigned_df, ["source_number"], ["id"], "rank", ["id"]
    ).select(col("id").alias("slot"), "source_number", (col("rank") - 1).alias("block"))


def _golden_ratio_step(num_slots: int) -> int:
    """Choose a low-discrepancy step near ``num_slots / golden ratio``, coprime to ``num_slots``.

    The discrepancy is bounded by the sum of the continued fraction terms of ``num_slots / step``.
    """

    def continued_fraction_sum(step: int) -> int:
        dividend, total = num_slots, 0
        while step:
            dividend, step, total = step, dividend % step, total + dividend // step
        return total

    if num_slots < 3:
        return 1
    initial_step = (math.isqrt(5 * num_slots * num_slots) - num_slots) // 2
    coprime_steps = (
        step % num_slots
        for step in count(initial_step)
        if math.gcd(step, num_slots) == 1
    )
    return min(islice(coprime_steps, 8), key=continued_fraction_sum)


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _source_join_condition() -> Column:
    return col("source").eqNullSafe(col("name"))


def _shuffle_sort_key(seed: int) -> Column:
    """Build the sort key that reshuffles a source's documents in every ``epoch``."""
    return struct("epoch", _shuffle_hash(seed).alias("draw"), DOC_KEY_COLUMN)


def _shuffle_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "epoch", DOC_KEY_COLUMN)


def _count_words(texts: pa.Array) -> pa.Array:
    chunks = TokenizedTexts.in_pieces(text.as_py() for text in texts)
    return pa.array(
        np.concatenate([np.empty(0, np.int64), *(chunk.counts() for chunk in chunks)])
    )


def _collect_source_sizes(sizes_df: DataFrame) -> tuple[list[Source], list[int]]:
    totals = dict(sizes_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"over {MAX_SOURCES} sources cannot be weighted one by one")
    names = sorted(totals, key=lambda name: (name is None, name))
    return names, [totals[name] for name in names]


def _assign_documents_to_blocks(
    sizes_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Map each document's words to spans in its source's blocks, reshuffling every epoch."""
    last_epoch = expr("(quota - 1) div greatest(source_size, 1)")
    epochs_df = sizes_df.filter("size > 0 AND quota > 0").select(
        *(
            "doc_id",
            DOC_KEY_COLUMN,
            "row_id",
            "source",
            "source_number",
            "size",
            "quota",
        ),
        explode(sequence(lit(0), last_epoch)).alias("epoch"),
    )
    order_by = ["epoch", _shuffle_hash(seed), DOC_KEY_COLUMN, "row_id"]
    spans_df = (
        with_running_totals(epochs_df, ["source_number"], order_by, {"end": "size"})
        .withColumns({"start": col("end") - col("size"), "end": least("end", "quota")})
        .filter("start < end")
    )
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    block_start = col("block") * block_words
    start = greatest("start", block_start)
    end = least("end", block_start + block_words)
    return spans_df.withColumn("block", explode(blocks)).select(
        *(
            "source_number",
            "block",
            "source",
            "doc_id",
            DOC_KEY_COLUMN,
            "row_id",
            "size",
            "epoch",
        ),
        (start - block_start).cast("int").alias("offset"),
        (start - col("start")).cast("int").alias("first_word"),
        (end - start).cast("int").alias("n_words"),
    )
