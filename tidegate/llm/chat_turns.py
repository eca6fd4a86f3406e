"""Aggregate turns stored one per row into size-bounded conversations.

Most conversations fit in a single row and need one shuffle. An oversized one, such as a default id
shared by a third of a log, goes through a distributed sort and is split into consecutive parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
)

from tidegate.llm.chat_layouts import make_turn
from tidegate.session import write_scratch

MAX_PART_BYTES = 1 << 20
# Added to each turn's role and text size, so that empty turns also count toward the part limit.
TURN_OVERHEAD_BYTES = 64

_TURNS_PER_BLOCK = 4096
_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


def aggregate_turns(df: DataFrame, max_part_bytes: int = MAX_PART_BYTES) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conv_id, part and turns.

    A conversation of up to ``max_part_bytes`` becomes one row with a null ``part``. A larger one is
    split at turn boundaries, with increasing but not consecutive ``part`` values. Turns are never
    split, so the ``max_part_bytes`` limit applies to a part excluding its last turn.

    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    duplicate turns. Null roles and texts become empty strings. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    if max_part_bytes < 1:
        raise ValueError("a part needs at least one byte")
    turns = df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sizes = turns.groupBy(col("conv_id").alias("large_id")).agg(
        F.sum(_turn_size_bytes()).alias("size")
    )
    large_ids = write_scratch(
        sizes.filter(col("size") > max_part_bytes).select("large_id")
    )
    is_large = col("conv_id").eqNullSafe(col("large_id"))
    unsplit = (
        turns.join(large_ids, is_large, "left_anti")
        .groupBy("conv_id")
        .agg(lit(None).cast("long").alias("part"), _collect_sorted_turns())
    )
    if large_ids.isEmpty():
        return unsplit
    return unsplit.union(
        _split_into_parts(
            _assign_turn_positions(turns.join(large_ids, is_large, "left_semi")),
            max_part_bytes,
        )
    )


def _assign_turn_positions(turns: DataFrame) -> DataFrame:
    """Add an increasing ``place`` to each turn, materialized to keep it stable across task retries.

    A sort sends equal rows to one task, so duplicates are run-length encoded first to avoid skew.
    """
    run_start = col("first_copy")
    copy_count = col("count")
    runs = (
        turns.groupBy("conv_id", *_SORT_COLUMNS)
        .count()
        .withColumn(
            "first_copy",
            explode(sequence(lit(0), copy_count - 1, lit(_TURNS_PER_BLOCK))),
        )
        .orderBy("conv_id", *_SORT_COLUMNS, run_start)
    )
    copy_index = explode(
        sequence(run_start, least(run_start + _TURNS_PER_BLOCK, copy_count) - 1)
    )
    position = monotonically_increasing_id().alias("place")
    return write_scratch(
        runs.withColumn("copy", copy_index).select(*turns.columns, position)
    )


def _split_into_parts(positioned_turns: DataFrame, max_part_bytes: int) -> DataFrame:
    """Split turns by cumulative size per block, so no window partition holds a whole conversation."""
    block_window = Window.partitionBy("conv_id", "block").orderBy("place")
    byte_offset = F.sum(_turn_size_bytes()).over(block_window) - _turn_size_bytes()
    return (
        positioned_turns.withColumn("block", floor(col("place") / _TURNS_PER_BLOCK))
        .withColumn("stretch", floor(byte_offset / max_part_bytes))
        .groupBy("conv_id", "block", "stretch")
        .agg(F.min("place").alias("part"), _collect_sorted_turns())
        .select("conv_id", "part", "turns")
    )


def _turn_size_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + TURN_OVERHEAD_BYTES
    )


def _collect_sorted_turns() -> Column:
    sorted_rows = sort_array(collect_list(struct(*_SORT_COLUMNS)))
    return transform(
        sorted_rows, lambda row: make_turn(row["role"], row["text"])
    ).alias("turns")
