"""Discover candidate keys: column combinations that uniquely identify a row."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

from tidegate.operators.frames import typed_lit, for_each_name, union_all
from tidegate.session import repartition_if_small

MAX_SEARCH_COLUMNS = 12
# A HyperLogLog sketch with 2^15 registers has a relative error of about 0.6%.
SKETCH_BITS = 15

Candidates = list[tuple[str, ...]]


def candidate_keys(rows: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Test each column combination for uniqueness in a single scan, treating nulls as equal.

    A candidate is a key if its values are unique and none of its columns contains a null.
    """
    columns = list(
        dict.fromkeys(name for candidate in candidates for name in candidate)
    )
    labels = {
        _grouping_id(columns, candidate): ",".join(candidate)
        for candidate in candidates
    }
    # Columns outside a grouping set are also null; the grouping ID has one bit set for each.
    non_null_count = F.size(array_remove(array(*map(isnotnull, columns)), False))
    groups_df = (
        repartition_if_small(rows.select(*columns))
        .groupingSets([list(candidate) for candidate in candidates], *columns)
        .agg(grouping_id().alias("set"), count("*").alias("size"))
        .select(
            "set",
            "size",
            (non_null_count + bit_count("set") < len(columns)).alias("has_null"),
        )
    )
    summary_df = groups_df.groupBy("set").agg(
        F.sum("size").alias("row_count"),
        count("*").alias("distinct_count"),
        F.sum(when(col("has_null"), col("size"))).alias("null_row_count"),
        F.max("size").alias("largest_group_size"),
    )
    label = typed_lit(labels, "map<string,string>")[col("set").cast("string")]
    results_df = for_each_name(
        summary_df.withColumn("candidate", label).drop("set"),
        "candidate",
        list(labels.values()),
    )
    is_unique = col("distinct_count") == col("row_count")
    return results_df.withColumn("is_key", is_unique & (col("null_row_count") == 0))


def find_minimal_near_keys(
    rows: DataFrame, columns: Sequence[str], min_distinct_ratio: Fraction
) -> DataFrame:
    """Find the minimal column combinations whose distinct ratio is at least ``min_distinct_ratio``.

    Supersets of a near key are not minimal, and subsets of a failed combination also fail, so exact
    counts along the border between the two determine all other results. HyperLogLog sketches locate
    that border without shuffling values; a wrong estimate only costs additional exact counts.
    """
    if len(columns) > MAX_SEARCH_COLUMNS:
        raise ValueError(f"the search takes at most {MAX_SEARCH_COLUMNS} columns")
    estimated_keys = _search_near_keys(
        columns,
        min_distinct_ratio,
        lambda pending: _estimate_distinct_counts(
            rows, _select_next_candidates(pending)
        ),
    )
    near_keys = _search_near_keys(
        columns,
        min_distinct_ratio,
        lambda pending: _compute_exact_distinct_counts(
            rows, _find_border_candidates(pending, estimated_keys)
        ),
    )
    minimal_keys = [
        row
        for key, row in near_keys.items()
        if not any(other < key for other in near_keys)
    ]
    row_schema = "candidate: string, column_count: int, distinct_count: bigint, row_count: bigint"
    minimal_keys_df = rows.sparkSession.tvf.inline(
        typed_lit(minimal_keys, f"array<struct<{row_schema}>>")
    )
    return minimal_keys_df.withColumnRenamed("candidate", "key_columns")


def _search_near_keys(
    columns: Sequence[str],
    min_distinct_ratio: Fraction,
    count_next_batch: Callable[[Candidates], list[Row]],
) -> dict[frozenset[str], dict]:
    """Evaluate and prune candidates in batches until none remain; return the near keys found."""
    sizes = range(1, len(columns) + 1)
    pending = [candidate for size in sizes for candidate in combinations(columns, size)]
    near_keys: dict[frozenset[str], dict] = {}
    non_keys: list[frozenset[str]] = []
    while pending:
        for result in count_next_batch(pending):
            candidate = frozenset(result.candidate.split(","))
            if (
                result.row_count
                and result.distinct_count >= min_distinct_ratio * result.row_count
            ):
                near_keys[candidate] = result.asDict() | {
                    "column_count": len(candidate)
                }
            else:
                non_keys.append(candidate)
        pending = [
            candidate
            for candidate in pending
            if not any(key.issubset(candidate) for key in near_keys)
            and not any(non_key.issuperset(candidate) for non_key in non_keys)
        ]
    return near_keys


def _estimate_distinct_counts(rows: DataFrame, candidates: Candidates) -> list[Row]:
    # xxhash64 skips nulls, so hash each column separately first to preserve null positions.
    columns = dict.fromkeys(name for candidate in candidates for name in candidate)
    hashed_df = rows.select(*(xxhash64(name).alias(name) for name in columns))
    sketches = (
        hll_sketch_agg(xxhash64(*candidate), SKETCH_BITS) for candidate in candidates
    )
    row_count, *estimates = hashed_df.agg(
        count("*"), *map(hll_sketch_estimate, sketches)
    ).first()
    return [
        Row(candidate=",".join(candidate), distinct_count=estimate, row_count=row_count)
        for candidate, estimate in zip(candidates, estimates, strict=True)
    ]


def _compute_exact_distinct_counts(
    rows: DataFrame, candidates: Candidates
) -> list[Row]:
    """Count each candidate's distinct values separately, so a task holds one candidate's groups."""
    results_df = union_all(
        candidate_keys(rows, [candidate]) for candidate in candidates
    )
    return results_df.select("candidate", "distinct_count", "row_count").collect()


def _find_border_candidates(
    pending: Candidates, estimated_keys: Collection[frozenset[str]]
) -> Candidates:
    """Return minimal candidates that contain an estimated near key and maximal ones that do not."""
    passing = {
        candidate
        for candidate in pending
        if any(key.issubset(candidate) for key in estimated_keys)
    }
    minimal = [
        candidate
        for candidate in passing
        if passing.isdisjoint(combinations(candidate, len(candidate) - 1))
    ]
    return sorted(minimal) + _find_maximal_candidates(
        [candidate for candidate in pending if candidate not in passing]
    )


def _select_next_candidates(pending: Candidates) -> Candidates:
    """Return the smallest pending candidates or the maximal ones, whichever are fewer."""
    smallest = [candidate for candidate in pending if len(candidate) == len(pending[0])]
    return min(smallest, _find_maximal_candidates(pending), key=len)


def _find_maximal_candidates(candidates: Candidates) -> Candidates:
    subsets = {
        subset
        for candidate in candidates
        for subset in combinations(candidate, len(candidate) - 1)
    }
    return [candidate for candidate in candidates if candidate not in subsets]


def _grouping_id(columns: list[str], grouping_set: Collection[str]) -> int:
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(columns))
        if name not in grouping_set
    )
