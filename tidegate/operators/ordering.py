"""Ordered computations over groups that are too large for one task.

A window function sends an entire group to one task. These helpers instead split rows into range
partitions of similar size, process each independently, and combine the results with aggregates of
the preceding partitions. ``order_by`` should be unique per row, since tied rows stay in the same
partition. The input is read twice (once to sample range boundaries), so materialize it first if
it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tidegate.session import materialize

Aggregate = Callable[[Column | str], Column]


def assign_row_numbers(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    output_column: str,
    keep_columns: list[str],
) -> DataFrame:
    """Assign gapless row numbers within each group, starting at 1.

    The result contains ``keys``, ``keep_columns`` and ``output_column``.
    """
    sorted_df = _range_partition_and_sort(df, keys, order_by, keep_columns)
    partition_stats = sorted_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first_place")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_rows")
    offsets = partition_stats.select(
        struct(*keys, "_slice").alias("_part"),
        (preceding_count - col("_first_place") + 1).alias("_shift"),
    )
    return sorted_df.join(offsets, struct(*keys, "_slice") == col("_part")).select(
        *keys, *keep_columns, (col("_place") + col("_shift")).alias(output_column)
    )


def with_preceding_max(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the maximum of ``value_column`` over the group's preceding rows, or null if none."""
    partitioned_df = _with_prior_partition_aggregates(
        _range_partition_and_sort(df, keys, order_by, df.columns),
        keys,
        [value_column],
        F.max,
    )
    preceding_window = _partition_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_max = greatest(
        F.max(value_column).over(preceding_window), col("_carry")[value_column]
    )
    return partitioned_df.select(*df.columns, preceding_max.alias(output_column))


def with_running_totals(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    sum_columns: dict[str, str],
) -> DataFrame:
    """Add running totals within each group, including the current row.

    ``sum_columns`` maps each output column name to the column to sum.
    """
    partitioned_df = _with_prior_partition_aggregates(
        _range_partition_and_sort(df, keys, order_by, df.columns),
        keys,
        [*sum_columns.values()],
        F.sum,
    )
    running_window = _partition_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = [
        (
            F.sum(column).over(running_window) + coalesce(col("_carry")[column], lit(0))
        ).alias(name)
        for name, column in sum_columns.items()
    ]
    return partitioned_df.select(*df.columns, *running_totals)


def _range_partition_and_sort(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    keep_columns: list[str],
) -> DataFrame:
    """Range-partition and sort rows, adding a partition ID (``_slice``) and row ID (``_place``).

    Row IDs are consecutive within a partition. Range boundaries are sampled, so the result is
    checkpointed to ensure that every consumer sees the same partitions.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        sorted_df.select(
            *dict.fromkeys([*keys, *keep_columns]),
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_place"),
        )
    )


def _partition_window(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy("_place")


def _with_prior_partition_aggregates(
    df: DataFrame, keys: list[str], value_columns: list[str], agg_func: Aggregate
) -> DataFrame:
    """Add ``_carry``, a struct of aggregates over the group's rows in preceding partitions."""
    partition_aggs = df.groupBy(*keys, "_slice").agg(
        *(agg_func(c).alias(c) for c in value_columns)
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_aggs = partition_aggs.select(
        struct(*keys, "_slice").alias("_part"),
        struct(
            *(agg_func(c).over(preceding_window).alias(c) for c in value_columns)
        ).alias("_carry"),
        lag("_slice").over(group_window).isNotNull().alias("_continued"),
    ).filter("_continued")
    # Only a partition's first group can continue from an earlier partition, so the broadcast
    # side has at most one row per partition.
    return df.join(
        broadcast(prior_aggs), struct(*keys, "_slice") == col("_part"), "left"
    )
