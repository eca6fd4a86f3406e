"""Salted joins that keep partitions balanced when keys are heavily skewed.

Each key is split into as many salt buckets as the session has shuffle partitions. The salt is a
row hash, so it is deterministic across task retries. Salting adds shuffles, so pass in narrow
DataFrames. A dimension with one row per run or per source needs no salting: use a regular join,
and Spark will broadcast it or split the skewed partitions based on runtime statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tidegate.session import get_shuffle_partitions

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    row_key: Sequence[str] | None = None,
) -> DataFrame:
    """Join facts with potentially skewed keys to a dimension with one or a few rows per key.

    Dimension rows are replicated only to salt buckets that contain fact rows. ``how`` is inner,
    left, left_semi or left_anti. ``row_key`` lists the columns hashed for the salt, which should
    distinguish fact rows with the same join key; it defaults to all columns.
    """
    salted_df = fact_df.withColumn("_salt", _salt(fact_df, row_key))
    replicated_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(dimension_df, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    group_keys: list[str],
    row_key: Sequence[str],
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add window-style group aggregates to each row without shuffling a whole group to one task.

    Each aggregate pairs a function that can merge its own partial results (``min``, ``max`` or
    ``sum``) with the value to aggregate. Null keys form a group like any other.
    """
    salted_df = df.withColumn(
        "_part", struct(*group_keys, _salt(df, row_key).alias("_salt"))
    )
    partial_aggs_df = salted_df.groupBy("_part").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*(col("_part")[key] for key in group_keys))
    final_aggs_df = partial_aggs_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(final_aggs_df, "_part").drop("_part")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a table with one row per distinct record.

    Spark estimates a few columns of a wide table as a proportional share of its file size. Hashes
    compress poorly and take a far larger share, so Spark would underestimate their size and
    broadcast millions of them through the driver.
    """
    return df.hint("merge")


def _salt(df: DataFrame, row_key: Sequence[str] | None) -> Column:
    num_buckets = get_shuffle_partitions(df.sparkSession)
    return pmod(xxhash64(*(row_key or df.columns)), lit(num_buckets))
