"""Look up values in sorted ranges and merge overlapping ranges."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, lit


def build_range_lookup(
    spark: SparkSession, starts: Sequence[int | str]
) -> Callable[[Column], Column]:
    """Build a function that maps a value to the index of the last start at or before it.

    ``starts`` must be sorted. It is broadcast, so the caller must bound its size. Lookup values
    must not be null.
    """
    has_strings = any(isinstance(start, str) for start in starts)
    broadcast_starts = spark.sparkContext.broadcast(
        np.array(starts, object if has_strings else np.int64)
    )

    @arrow_udf("long")
    def find_range(values: pa.Array) -> pa.Array:
        lookup_values = values.to_numpy(zero_copy_only=False)
        return pa.array(
            np.searchsorted(broadcast_starts.value, lookup_values, "right") - 1
        )

    # Make the result non-nullable, or Spark would rerun the UDF just for a join's null check.
    return lambda value: coalesce(find_range(value), lit(-1))


def merge_ranges(
    ranges_df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges within each group.

    ``extra_aggs`` are additional aggregates computed over each set of merged ranges.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("gaps", count_if("after_gap").over(window))
        .groupBy(*keys, "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs)
        .drop("gaps")
    )
