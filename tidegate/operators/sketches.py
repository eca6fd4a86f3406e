"""Approximate profiling for sources too large to count exactly on every run.

Sketches are mergeable and bounded in size, so only sketches are shuffled, never the raw values.
They are merged in two stages, since a single task could not merge sketches from a million tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    unix_date,
    xxhash64,
)

from tidegate.operators.frames import for_each_name, unpivot_columns
from tidegate.operators.marts import DATE

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_SIZE = 14
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
KLL_K = 2000
# Tracking this many items keeps the frequent-item count error below 0.05% of the row count.
MAX_TRACKED_ITEMS = 10_000
# Four keys per 64-bit word, at six bits each, give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6
MERGE_SHARDS = 512


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    sketches = (
        expr(
            f"struct(count(`{name}`) AS size, {_hll_sketch_expr(name)} AS sketch) AS `{name}`"
        )
        for name in df.columns
    )
    hashed_df = df.selectExpr(*map(_hash_expr, df.columns))
    return (
        unpivot_columns(
            _group_by_shard(hashed_df).agg(*sketches), [], df.columns, "column_name"
        )
        .groupBy("column_name")
        .agg(
            F.sum("value.size").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("value.sketch")).alias(
                "distinct_estimate"
            ),
        )
        .transform(for_each_name, "column_name", df.columns)
    )


def estimate_quantiles(
    df: DataFrame,
    group_column: str,
    measures: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate quantiles of decimal columns per group. Each estimate is an actual input value.

    Values are scaled to integers for the sketches because doubles cannot preserve 18 digits.
    """
    scale = max(df.schema[name].dataType.scale for name in measures)

    def build_sketch(name: str) -> Column:
        sketch = kll_sketch_agg_bigint((col(name) * 10**scale).cast("bigint"), KLL_K)
        return struct(count(name).alias("size"), sketch.alias("sketch")).alias(name)

    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint("sketch", ranks)
    estimate = (col("units").cast("decimal(19,0)") / 10**scale).cast(
        f"decimal(18,{scale})"
    )
    return (
        unpivot_columns(
            _group_by_shard(df, group_column).agg(*map(build_sketch, measures)),
            [group_column],
            measures,
            "measure",
        )
        .filter(col("value.size") > 0)
        .groupBy(group_column, "measure")
        .agg(
            F.sum("value.size").alias("value_count"),
            kll_merge_agg_bigint("value.sketch", KLL_K).alias("sketch"),
        )
        .select(
            group_column,
            "measure",
            "value_count",
            posexplode(quantiles).alias("place", "units"),
        )
        .select(
            group_column,
            "measure",
            lit(list(percentiles))[col("place")].alias("percent"),
            "value_count",
            estimate.alias("estimate"),
        )
    )


def estimate_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values estimated to occur in at least ``min_share`` of the non-null rows."""
    sketch = expr(f"approx_top_k_accumulate(`{column}`, {MAX_TRACKED_ITEMS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})")
    return (
        _group_by_shard(df.dropna(subset=column))
        .agg(sketch.alias("sketch"), count("*").alias("size"))
        .groupBy(lit(column))
        .agg(merged_sketch.alias("sketch"), F.sum("size").alias("total_rows"))
        .withColumn(
            "top", expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / min_share)})")
        )
        .select(inline("top").alias(column, "row_estimate"), "total_rows")
        .filter(col("row_estimate") >= col("total_rows") * min_share)
    )


def build_daily_sketches(dated_df: DataFrame, column: str) -> DataFrame:
    """Return the column's non-null count and HyperLogLog sketch for each date."""
    return (
        _group_by_shard(
            dated_df.dropna(subset=column).selectExpr(DATE, _hash_expr(column)), DATE
        )
        .agg(count("*").alias("size"), expr(_hll_sketch_expr(column)).alias("sketch"))
        .groupBy(DATE)
        .agg(F.sum("size").alias("row_count"), hll_union_agg("sketch").alias("sketch"))
    )


def estimate_rolling_distinct(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct counts from one sketch per day."""
    date_window = Window.orderBy(unix_date(DATE))
    merged_sketch = hll_union_agg("sketch")
    return daily_sketches.select(
        DATE,
        "row_count",
        hll_sketch_estimate("sketch").alias("distinct_day"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "distinct_7d"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("distinct_to_date"),
    )


def build_bloom_filter(keys_df: DataFrame, column: str) -> DataFrame:
    """Build a blocked Bloom filter of a column as a DataFrame with one row per 64-bit word.

    The filter uses two bytes per key. Unlike the built-in Bloom filter, it is distributed, so it
    scales with the number of keys and never has to fit on a single machine.
    """
    word_count = lit(max(1, math.ceil(keys_df.count() / KEYS_PER_WORD))).cast("bigint")
    return keys_df.groupBy(_bloom_word_index(column, word_count).alias("word")).agg(
        bit_or(_bloom_bit_mask(column)).alias("bits"), word_count.alias("word_count")
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Flag each distinct key that may be in a ``build_bloom_filter`` result. False means absent."""
    mask = _bloom_bit_mask(column)
    might_contain = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        df.withColumn(
            "word",
            _bloom_word_index(column, bloom_filter.agg(F.max("word_count")).scalar()),
        )
        .join(bloom_filter, "word", "left")
        .select(*df.columns, might_contain.alias(output_column))
    )


def _group_by_shard(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_shard", spark_partition_id() % MERGE_SHARDS).groupBy(
        "_shard", *keys
    )


def _hash_expr(column: str) -> str:
    """Return SQL to hash non-null values, as HLL sketches reject decimals and skip empty strings."""
    return f"nvl2(`{column}`, xxhash64(`{column}`), NULL) AS `{column}`"


def _hll_sketch_expr(column: str) -> str:
    return f"hll_sketch_agg(`{column}`, {HLL_LOG_SIZE})"


def _bloom_word_index(column: str, word_count: Column) -> Column:
    return pmod(xxhash64(column), word_count)


def _bloom_bit_mask(column: str) -> Column:
    """Return a key's bit mask within its word. Each position uses six bits of a second hash."""
    bit_masks = (
        expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(1, `{column}`), {6 * i}) & 63))"
        )
        for i in range(BITS_PER_KEY)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
