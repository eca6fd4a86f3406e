"""Generic table profiling. Profiles contain counts and bounds, never identifier values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    length,
    lit,
    transform,
    when,
    zeroifnull,
)

from tidegate.functions import times
from tidegate.functions.text import nfc
from tidegate.operators.frames import (
    count_column_values,
    for_each_name,
    alias_columns,
    unpivot_columns,
)
from tidegate.session import repartition_if_small


def profile_duplicates(df: DataFrame, value: Column) -> DataFrame:
    """Return one row of duplicate statistics for the non-null values of an expression."""
    value_counts = df.select(value.alias("value")).dropna().groupBy("value").count()
    return value_counts.agg(*group_size_metrics(col("count")))


def group_size_metrics(size: Column) -> list[Column]:
    """Return the ``profile_duplicates`` aggregates over per-value counts, ignoring null sizes."""
    return [
        count(size).alias("group_count"),
        count_if(size > 1).alias("repeated_group_count"),
        zeroifnull(F.sum(when(size > 1, size))).alias("rows_in_repeated_groups"),
        F.min(size).alias("min_group_size"),
        F.max(size).alias("max_group_size"),
        avg(size).alias("mean_group_size"),
    ]


def compute_metrics(
    df: DataFrame, agg_exprs: Mapping[str, Column], distinct_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row with the named aggregates and the exact distinct counts of named expressions.

    The two are computed separately: in a single aggregation, a minimum over strings would make
    Spark sort every row once per distinct count.
    """
    distinct_counts = {name: count_distinct(name) for name in distinct_exprs}
    partial_metrics = df.agg(*alias_columns(agg_exprs)).unionByName(
        df.select(*alias_columns(distinct_exprs)).agg(*alias_columns(distinct_counts)),
        allowMissingColumns=True,
    )
    return partial_metrics.agg(
        *(F.max(name).alias(name) for name in partial_metrics.columns)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile nulls, empty strings, cardinality and skew per column, without normalizing values."""
    value, frequency = col("value"), col("count")
    is_not_null = value.isNotNull()
    profile = (
        count_column_values(repartition_if_small(df), df.columns)
        .groupBy("column_name")
        .agg(
            F.sum(when(~is_not_null, frequency)).alias("null_count"),
            F.sum(when(value == "", frequency)).alias("empty_count"),
            count(value).alias("distinct_count"),
            count_if(is_not_null & (frequency == 1)).alias("singleton_count"),
            F.max(when(is_not_null, frequency)).alias("top_value_count"),
        )
    )
    return for_each_name(profile, "column_name", df.columns)


def profile_datetime_validity(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Count null, misformatted, impossible and valid datetimes per group and column."""
    value = col("value")
    outcome_conditions = {
        "null_count": value.isNull(),
        "valid_count": times.is_well_formed(value),
        "impossible_count": value.rlike(times.RECORD_TIMESTAMP_PATTERN),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in outcome_conditions.items()),
        lit("bad_shape_count"),
    )
    count_columns = ["null_count", "bad_shape_count", "impossible_count", "valid_count"]
    return (
        unpivot_columns(df, [group_column], columns, "column_name")
        .select(group_column, "column_name", outcome.alias("outcome"))
        .groupBy(group_column, "column_name")
        .agg(*(count_if(col("outcome") == name).alias(name) for name in count_columns))
    )


def standardize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize the given columns to Unicode NFC, without trimming or case folding."""
    normalized_df = repartition_if_small(df).withColumn(
        "_canonical", transform(array(*columns), nfc)
    )
    indexes = {name: index for index, name in enumerate(columns)}
    return normalized_df.selectExpr(
        *(
            f"_canonical[{indexes[n]}] AS `{n}`" if n in indexes else f"`{n}`"
            for n in df.columns
        )
    )


def measure_standardization_impact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, per column, how many values ``standardize_text`` changes and how many it merges."""
    canonical = col("canonical")
    frequency = col("count")
    impact = (
        count_column_values(repartition_if_small(df), columns)
        .filter(isnotnull("value"))
        .withColumn("canonical", nfc(col("value")))
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("value_count"),
            F.sum(when(canonical != col("value"), frequency)).alias("changed_count"),
            count("*").alias("distinct_before"),
            count_distinct(canonical).alias("distinct_after"),
            F.sum(length(canonical) * frequency).alias("canonical_length"),
        )
    )
    return for_each_name(impact, "column_name", columns)
