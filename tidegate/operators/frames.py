"""Helpers for building and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, from_json, lit, posexplode


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant expressions."""
    return spark.range(1, numPartitions=1).select(*alias_columns(columns))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def typed_lit(value: object, data_type: str) -> Column:
    """Convert a Python list or dict to a single literal of the given nested type."""
    return from_json(lit(json.dumps(value)), data_type)


def with_optimizer_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column while preventing the optimizer from inlining its expression.

    Catalyst copies a projected expression into each pushed-down filter and each join key that it
    traces, but it stops at a column produced by a generator.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def unpivot_columns(
    df: DataFrame,
    id_cols: list[str],
    value_cols: Sequence[str],
    name: str,
    value_type: str | None = None,
) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``id_cols``, the column name as ``name``, and ``value``.

    Unlike ``DataFrame.unpivot``, the generated code stays small regardless of the column count.
    """
    exploded_df = df.select(*id_cols, _posexplode_columns(value_cols, value_type))
    return exploded_df.select(
        *id_cols, _column_name_at_position(value_cols).alias(name), "value"
    )


def count_column_values(
    df: DataFrame, columns: Sequence[str], value_expr: Column | None = None
) -> DataFrame:
    """Count occurrences per ``column_name`` and string ``value``, or per ``value_expr`` if given."""
    value = col("value") if value_expr is None else value_expr.alias("value")
    counts_df = (
        df.select(_posexplode_columns(columns, "string"))
        .groupBy("_place", value)
        .count()
    )
    return counts_df.select(
        _column_name_at_position(columns).alias("column_name"), "value", "count"
    )


def unpivot_non_null(
    df: DataFrame,
    id_cols: list[str],
    value_cols: Sequence[str],
    name: str,
    value_type: str | None = None,
) -> DataFrame:
    """Unpivot with ``unpivot_columns`` and drop null values."""
    return unpivot_columns(df, id_cols, value_cols, name, value_type).filter(
        col("value").isNotNull()
    )


def for_each_name(counts: DataFrame, name: str, names: Sequence[str]) -> DataFrame:
    """Reindex ``counts`` to ``names`` on the column ``name``, filling missing counts with 0."""
    names_df = counts.sparkSession.tvf.explode(
        typed_lit(list(names), "array<string>")
    ).toDF(name)
    count_cols = [
        column for column, data_type in counts.dtypes if data_type == "bigint"
    ]
    return names_df.join(counts, name, "left").fillna(0, subset=count_cols)


def _posexplode_columns(columns: Sequence[str], value_type: str | None) -> Column:
    value_exprs = (
        f"cast(`{name}` AS {value_type})" if value_type else f"`{name}`"
        for name in columns
    )
    return posexplode(F.expr(f"array({', '.join(value_exprs)})")).alias(
        "_place", "value"
    )


def _column_name_at_position(columns: Sequence[str]) -> Column:
    return typed_lit(list(columns), "array<string>")[col("_place")]
