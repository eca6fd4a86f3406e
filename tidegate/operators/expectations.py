"""Learn data quality expectations from trusted rows and validate new rows against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
)

from tidegate.contract import Contract, ColumnKind
from tidegate.operators.frames import (
    typed_lit,
    count_column_values,
    unpivot_columns,
    union_all,
)

NOT_NULL = "not_null"
RANGE = "range"
ALLOWED_VALUES = "allowed_values"

MAX_ALLOWED_VALUES = 20


def learn_expectations(training_df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per column and kind of expectation that the training data satisfies.

    Infers not-null for columns without nulls, a range for numeric columns, and allowed values for
    low-cardinality text columns. Allowed values are never listed for sensitive columns.
    """
    return union_all(
        [
            _learn_null_and_range_expectations(training_df, contract),
            _learn_allowed_values(training_df, contract),
        ]
    )


def check_expectations(df: DataFrame, expectations_df: DataFrame) -> DataFrame:
    """Return each expectation with its count of violating rows, computed in a single scan."""
    # Safe to collect: there are at most two expectations per contract column.
    expectations = expectations_df.collect()
    counts = array(*(count_if(_violates(expectation)) for expectation in expectations))
    expectation_keys = typed_lit(
        [[row.column_name, row.kind] for row in expectations], "array<array<string>>"
    )
    key = expectation_keys[col("place")]
    violations_df = (
        df.agg(counts.cast("array<bigint>").alias("counts"))
        .select(posexplode("counts").alias("place", "violation_count"))
        .select(key[0].alias("column_name"), key[1].alias("kind"), "violation_count")
    )
    return expectations_df.join(violations_df, ["column_name", "kind"])


def _violates(expectation: Row) -> Column:
    value = col(expectation.column_name)
    if expectation.kind == NOT_NULL:
        return value.isNull()
    if expectation.kind == RANGE:
        return ~value.between(expectation.lower_bound, expectation.upper_bound)
    return ~array_contains(typed_lit(expectation.allowed, "array<string>"), value)


def _learn_null_and_range_expectations(
    training_df: DataFrame, contract: Contract
) -> DataFrame:
    columns = contract.names()
    numeric_cols = contract.names(ColumnKind.INTEGER, ColumnKind.DECIMAL)

    def build_stats_expr(name: str) -> str:
        min_expr, max_expr = (
            (f"min(`{name}`)", f"max(`{name}`)")
            if name in numeric_cols
            else ("int(NULL)",) * 2
        )
        not_null_expr = f"bool_and(`{name}` IS NOT NULL)"
        return f"struct({not_null_expr} AS filled, {min_expr} AS low, {max_expr} AS high) AS `{name}`"

    kinds = array(
        when(col("value.filled"), NOT_NULL), when(isnotnull("value.low"), RANGE)
    )
    is_range = col("kind") == RANGE
    return (
        unpivot_columns(
            training_df.selectExpr(*map(build_stats_expr, columns)),
            [],
            columns,
            "column_name",
        )
        .withColumn("kind", explode(array_compact(kinds)))
        .select(
            "column_name",
            "kind",
            when(is_range, col("value.low")).alias("lower_bound"),
            when(is_range, col("value.high")).alias("upper_bound"),
        )
    )


def _learn_allowed_values(training_df: DataFrame, contract: Contract) -> DataFrame:
    non_sensitive_cols = [
        name
        for name in contract.names(ColumnKind.TEXT)
        if name not in contract.sensitive_names()
    ]
    # One extra value is enough to detect a column over the limit. Spark also applies the rank limit
    # before the shuffle, so no single task receives all the values of a free-text column.
    value_rank = row_number().over(Window.partitionBy("column_name").orderBy("value"))
    return (
        count_column_values(training_df, non_sensitive_cols)
        .filter(isnotnull("value"))
        .withColumn("nth", value_rank)
        .filter(col("nth") <= MAX_ALLOWED_VALUES + 1)
        .groupBy("column_name")
        .agg(
            lit(ALLOWED_VALUES).alias("kind"),
            sort_array(collect_list("value")).alias("allowed"),
        )
        .filter(size("allowed") <= MAX_ALLOWED_VALUES)
    )
