"""Tests that joins and ordered scans stay correct and balanced on skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.samples import collect_rows, collect_values
from tidegate.operators import ordering
from tidegate.operators.joins import salted_join, with_group_aggregates

ROW_COUNT = 30_000

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and a third have a null key."""
    id_col = col("id")
    key = when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col % 500)
    value = when(id_col % 7 > 0, pmod(xxhash64(id_col), 100_000))
    return spark.range(ROW_COUNT, numPartitions=32).select(
        id_col, key.alias("key"), value.alias("value")
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, 500, 2).select(
        col("id").alias("key"), (col("id") + 1).alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, how):
    assert collect_rows(salted_join(facts, dimension, ["key"], how)) == collect_rows(
        facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize("input_partitions", [1, 32])
def test_salted_join_spreads_hot_keys_and_nulls_across_partitions(
    facts, dimension, input_partitions
):
    def get_max_partition_size(joined_df) -> int:
        return max(
            collect_values(joined_df.groupBy(spark_partition_id()).count(), "count")
        )

    facts = facts.coalesce(input_partitions)
    assert get_max_partition_size(facts.join(dimension, "key", "left")) > ROW_COUNT / 3
    assert (
        get_max_partition_size(salted_join(facts, dimension, ["key"], "left"))
        < ROW_COUNT / 4
    )


def test_group_aggregates_match_window_functions(facts):
    result_df = with_group_aggregates(
        facts, ["key"], ["id"], least=(F.min, "value"), sum=(F.sum, "id")
    )
    key_window = Window.partitionBy("key")
    expected_df = facts.select(
        "*", F.min("value").over(key_window), F.sum("id").over(key_window)
    )
    assert collect_rows(result_df) == collect_rows(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_match_window_function(facts, keys):
    result_df = ordering.assign_row_numbers(
        facts, keys, ["value", "id"], "number", ["id"]
    )
    expected_col = row_number().over(Window.partitionBy(*keys).orderBy("value", "id"))
    assert collect_rows(result_df, "id", "number") == collect_rows(
        facts.select("id", expected_col)
    )


def test_preceding_max_matches_window_function(facts):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = ordering.with_preceding_max(facts, ["key"], ["id"], "value", "greatest")
    assert collect_rows(result_df, "id", "greatest") == collect_rows(
        facts.select("id", F.max("value").over(preceding_window))
    )


def test_running_totals_match_window_function(facts):
    filled_df = facts.fillna(0, "value")
    result_df = ordering.with_running_totals(
        filled_df, ["key"], ["id"], {"total": "value"}
    )
    expected_col = F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    assert collect_rows(result_df, "id", "total") == collect_rows(
        filled_df.select("id", expected_col)
    )
