"""Tests that warehouse loads commit atomically and never modify existing data in place."""

from __future__ import annotations

from datetime import date

import pytest

from tests.samples import make_df, collect_rows, collect_values
from tidegate import session
from tidegate.errors import ConcurrentLoadError
from tidegate.plans import publish
from tidegate.sources.warehouse import Table

LEFT = Table("left", "id bigint")
RIGHT = Table("right", "id bigint, absent string")
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


def test_multi_table_load_commits_atomically(spark, warehouse):
    with warehouse.begin("job") as load:
        load.write(LEFT, spark.range(2))
        load.write(RIGHT, spark.range(1))
        assert warehouse.rows(LEFT).isEmpty() and not warehouse.has_published("job")
    assert collect_rows(warehouse.rows(LEFT)) == [(0,), (1,)]
    assert collect_rows(warehouse.rows(RIGHT)) == [(0, None)]
    assert warehouse.has_published("job") and not warehouse.has_published("other job")


def test_failed_load_is_not_visible(spark, warehouse):
    with pytest.raises(RuntimeError), warehouse.begin() as load:
        load.write(LEFT, spark.range(5))
        raise RuntimeError
    warehouse.add(LEFT, spark.range(1))
    assert collect_rows(warehouse.rows(LEFT)) == [(0,)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    warehouse.add(LEFT, spark.range(1))
    snapshot_df = warehouse.latest(LEFT)
    warehouse.add(LEFT, spark.range(5, 6))
    assert (collect_rows(snapshot_df), collect_rows(warehouse.latest(LEFT))) == (
        [(0,)],
        [(5,)],
    )


def test_exclusive_load_fails_on_concurrent_write(spark, warehouse):
    with pytest.raises(ConcurrentLoadError), warehouse.begin(
        exclusive=[LEFT]
    ) as stale_load:
        stale_load.write(LEFT, spark.range(3))
        warehouse.add(LEFT, spark.range(1))
    assert collect_rows(warehouse.rows(LEFT)) == [(0,)]


def test_mart_rerun_overwrites_only_matching_date_partitions(spark, warehouse):
    ddl = "metric_date date, row_count bigint"
    publish.overwrite_date_partitions(
        warehouse,
        "mart",
        make_df(spark, ddl, [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3)]),
    )
    mart_df = publish.overwrite_date_partitions(
        warehouse, "mart", make_df(spark, ddl, [(TUESDAY, 9)])
    )
    assert collect_rows(mart_df) == [(MONDAY, 1), (TUESDAY, 9)]


def test_insert_if_absent_skips_existing_keys(spark, warehouse):
    publish.insert_if_absent(warehouse, "history", spark.range(2), ["id"])
    assert collect_values(
        publish.insert_if_absent(warehouse, "history", spark.range(3), ["id"]), "id"
    ) == [0, 1, 2]


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in session.write_scratch(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
