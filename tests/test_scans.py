"""Tests for window scans of a large file-based table, simulated with few rows and low limits."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.samples import (
    CONTRACT,
    SETTINGS,
    timestamp_at,
    order,
    orders,
    collect_values,
)
from tidegate.plans.ingest import ingest_source

CORES, FILES, ROWS_PER_FILE = 4, 16, 40


def rows_per_partition(df) -> list[int]:
    return collect_values(df.groupBy(spark_partition_id()).count(), "count")


def keys(first: int, last: int) -> list[str]:
    return sorted(f"k{index}" for index in range(first, last + 1))


def test_parquet_statistics_are_written_only_outside_record_structs(spark, store):
    ingest_source(store, orders(spark, order()), CONTRACT, "shop", SETTINGS)
    for table in (store.extract_table, store.raw_table, store.staging_table):
        footers = (
            pq.read_metadata(urlparse(path).path)
            for path in store.rows(table).inputFiles()
        )
        [row_group] = [footer.row_group(0) for footer in footers if footer.num_rows]
        for column in map(row_group.column, range(row_group.num_columns)):
            assert column.is_stats_set == ("_record." not in column.path_in_schema)
