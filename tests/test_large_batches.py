"""Tests for batches too large for one task, simulated with small datasets and low size limits."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    NFC_TEXT,
    CONTRACT,
    NFD_TEXT,
    SETTINGS,
    timestamp_at,
    order,
    orders,
    collect_rows,
    collect_values,
)
from tidegate import session
from tidegate.operators import staging
from tidegate.plans import landing
from tidegate.plans.ingest import ingest_sources

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "RECORDS_PER_TASK", 50)


def rows_per_file(df) -> list[int]:
    return [pq.read_metadata(urlparse(path).path).num_rows for path in df.inputFiles()]


@pytest.mark.usefixtures("small_tasks")
def test_large_batch_is_numbered_and_appended_across_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(session, "RECORD_SCAN_BYTES", 64 * 1024)
    source_df = orders(spark, *(order(minutes=i % 7) for i in range(2000)))
    landing.append_raw(store, source_df, CONTRACT, "batch", timestamp_at(60))
    for table in (store.extract_table, store.raw_table):
        assert max(rows_per_file(store.rows(table))) <= 100
    assert collect_values(store.raw(), "source_row_number") == [*range(1, 2001)]


@pytest.mark.parametrize(
    ("chosen", "used"), [(None, "33554432"), ("1g", "33554432"), ("1m", "1m")]
)
def test_record_scans_caps_partition_bytes_and_restores_config(spark, chosen, used):
    isolated_spark = spark.newSession()
    if chosen:
        isolated_spark.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
    with pytest.raises(OSError), session.record_scans(isolated_spark):
        assert isolated_spark.conf.get(MAX_PARTITION_BYTES_KEY) == used
        raise OSError
    assert isolated_spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == chosen


@pytest.mark.usefixtures("small_tasks")
def test_staging_shuffles_only_duplicate_records(spark, store, monkeypatch):
    shuffled_dfs = []
    original_with_records = staging.with_records
    monkeypatch.setattr(
        staging,
        "with_records",
        lambda *args: shuffled_dfs.append(args[1]) or original_with_records(*args),
    )
    rows = [
        order(f"k{n}", 20 * n, connection_id="ab"[n % 2])
        for n in (*range(200), 7, 8, 8)
    ]
    ingest_sources(store, orders(spark, *rows), CONTRACT, SETTINGS)
    [raw_df] = shuffled_dfs
    assert collect_values(raw_df, "source_record.pkid") == [
        "k7",
        "k7",
        "k8",
        "k8",
        "k8",
    ]
    assert store.staging().count() == 200


@pytest.mark.usefixtures("small_tasks")
def test_staging_matches_full_rebuild_despite_false_positive_duplicates(
    spark, store, monkeypatch
):
    monkeypatch.setattr(staging, "MARK_WORDS", 1)
    for key_count, note in ((100, NFC_TEXT), (200, NFD_TEXT)):
        rows = [
            order(f"k{n}", 1300 + n, note=note)
            for n in (*range(key_count), *range(0, key_count, 9))
        ]
        ingest_sources(store, orders(spark, *rows), CONTRACT, SETTINGS)
    rebuilt_df = staging.merge(store.raw(), store.runs())
    staged_df = store.staging()
    assert collect_rows(staged_df, *rebuilt_df.columns) == collect_rows(rebuilt_df)
    assert staged_df.filter("first_seen_batch_id != last_seen_batch_id").count() == 11


@pytest.mark.usefixtures("small_tasks")
def test_all_duplicate_batch_increases_merge_parallelism(spark, store):
    rows = [order(f"k{i}") for i in range(1000)] * 2
    ingest_sources(store, orders(spark, *rows), CONTRACT, SETTINGS)
    row_counts = rows_per_file(store.staging())
    assert sum(row_counts) == 1000 and len(
        row_counts
    ) > 2 * session.get_shuffle_partitions(spark)
