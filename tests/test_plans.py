"""Tests for the physical plan properties that determine how jobs scale."""

from __future__ import annotations

import re

import pytest

from tests.samples import (
    CONTRACT,
    SETTINGS,
    timestamp_at,
    order,
    orders,
    collect_values,
)
from tidegate.operators import (
    audits,
    lineage,
    order_profile,
    payloads,
    records,
    staging,
    windows,
)
from tidegate.plans.backfill import backfill
from tidegate.plans.ingest import ingest_source, ingest_sources
from tidegate.queries import profiles, quality
from tidegate.queries.workspace import get_orders_as_of
from tidegate.sources.export import Export
from tidegate.sources.warehouse import Table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def export(spark, export_folder) -> Export:
    return Export(spark, export_folder)


def test_window_filter_is_pushed_down(export, plan_of):
    window_df = windows.scan_window(
        export.orders, export.contract, timestamp_at(0), timestamp_at(60)
    )
    [pushed_filters] = re.findall(
        "PushedFilters: (.*)",
        plan_of(records.validate_rows(window_df, export.contract)),
    )
    assert "GreaterThanOrEqual(synced_at,2026-03-08T00:00:00.0000000)" in pushed_filters
    assert "LessThanOrEqual(synced_at,2026-03-08T01:00:00.0000009)" in pushed_filters


@pytest.mark.parametrize(
    "ingest",
    [
        lambda store, df: ingest_source(store, df, CONTRACT, "shop", SETTINGS),
        lambda store, df: ingest_sources(store, df, CONTRACT, SETTINGS),
    ],
    ids=["one source", "many sources"],
)
def test_default_ingestion_scans_window_and_files_with_malformed_timestamps(
    spark, store, tmp_path, plan_of, monkeypatch, ingest
):
    rows_by_dir = {
        "old": [order(minutes=-9)],
        "new": [order()],
        "bad": [order(synced_at="unknown")],
    }
    for name, rows in rows_by_dir.items():
        orders(spark, *rows).write.parquet(f"{tmp_path}/source/{name}")
    plans, original_in_order = [], lineage.in_order
    monkeypatch.setattr(
        lineage,
        "in_order",
        lambda df, by: plans.append(plan_of(df)) or original_in_order(df, by),
    )
    ingest(store, spark.read.parquet(f"{tmp_path}/source/*"))

    [plan] = plans
    window_filters, _ = re.findall(r"PushedFilters: .*\(synced_at.*", plan)
    assert "GreaterThanOrEqual(synced_at,2026-03-08T00:00:00.0000000)" in window_filters
    assert "LessThanOrEqual(synced_at,2026-03-08T00:05:00.0000009)" in window_filters
    assert re.findall(r"file_path.* = \S*/source/(\w+)/", plan) == ["bad"]
    assert (store.raw().count(), collect_values(store.rejects(), "defect")) == (
        1,
        ["synced_at"],
    )


def test_as_of_filter_is_pushed_down(export, plan_of):
    plan = plan_of(get_orders_as_of(export.orders, timestamp_at(0)))
    assert "LessThan(synced_at,2026-03-08T00:00:00.000000)" in plan


def test_batch_shuffles_full_records_twice(spark, store, plan_of, monkeypatch):
    ingest_source(
        store, orders(spark, order("k0", 1), order("k1", 2)), CONTRACT, "shop", SETTINGS
    )
    written_dfs, original_conform = [], Table.conform
    monkeypatch.setattr(
        Table,
        "conform",
        lambda table, df: written_dfs.append(df) or original_conform(table, df),
    )
    daily_orders = [order("k1", 2 + 1440 * day) for day in range(9)]
    ingest_source(store, orders(spark, *daily_orders), CONTRACT, "shop", SETTINGS)
    exchanges = re.findall(r"\) Exchange\nInput .*", "".join(map(plan_of, written_dfs)))
    assert [
        column
        for exchange in exchanges
        for column in re.findall(r"(\w+_record)#", exchange)
    ] == ["source_record"] * 2


def test_backfill_packs_records_before_window_join(
    spark, store, tmp_path, plan_of, monkeypatch
):
    orders(spark, order()).write.parquet(f"{tmp_path}/source")
    plans, original_in_order = [], lineage.in_order
    monkeypatch.setattr(
        lineage,
        "in_order",
        lambda df, by: plans.append(plan_of(df)) or original_in_order(df, by),
    )
    backfill(store, spark.read.parquet(f"{tmp_path}/source"), CONTRACT, "shop")
    [plan] = plans
    [joined_columns] = re.findall(r"Join condition: .*\n\n.*\n.*\nInput (.*)", plan)
    assert "source_record#" in joined_columns and "price#" not in joined_columns


def test_small_batch_has_bounded_job_count(spark, store, count_jobs):
    orders_df = orders(spark, order("k1"), order("k2"))
    assert (
        count_jobs(lambda: ingest_source(store, orders_df, CONTRACT, "shop", SETTINGS))
        <= 21
    )


def test_stored_hashes_are_never_broadcast(export, plan_of):
    tables = export.runs, export.raw, export.staged
    for df in (
        audits.find_backfill_windows(export.orders, *tables, export.contract),
        staging.plan_upserts(
            staging.get_observations(export.raw, export.runs.limit(9)), export.staged
        ),
        staging.count_new_contents_by_batch(export.raw, export.staged),
    ):
        assert not re.search(r"BroadcastExchange\nInput .*source_row_hash", plan_of(df))


def test_payload_is_parsed_once_without_python_udfs(export, plan_of):
    plan = plan_of(payloads.filter_valid_payloads(export.feed, export.contract))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_row_is_hashed_once(export, plan_of):
    assert (
        plan_of(records.count_rows_by_content(export.orders, export.contract)).count(
            "sha2("
        )
        == 1
    )


def test_full_profile_uses_two_scans(export, plan_of):
    assert (
        plan_of(order_profile.build_full_profile(export.orders)).count(") Scan parquet")
        == 2
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "job", [quality.identifier_collisions, quality.duplicate_classes]
)
def test_collision_detection_is_lazy_and_prunes_nested_columns(
    export, export_folder, spark, plan_of, count_jobs, monkeypatch, job
):
    monkeypatch.setattr(quality, "Export", lambda *_: export)
    plan = plan_of(job(spark, export_folder))
    assert set(re.findall(r"_record:struct<(.*?)>", plan)) == {"pkid:string"}
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert count_jobs(lambda: job(spark, export_folder)) == 0


def test_review_sample_applies_rank_limit_before_shuffle(spark, export_folder, plan_of):
    plan = plan_of(profiles.review_sample(spark, export_folder))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_collision_rule_aggregates_before_shuffle(spark, export_folder, plan_of):
    plan = plan_of(quality.identifier_collisions(spark, export_folder))
    assert not re.search(r"\) Exchange\nInput .*source_row_hash", plan)
