"""Check ledger analyses against reference SQL on random tied, nested and adjacent runs."""

from __future__ import annotations

import random

import pytest

from tests.comparison import assert_matches_sql
from tests.samples import (
    SETTINGS,
    timestamp_at,
    make_df,
    order,
    orders,
    collect_rows,
    make_run,
    runs,
    collect_values,
)
from tidegate.operators import audits, windows
from tidegate.plans import migrations
from tidegate.queries import audits as audit_jobs
from tidegate.queries import marts
from tidegate.queries.sql import load_statement
from tidegate.sources.store import RUNS_TABLE


@pytest.fixture(scope="module")
def tangled_export(spark, tmp_path_factory) -> str:
    rng = random.Random(7)
    export_path = tmp_path_factory.mktemp("tangled")

    def make_nullable_timestamp(minutes: int):
        return timestamp_at(minutes) if rng.random() < 0.9 else None

    run_rows = []
    for i in range(300):
        start_minute = 30 * rng.randrange(500)
        run_rows.append(
            make_run(
                f"b{i}",
                start_minute,
                rng.choice(["succeeded", "succeeded", "failed", "running", "odd"]),
                source_name=rng.choice(["shop", "shop", "shop", "other"]),
                extraction_ended_at=make_nullable_timestamp(
                    start_minute + 30 * rng.randrange(-1, 9)
                ),
                overlap_start_synced_at=make_nullable_timestamp(start_minute),
                extraction_end_synced_at=make_nullable_timestamp(
                    start_minute + 30 * rng.randrange(-1, 6)
                ),
                committed_watermark=make_nullable_timestamp(rng.randrange(9000)),
            )
        )
    runs(spark, *run_rows).write.parquet(str(export_path / "ingest_runs.parquet"))
    order_rows = [order(minutes=15 * rng.randrange(-9, 1100)) for _ in range(900)]
    orders(spark, *order_rows, order(synced_at=None)).write.parquet(
        str(export_path / "market_orders.parquet")
    )
    return str(export_path)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "job",
    [
        audit_jobs.concurrent_runs,
        audit_jobs.failure_episodes,
        audit_jobs.window_coverage_gaps,
        marts.rolling_source_reliability,
    ],
)
def test_sweep_line_jobs_match_brute_force_sql(spark, tangled_export, job):
    assert_matches_sql(
        job(spark, tangled_export), load_statement(job.__name__), tangled_export
    )


def test_windows_start_from_max_successful_watermark(spark):
    runs_df = runs(
        spark,
        make_run("a", 0, committed_watermark=timestamp_at(600)),
        make_run("b", 1, committed_watermark=timestamp_at(500)),
        make_run("c", 2, "failed", committed_watermark=timestamp_at(900)),
        make_run("d", source_name="ahead", committed_watermark=timestamp_at(41)),
        make_run("e", source_name="level", committed_watermark=timestamp_at(40)),
        make_run("f", source_name="gone", status="failed"),
    )
    sync_times = [
        ("shop", timestamp_at(630)),
        ("shop", None),
        ("ahead", timestamp_at(30)),
        ("level", timestamp_at(30)),
        ("new", timestamp_at(1)),
    ]
    sync_times_df = make_df(
        spark, "source_name string, synced_at timestamp", sync_times
    )
    plan_df = windows.plan_windows(sync_times_df, runs_df, SETTINGS)
    assert collect_rows(
        plan_df, "source_name", "window_start", "window_end", "verdict"
    ) == [
        ("ahead", timestamp_at(31), timestamp_at(30), "reversed_window"),
        ("gone", timestamp_at(0), None, "empty_source"),
        ("level", timestamp_at(30), timestamp_at(30), "incremental"),
        ("new", timestamp_at(0), timestamp_at(1), "first_run"),
        ("shop", timestamp_at(590), timestamp_at(630), "incremental"),
    ]


def test_detects_violation_of_each_ledger_invariant(spark):
    counts = {
        "extracted_count": 3,
        "loaded_count": 4,
        "duplicate_count": 0,
        "rejected_count": -1,
    }
    runs_df = runs(
        spark,
        make_run("clean", status="running"),
        make_run("a", status="Succeeded"),
        make_run("b", 5, "failed", extraction_ended_at=timestamp_at(4)),
        make_run("c", status="failed", **counts),
        make_run("d", status="failed", extracted_count=0),
        make_run("e", status="failed", committed_watermark=timestamp_at(0)),
        make_run("f"),
        make_run("g", status="running", hash_contract_version=0),
    )
    assert (
        collect_values(audits.check_ledger_invariants(runs_df), "violation_count")
        == [1] * 7
    )


def test_unversioned_ledger_is_migrated_and_published(spark, warehouse):
    legacy_runs_df = runs(spark, make_run("a", extracted_count=3)).drop(
        "hash_contract_version"
    )
    assert collect_rows(
        migrations.backfill_contract_version(warehouse, legacy_runs_df)
    ) == [("a", 1, True, True, True)]
    assert collect_rows(
        warehouse.latest(RUNS_TABLE), "extracted_count", "hash_contract_version"
    ) == [(3, 1)]


def test_ledger_with_invalid_version_is_not_published(spark, warehouse):
    report_df = migrations.backfill_contract_version(
        warehouse, runs(spark, make_run("a"), make_run("b", hash_contract_version=0))
    )
    assert collect_rows(report_df) == [
        ("a", 1, True, True, False),
        ("b", 0, False, False, False),
    ]
    assert warehouse.latest(RUNS_TABLE).isEmpty()
