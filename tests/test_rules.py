"""Tests for quality rule boundary conditions, result persistence and downstream marts."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.samples import (
    timestamp_at,
    make_df,
    collect_rows,
    make_run,
    runs,
    collect_values,
)
from tidegate.errors import InvalidResultError
from tidegate.operators import duplicates, marts, rules
from tidegate.plans.backlog import append_results
from tidegate.sources.store import RULE_RESULTS_TABLE


def make_raw_df(spark, *rows: tuple[str, str | None, str]):
    """Build a raw DataFrame from (batch_id, pkid, row_hash) tuples, numbered in input order."""
    return make_df(
        spark,
        "ingestion_id bigint, source_row_number bigint, batch_id string,"
        " source_record struct<pkid: string>, source_row_hash string",
        [
            (n, n, batch_id, {"pkid": pkid}, row_hash)
            for n, (batch_id, pkid, row_hash) in enumerate(rows)
        ],
    )


def make_staged_df(spark, *rows: tuple[str, str]):
    ddl = "standardized_record struct<pkid: string>, source_row_hash string"
    return make_df(spark, ddl, [({"pkid": pkid}, row_hash) for pkid, row_hash in rows])


def test_freshness_threshold_is_inclusive(spark):
    lag_minutes = {"a": -5, "b": 1440, "c": 1440.5, "d": 1 / 3}
    runs_df = runs(
        spark,
        make_run("no window"),
        *(
            make_run(batch_id, lag, extraction_end_synced_at=timestamp_at(0))
            for batch_id, lag in lag_minutes.items()
        ),
    )
    results_df = rules.evaluate_rules(runs_df, [rules.check_source_freshness()])
    assert collect_rows(
        results_df, "batch_id", "status", "observed_value", "affected_row_count"
    ) == [
        ("a", "passed", -5, 0),
        ("b", "passed", 1440, 0),
        ("c", "failed", Decimal("1440.5"), 1),
        ("d", "passed", Decimal("0.3333333333"), 0),
    ]


def test_window_check_is_inclusive_and_ignores_null_comparisons(spark):
    runs_df = runs(
        spark,
        make_run(
            "closed",
            overlap_start_synced_at=timestamp_at(1),
            extraction_end_synced_at=timestamp_at(2),
        ),
        make_run("open", extraction_end_synced_at=timestamp_at(2)),
        make_run("without rows"),
    )
    rows = [
        (batch_id, synced_at)
        for batch_id in ("closed", "open", "unknown")
        for synced_at in (
            timestamp_at(0),
            timestamp_at(1),
            timestamp_at(2),
            timestamp_at(3),
            None,
        )
    ]
    counts_df = rules.with_row_counts(
        runs_df, make_df(spark, "batch_id string, synced_at timestamp", rows)
    )
    results_df = rules.evaluate_rules(counts_df, [rules.check_window_violations()])
    assert collect_rows(results_df, "batch_id", "affected_row_count") == [
        ("closed", 2),
        ("open", 1),
        ("without rows", 0),
    ]


def test_reconciliation_difference_is_signed_and_null_counts_are_blocking(spark):
    counts_df = make_df(
        spark,
        "batch_id string, extracted_count bigint, duplicate_count bigint",
        [("a", 3, 1), ("b", 5, None), ("c", 1, 0), ("d", None, 0)],
    ).withColumns(
        {"raw_count": lit(1), "reject_count": lit(1), "outside_count": lit(0)}
    )
    results_df = rules.evaluate_rules(counts_df, [rules.check_row_reconciliation()])
    assert collect_rows(
        results_df, "batch_id", "status", "observed_value", "affected_row_count"
    ) == [
        ("a", "passed", 0, 0),
        ("b", "failed", 3, 3),
        ("c", "failed", -1, 1),
    ]
    assert (
        json.loads(collect_rows(results_df, "batch_id", "details")[0][1])[
            "accounted_count"
        ]
        == 3
    )
    assert collect_values(
        rules.evaluate_rules(counts_df, [rules.blocking_result()]), "batch_id"
    ) == ["b", "c", "d"]


@pytest.mark.usefixtures("at_scale")
def test_collisions_are_counted_as_of_each_run(spark):
    runs_df = runs(spark, make_run("a", 1), make_run("b", 2), make_run("c", 2))
    raw_df = make_raw_df(
        spark,
        ("a", "copied", "h1"),
        ("a", "copied", "h1"),
        ("a", "later", "h2"),
        ("b", "staged", "h3"),
        ("b", "later", "h2"),
        ("b", None, "h4"),
        ("b", None, "h5"),
        ("c", "later", "h6"),
        ("c", "staged", "h0"),
        ("failed", "copied", "h7"),
    )
    staged_df = make_staged_df(spark, ("staged", "h0"))
    assert collect_rows(
        duplicates.count_collisions(runs_df, raw_df, staged_df, "pkid")
    ) == [("b", 1), ("c", 2)]
    classified_rows = collect_rows(
        duplicates.classify_duplicates(raw_df, runs_df, staged_df, "pkid")
    )
    assert [row[2:] for row in classified_rows] == [
        ("new", False),
        ("exact_duplicate", False),
        ("new", True),
        ("new", True),
        ("reingested", True),
        ("new", False),
        ("new", False),
        ("new", True),
        ("reingested", True),
    ]


QUALITY_RESULT = {
    "batch_id": "a",
    "rule_code": "rule",
    "severity": "info",
    "status": "passed",
    "affected_row_count": 0,
}


def test_append_results_skips_existing_results(spark, store):
    for status in ("passed", "failed"):
        append_results(
            store,
            make_df(
                spark, RULE_RESULTS_TABLE.ddl, [QUALITY_RESULT | {"status": status}]
            ),
        )
    assert collect_values(store.rows(RULE_RESULTS_TABLE), "status") == ["passed"]


@pytest.mark.parametrize(
    "flaw",
    [
        {"rule_code": " "},
        {"severity": "WARNING"},
        {"status": None},
        {"affected_row_count": -1},
    ],
)
def test_one_invalid_result_aborts_entire_append(spark, store, flaw):
    with pytest.raises(InvalidResultError):
        append_results(
            store,
            make_df(
                spark,
                RULE_RESULTS_TABLE.ddl,
                [QUALITY_RESULT, QUALITY_RESULT | {"batch_id": "b"} | flaw],
            ),
        )
    assert store.results().isEmpty()


def test_health_report_aggregates_daily_metrics(spark):
    runs_df = runs(
        spark,
        make_run(
            "a",
            60,
            committed_watermark=timestamp_at(60),
            extracted_count=10,
            loaded_count=8,
            rejected_count=0,
        ),
        make_run(
            "b", 120, "failed", extracted_count=2, loaded_count=1, rejected_count=1
        ),
        make_run("c", 180, "running"),
        make_run("last week", -7 * 1440),
        make_run("tomorrow", 1440),
    )
    results_df = make_df(
        spark,
        "batch_id string, severity string, status string",
        [
            ("a", "warning", "failed"),
            ("a", "error", "passed"),
            ("a", "info", "failed"),
            ("b", "error", "failed"),
        ],
    )
    schema_hashes = [("a", "f" * 64), ("b", "a" * 64), ("b", "b" * 64)]
    snapshots_df = make_df(spark, "batch_id string, schema_hash string", schema_hashes)
    report_df = marts.build_health_report(
        runs_df, results_df, snapshots_df, "shop", 7, date(2026, 3, 8)
    )
    assert [row.metric_date for row in report_df.collect()] == [
        date(2026, 3, 9),
        date(2026, 3, 8),
    ]
    assert collect_rows(report_df)[0] == (
        date(2026, 3, 8),
        "shop",
        3,
        1,
        1,
        12,
        9,
        1,
        3,
        1,
        1,
        timestamp_at(60),
        "b" * 64,
    )


@pytest.mark.parametrize(("source_name", "days"), [("shop", 0), (" ", 7)])
def test_health_report_rejects_blank_source_or_zero_days(spark, source_name, days):
    with pytest.raises(ValueError):
        marts.build_health_report(*[runs(spark)] * 3, source_name, days)
