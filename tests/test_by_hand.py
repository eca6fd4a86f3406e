"""Tests profiles, marts and audits on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tests.samples import (
    NFC_TEXT,
    CONTRACT,
    NFD_TEXT,
    ORDER_DDL,
    timestamp_at,
    make_df,
    order,
    orders,
    collect_rows,
    make_run,
    runs,
    timestamp_string_at,
)
from tidegate.operators import (
    arrivals,
    audits,
    drift,
    duplicates,
    ledger,
    marts,
    order_profile,
    profiling,
    rules,
    schemas,
    staging,
)
from tidegate.orders import AMOUNT_COLUMNS, DATETIME_COLUMNS
from tidegate.plans import publish
from tidegate.sources.store import (
    REJECTED_RECORDS_TABLE,
    RULE_RESULTS_TABLE,
    SCHEMA_SNAPSHOTS_TABLE,
)

MINUTES_PER_DAY = 1440
FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (8, 9, 10))
T1, T2, T3 = (timestamp_string_at(minutes) for minutes in (1, 2, 3))
ORDER_LINES_DDL = ", ".join(
    [f"{name} string" for name in ("pkid", "order_sn", "order_status", "item_sku")]
    + [f"{name} string" for name in DATETIME_COLUMNS]
    + ["quantity int", *(f"{name} decimal(18,2)" for name in AMOUNT_COLUMNS)]
)
ORDER_LINES = [
    {
        "pkid": "a",
        "order_sn": "x",
        "order_status": "PAID",
        "item_sku": "s",
        "quantity": 1,
    }
    | {
        "create_time": T1,
        "pay_time": T3,
        "shipped_time": T2,
        "update_time": T2,
        "synced_at": T2,
    }
    | {"original_price": Decimal("5.50"), "escrow_amount": Decimal(-2)},
    {
        "pkid": "a",
        "order_sn": "x",
        "order_status": "PAID",
        "item_sku": "",
        "quantity": 0,
    }
    | {"create_time": T3, "pay_time": T1, "update_time": T2, "synced_at": T2}
    | {"original_price": Decimal(-1), "commission_fee": Decimal(0)},
    {"pkid": "b", "order_sn": "x", "order_status": "<NULL>", "quantity": 7}
    | {
        "create_time": "soon",
        "shipped_time": T3,
        "completed_time": T1,
        "synced_at": T3,
    },
    {},
]


@pytest.fixture(scope="module")
def lines(spark):
    return make_df(spark, ORDER_LINES_DDL, ORDER_LINES)


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (order_profile.volume, [(4, 2, 1, 2, 1, 1, 2, T1, T3, T2, T3, 1)]),
        (order_profile.completeness, [(4, 1, 1, 1, 1, 1, 2, 1)]),
        (
            order_profile.ranges,
            [(0, 7, 1, -1, 5.5, 1, None, None, 0, 0, 0, 0, -2, -2, 1)],
        ),
        (order_profile.status, [("<NULL>", 1), ("<NULL>", 1), ("PAID", 2)]),
        (order_profile.lifecycle, [(1, 1, 1, 1)]),
        (order_profile.collisions, [("order_sn", 1, 3, 3), ("pkId", 1, 2, 2)]),
        (order_profile.watermark_density, [(2, 1, 2, 1.5)]),
    ],
)
def test_profile_section_matches_expected_standalone_and_in_full_profile(
    lines, profile, expected
):
    result = profile(lines)
    assert collect_rows(result) == expected
    has_subject = result.columns[0] in ("order_status", "identifier_name")
    section_df = order_profile.build_full_profile(lines).filter(
        col("section") == profile.__name__
    )
    assert sorted(
        (subject, metric, number if text is None else text)
        for _, subject, metric, number, text in collect_rows(section_df)
    ) == sorted(
        (row[0] if has_subject else "", metric, value)
        for row in expected
        for metric, value in list(zip(result.columns, row, strict=True))[has_subject:]
    )


def test_published_profile_includes_snapshot_metadata(lines, warehouse):
    published_df = publish.publish_source_profile(warehouse, lines, timestamp_at(9))
    metadata = collect_rows(
        published_df, "profiled_at", "total_rows", "max_synced_at", "query_version"
    )
    assert metadata == [(timestamp_at(9), 4, T3, 1)] * (49 + 3)


def test_batch_profiles_include_empty_batches(spark, lines):
    raw_df = lines.select(
        lit("full").alias("batch_id"), struct("*").alias("source_record")
    )
    assert collect_rows(
        order_profile.build_batch_profiles(
            runs(spark, make_run("full"), make_run("none", 1)), raw_df
        )
    ) == [
        ("full", timestamp_at(0), 1, 4, 2, 2, 2, 1, 1, timestamp_at(3)),
        ("none", timestamp_at(1), 1, 0, 0, 0, 0, 0, 0, None),
    ]


def test_column_profile(lines):
    assert collect_rows(
        profiling.profile_columns(lines.select("pkid", "item_sku", "cancel_time"))
    ) == [
        ("cancel_time", 4, 0, 0, 0, 0),
        ("item_sku", 2, 1, 2, 2, 1),
        ("pkid", 1, 0, 2, 1, 2),
    ]


def test_daily_status_distribution_and_category_drift(spark):
    rows = [
        (FIRST, "A"),
        (FIRST, "A"),
        (FIRST, "A"),
        (FIRST, None),
        (SECOND, "B"),
        (THIRD, "A"),
    ]
    df = make_df(spark, "metric_date date, status string", rows).withColumn(
        "shop", lit("s")
    )
    assert collect_rows(marts.build_daily_distribution(df, "status")) == [
        (FIRST, "<NULL>", 1, 0.25),
        (FIRST, "A", 3, 0.75),
        (SECOND, "B", 1, 1),
        (THIRD, "A", 1, 1),
    ]
    assert collect_rows(drift.detect_category_drift(df, "shop", "status")) == [
        ("s", SECOND, "A", "disappeared", 3),
        ("s", SECOND, "B", "new", 1),
        ("s", THIRD, "A", "returned", 1),
        ("s", THIRD, "B", "disappeared", 1),
    ]


def test_tied_skus_have_same_rank(spark):
    sales = [
        ("a", "m", "CANCELLED"),
        ("a", "n", "PAID"),
        ("b", "m", None),
        ("b", "m", "PAID"),
    ]
    rows = [(FIRST, *row) for row in (*sales, ("c", None, "PAID"), (None, "m", "PAID"))]
    ddl = "metric_date date, item_sku string, model_sku string, order_status string"
    assert collect_rows(
        marts.build_sku_activity(
            make_df(spark, ddl, [*rows, (SECOND, "c", "m", "PAID")])
        )
    ) == [
        (FIRST, "a", 2, 1, 2, 1),
        (FIRST, "b", 2, 0, 1, 1),
        (FIRST, "c", 1, 0, 0, 3),
        (SECOND, "c", 1, 0, 1, 1),
    ]


def test_daily_freshness_uses_latest_result_per_batch(spark):
    freshness_rule = rules.SOURCE_FRESHNESS
    results = make_df(
        spark,
        "result_id long, batch_id string, rule_code string, status string, observed_value long",
        [
            (1, "a", freshness_rule, "failed", 9999),
            (2, "a", freshness_rule, "passed", 100),
            (3, "b", freshness_rule, "failed", 2000),
            (4, "b", rules.EXACT_DUPLICATES, "failed", 1),
            (5, "unknown", freshness_rule, "passed", 1),
        ],
    )
    mart = marts.build_daily_freshness(
        results,
        runs(
            spark,
            make_run("a"),
            make_run("b", MINUTES_PER_DAY - 1),
            make_run("c", MINUTES_PER_DAY),
        ),
    )
    assert collect_rows(mart) == [(FIRST, "shop", 2, 1, 100, 2000, 1050)]


def test_longer_overlap_misses_fewer_late_records(spark):
    deliveries = [
        ("a", "h1", 30),
        ("a", "h2", 25),
        ("a", "h3", 10),
        ("a", "h3", 10),
        ("b", "h4", 1),
    ]
    valid_df = make_df(
        spark,
        "delivery_id long, received_at timestamp, source_name string, source_row_hash string,"
        " synced_at timestamp",
        [
            (n, timestamp_at(60 + n), source, row_hash, timestamp_at(minute))
            for n, (source, row_hash, minute) in enumerate(deliveries)
        ],
    )
    losses = arrivals.compute_overlap_losses(valid_df, [0, 5, 20])
    assert collect_rows(losses) == [(0, 4, 2, 1), (5, 4, 1, 1), (20, 4, 0, 0)]


def test_counts_field_differences_for_duplicate_keys(spark):
    rows = [
        *(order("sync", minutes) for minutes in (1, 2)),
        *(order("both", minutes, quantity=minutes) for minutes in (1, 2)),
        *(order("null", note=note) for note in (None, "")),
        *(order("same", note=note) for note in (NFC_TEXT, NFD_TEXT)),
        order("same", pay_time="invalid"),
    ]
    differences = duplicates.count_field_differences(orders(spark, *rows), CONTRACT)
    assert [row for row in collect_rows(differences) if row[1]] == [
        ("note", 1, 1, 3),
        ("quantity", 1, 0, 3),
        ("synced_at", 2, 1, 3),
    ]


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    rows = [
        (row_hash, {"kind": kind})
        for row_hash, kind in zip("dcba", ["x", "x", "x", None], strict=True)
    ]
    staged_df = make_df(
        spark, "source_row_hash string, standardized_record struct<kind: string>", rows
    )
    sample = staging.stratified_sample(staged_df, ["kind"], 2)
    assert collect_rows(sample) == [
        ("a", None, 1, 1),
        ("b", "x", 1, 3),
        ("c", "x", 2, 3),
    ]


def test_file_schemas_are_validated_by_column_position(spark):
    mismatched_ddl = ORDER_DDL.replace("decimal(18,2)", "decimal(18,3)")
    ddls = {
        "same": ORDER_DDL,
        "long": f"{mismatched_ddl}, x int",
        "short": ORDER_DDL.rpartition(",")[0],
    }
    file_schemas = {name: StructType.fromDDL(ddl) for name, ddl in ddls.items()}
    results = collect_rows(schemas.check_file_schemas(spark, file_schemas, CONTRACT))
    assert len(results) == 7 + 8 + 7
    assert [row[:4] for row in results if not row[4]] == [
        ("long", 4, "price", "decimal(18,3)"),
        ("long", 8, "x", "int"),
        ("short", 7, None, None),
    ]


def test_runs_overlap_only_while_both_are_active(spark):
    history = runs(
        spark,
        make_run("open", 0, "running"),
        make_run("inside", 10, extraction_ended_at=timestamp_at(20)),
        make_run("across", 20, extraction_ended_at=timestamp_at(100)),
        make_run("after", 100, extraction_ended_at=timestamp_at(110)),
        make_run("elsewhere", 10, source_name="other"),
    )
    assert collect_rows(ledger.find_concurrent_runs(history)) == [
        ("open", "across", "shop", timestamp_at(20), timestamp_at(90)),
        ("open", "inside", "shop", timestamp_at(10), timestamp_at(20)),
    ]


def test_failure_streak_ends_at_next_successful_run(spark):
    statuses = [
        "succeeded",
        "failed",
        "running",
        "failed",
        "failed",
        "succeeded",
        "failed",
    ]
    history = runs(
        spark, *(make_run(f"r{n}", n, status) for n, status in enumerate(statuses))
    )
    assert collect_rows(ledger.find_failure_streaks(history)) == [
        ("r1", "shop", timestamp_at(1), 4, True, timestamp_at(5)),
        ("r6", "shop", timestamp_at(6), 1, False, None),
    ]


def test_coverage_gap_between_successful_windows_excludes_endpoints(spark):
    windows = [
        (0, 30, "succeeded"),
        (5, 10, "succeeded"),
        (30, 50, "failed"),
        (50, 60, "succeeded"),
    ]
    history = [
        make_run(
            str(start),
            0,
            status,
            **{
                ledger.WINDOW_START: timestamp_at(start),
                ledger.WINDOW_END: timestamp_at(end),
            },
        )
        for start, end, status in windows
    ]
    sync_times = [
        ("shop", timestamp_at(minutes)) for minutes in (20, 30, 31, 31, 49, 50, 99)
    ] + [("x", timestamp_at(40))]
    synced_df = make_df(spark, "source_name string, synced_at timestamp", sync_times)
    gaps = ledger.find_coverage_gaps(runs(spark, *history), synced_df)
    assert collect_rows(gaps) == [("shop", timestamp_at(30), timestamp_at(50), 3)]


def test_rolling_reliability_counts_days_without_successful_run(spark):
    history = [
        make_run("a", committed_watermark=timestamp_at(-5)),
        make_run("b", 1, "failed"),
        make_run("c", 7 * MINUTES_PER_DAY, "x"),
    ]
    rolling_metrics = [
        row[2:]
        for row in collect_rows(
            ledger.compute_rolling_reliability(runs(spark, *history))
        )
    ]
    assert rolling_metrics == [
        *((2, 1, missed_days, timestamp_at(-5)) for missed_days in range(7)),
        (1, 0, 7, timestamp_at(-5)),
    ]


def test_audits_detect_all_injected_violations(spark, store):
    valid_hash = "a" * 64
    base_row = {
        "batch_id": "known",
        "source_row_number": 1,
        "source_row_hash": valid_hash,
    }
    invalid_row = {
        "batch_id": "lost",
        "source_row_number": 0,
        "source_row_hash": valid_hash.upper(),
    }
    raw_row = base_row | {"synced_at": timestamp_at(0), "observed_at": timestamp_at(0)}
    staged_row = {
        "first_seen_batch_id": "known",
        "last_seen_batch_id": "lost",
        "source_row_hash": "x",
    }
    rule_result = {
        "batch_id": "lost",
        "rule_code": "r",
        "severity": "fatal",
        "status": "skipped",
    }
    snapshot = {
        "batch_id": "known",
        "source_table": "t",
        "schema_hash": "",
        "column_count": 0,
    }
    rows_by_table = {
        store.raw_table: [raw_row, raw_row, raw_row, invalid_row],
        store.staging_table: [
            staged_row
            | {"first_seen_at": timestamp_at(1), "last_seen_at": timestamp_at(0)}
        ],
        REJECTED_RECORDS_TABLE: [
            base_row | {"reason": "r", "source_row_hash": None},
            invalid_row,
            invalid_row,
        ],
        RULE_RESULTS_TABLE: [
            rule_result | {"affected_row_count": -1},
            rule_result | {"batch_id": "gone"},
        ],
        SCHEMA_SNAPSHOTS_TABLE: [
            snapshot,
            snapshot | {"source_table": "u", "schema_hash": valid_hash},
        ],
    }
    tables = {
        table.name: make_df(spark, table.ddl, rows)
        for table, rows in rows_by_table.items()
    }
    tables["ingest_runs"] = runs(spark, make_run("known"))

    assert [row[1:] for row in collect_rows(audits.row_constraints(tables))] == [
        *[("hash_format", 1), ("not_null", 1), ("positive_row_number", 1)],
        *[("hash_format", 2), ("not_null", 2), ("positive_row_number", 2)],
        *[
            ("known_severity", 2),
            ("known_status", 2),
            ("nonnegative_affected", 1),
            ("not_null", 2),
        ],
        *[("hash_format", 1), ("positive_column_count", 2)],
        *[("hash_format", 1), ("seen_order", 1)],
    ]
    assert [row for row in collect_rows(audits.unique_keys(tables)) if row[1]] == [
        ("raw_observations", 1, 2),
        ("rejected_records", 1, 1),
    ]
    assert [row for row in collect_rows(audits.orphan_rows(tables)) if row[2]] == [
        ("raw_observations", "batch_id", 1, 1),
        ("rejected_records", "batch_id", 2, 1),
        ("rule_results", "batch_id", 2, 2),
        ("staged_records", "last_seen_batch_id", 1, 1),
    ]
