"""End-to-end ingestion tests covering publishing, failure handling and reruns."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, lit

from tests.samples import (
    NFC_TEXT,
    CONTRACT,
    NFD_TEXT,
    SETTINGS,
    timestamp_at,
    fingerprint,
    make_df,
    listing,
    make_source_columns_df,
    order,
    orders,
    collect_rows,
    make_run,
    runs,
    timestamp_string_at,
    collect_values,
)
from tidegate import errors
from tidegate.logs import SAFE_FIELDS
from tidegate.operators import audits, lineage, staging, windows
from tidegate.operators.records import RejectRule
from tidegate.plans import backlog, cycle, landing
from tidegate.plans.backfill import backfill
from tidegate.plans.ingest import ingest_source, ingest_sources, ingest_windows
from tidegate.plans.loader import LoadSummary
from tidegate.sources.store import RUNS_TABLE, Store

MINUTES_PER_DAY = 1440


def run_ingest(
    store, source_df, batch_id="one", minutes=60, settings=SETTINGS, **options
) -> LoadSummary:
    return ingest_source(
        store,
        source_df,
        CONTRACT,
        "shop",
        settings,
        batch_id=batch_id,
        clock=lambda: timestamp_at(minutes),
        **options,
    )


def assert_nothing_published(store: Store) -> None:
    assert [df.count() for df in (store.raw(), store.rejects(), store.staging())] == [
        0,
        0,
        0,
    ]
    assert set(collect_values(store.runs(), "committed_watermark")) == {None}


def assert_audits_pass(store: Store) -> None:
    tables = store.tables()
    audit_dfs = [
        audit(tables)
        for audit in (audits.row_constraints, audits.unique_keys, audits.orphan_rows)
    ]
    for audit_df in (*audit_dfs, audits.check_ledger_invariants(store.runs())):
        assert set(collect_values(audit_df, "violation_count")) == {0}


def test_first_batch_is_loaded_quarantined_quality_checked_and_logged(
    spark, store, caplog
):
    rows = [
        order("k2", 7),
        order("k1", 5),
        order("k1", 5),
        order("k1", 6),
        order("k3", 6, pay_time="private text"),
        order("k4", synced_at="unknown"),
        order("k5", synced_at=None),
        order("k6", -1),
    ]
    with caplog.at_level(logging.INFO, "tidegate"):
        summary = run_ingest(store, orders(spark, *rows))
    assert summary == LoadSummary(
        1, 6, 4, 2, timestamp_at(7), None, "one", timestamp_at(0), timestamp_at(7)
    )

    numbered_rows = [(1, rows[1]), (2, rows[2]), (3, rows[3]), (5, rows[0])]
    assert collect_rows(store.raw(), "source_row_number", "source_row_hash") == [
        (row_number, fingerprint(row)) for row_number, row in numbered_rows
    ]
    assert collect_rows(store.rejects(), "source_row_number", "defect") == [
        (4, "pay_time"),
        (6, "synced_at"),
    ]
    assert store.staging().count() == 3
    assert collect_rows(store.results(), "rule_code", "status", "observed_value") == [
        ("batch_exact_duplicate_count", "failed", 1),
        ("batch_row_count_reconciliation", "passed", 0),
        ("batch_synced_at_window_violation_count", "passed", 0),
        ("masked_pkid_collision_count", "failed", 1),
        ("source_freshness_lag_minutes", "passed", 53),
    ]
    assert collect_rows(store.snapshots(), "batch_id", "column_count") == [("one", 7)]

    assert_audits_pass(store)
    assert audits.find_hash_mismatches(store.raw(), CONTRACT).isEmpty()

    log_entries = [json.loads(message) for message in caplog.messages]
    assert [entry["event"] for entry in log_entries] == [
        "schema_validated",
        "run_started",
        "extraction_completed",
        "records_processed",
        "quality_checks_completed",
        "run_succeeded",
    ]
    assert (
        log_entries[2]["extracted_count"],
        log_entries[-2]["quality_warning_count"],
    ) == (6, 2)
    assert all(
        set(entry) <= {*SAFE_FIELDS, "event", "level", "timestamp"}
        for entry in log_entries
    )


@pytest.mark.usefixtures("at_scale")
def test_overlap_is_reread_and_deduplicated_in_staging(spark, store):
    old_row = order("k1", 5)
    overlap_row = order("k2", MINUTES_PER_DAY + 20, note=NFC_TEXT)
    run_ingest(store, orders(spark, old_row, overlap_row), "one", MINUTES_PER_DAY + 30)
    untouched_files = {
        path for path in store.staging().inputFiles() if "2026-03-08" in path
    }
    late_row = order("k3", MINUTES_PER_DAY + 10)
    too_late_row = order("k4", MINUTES_PER_DAY + 9)
    colliding_row = order("k1", MINUTES_PER_DAY + 40)
    updated_df = orders(
        spark,
        old_row,
        overlap_row | {"note": NFD_TEXT},
        late_row,
        too_late_row,
        colliding_row,
    )
    assert run_ingest(store, updated_df, "two", MINUTES_PER_DAY + 50).loaded_count == 3

    staged_df = store.staging()
    lineage_columns = ["first_seen_batch_id", "last_seen_batch_id"]
    assert collect_rows(
        staged_df,
        "standardized_record.pkid",
        *lineage_columns,
        "standardized_record.note",
    ) == [
        ("k1", "one", "one", None),
        ("k1", "two", "two", None),
        ("k2", "one", "two", NFD_TEXT),
        ("k3", "two", "two", None),
    ]
    assert untouched_files and untouched_files < set(staged_df.inputFiles())
    rebuilt_df = staging.merge(store.raw(), store.runs())
    assert collect_rows(rebuilt_df) == collect_rows(staged_df, *rebuilt_df.columns)
    collisions_df = store.results().filter("rule_code = 'masked_pkid_collision_count'")
    assert collect_rows(collisions_df, "batch_id", "affected_row_count") == [
        ("one", 0),
        ("two", 1),
    ]
    missing_df = audits.count_missing_records(
        updated_df, store.runs(), store.raw(), staged_df, CONTRACT
    )
    assert collect_values(missing_df, "earliest_missing") == [
        None,
        timestamp_at(MINUTES_PER_DAY + 9),
    ]


def test_row_outside_window_blocks_publishing(spark, store, monkeypatch):
    monkeypatch.setattr(windows, "scan_window", lambda df, *_: df)
    with pytest.raises(errors.QualityGateError, match="window_violation"):
        run_ingest(
            store, orders(spark, order(minutes=-0.001), order(), order(pay_time=""))
        )
    assert_nothing_published(store)
    assert collect_rows(store.runs(), "status", "extracted_count") == [("failed", None)]
    assert collect_rows(store.results(), "status", "severity", "observed_value") == [
        ("failed", "error", 1)
    ]


def test_failed_batch_records_only_error_type_and_can_be_retried(
    spark, store, monkeypatch
):
    source_df = orders(spark, order(), order(pay_time=""))
    original_upsert = store.upsert_staging

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("made-up message that quotes the value 'k1'")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "upsert_staging", upsert_then_fail)
        run_ingest(store, source_df)
    assert_nothing_published(store)
    assert store.results().isEmpty()
    assert collect_rows(store.runs(), "status", "error_summary") == [
        ("failed", "OSError")
    ]

    retry_summary = run_ingest(store, source_df)
    assert run_ingest(store, orders(spark, order("k9", 30))) == retry_summary
    assert collect_rows(store.runs(), "status", "loaded_count") == [("succeeded", 1)]
    assert [df.count() for df in (store.raw(), store.rejects(), store.snapshots())] == [
        1,
        1,
        1,
    ]


def test_widened_column_or_empty_listing_raises_schema_drift(spark, store):
    widened_columns = listing()
    widened_columns[0]["character_maximum_length"] += 1
    for batch_id, columns in (("empty", []), ("widened", widened_columns)):
        with pytest.raises(errors.SchemaDriftError):
            run_ingest(
                store,
                orders(spark, order()),
                batch_id,
                listing=make_source_columns_df(spark, columns),
            )
    assert collect_rows(store.results(), "batch_id", "observed_value") == [
        ("empty", 7),
        ("widened", 1),
    ]


@pytest.mark.parametrize(
    ("rows", "error"),
    [
        ([], errors.EmptySourceError),
        ([order(synced_at="unknown")], errors.EmptySourceError),
        ([order(minutes=-1)], errors.ReversedWindowError),
    ],
)
def test_source_without_valid_window_fails_run(spark, store, rows, error):
    with pytest.raises(error):
        run_ingest(store, orders(spark, *rows))
    assert collect_values(store.runs(), "status") == ["failed"]


def test_rejects_contract_without_identifier_before_starting_run(spark, store):
    contract = replace(CONTRACT, identifier_column=None)
    with pytest.raises(ValueError, match="names no identifier_column"):
        ingest_source(store, orders(spark, order()), contract, "shop", SETTINGS)
    assert store.runs().isEmpty()


def test_active_run_blocks_source_until_timeout(spark, store):
    store.add(RUNS_TABLE, runs(spark, make_run("stuck", 0, "running")))
    with pytest.raises(errors.ActiveRunError):
        run_ingest(store, orders(spark), minutes=89)
    with pytest.raises(errors.EmptySourceError):
        run_ingest(store, orders(spark), minutes=90)


def test_backfill_matches_daily_incremental_runs(spark, store, tmp_path):
    minutes = [
        5,
        MINUTES_PER_DAY - 3,
        MINUTES_PER_DAY - 3,
        MINUTES_PER_DAY + 2,
        3 * MINUTES_PER_DAY + 1,
    ]
    rows = [order("k1", minute) for minute in minutes] + [
        order("k2", MINUTES_PER_DAY - 1, pay_time="")
    ]
    daily_store = Store(spark, str(tmp_path / "daily"), CONTRACT.record_type())
    for day in (1, 2, 4):
        rows_to_date = [
            row
            for row in rows
            if row["synced_at"] < f"{timestamp_at(day * MINUTES_PER_DAY):%Y-%m-%d}"
        ]
        run_ingest(
            daily_store,
            orders(spark, *rows_to_date),
            f"day {day}",
            day * MINUTES_PER_DAY + 120,
        )

    assert backfill(store, orders(spark, *rows), CONTRACT, "shop").batch_count == 3
    assert backfill(store, orders(spark, *rows), CONTRACT, "shop").batch_count == 0

    def collect_state(target_store: Store) -> list:
        run_results_df = (
            target_store.runs().drop("status").join(target_store.results(), "batch_id")
        )
        return [
            collect_rows(
                run_results_df,
                "overlap_start_synced_at",
                "committed_watermark",
                "rejected_count",
                "rule_code",
                "observed_value",
            ),
            collect_rows(
                target_store.raw(),
                "observed_at",
                "source_row_number",
                "source_row_hash",
            ),
            collect_rows(
                target_store.staging(),
                "source_row_hash",
                "first_seen_at",
                "last_seen_at",
            ),
        ]

    assert collect_state(store) == collect_state(daily_store)


def test_backfill_rerun_loads_late_arriving_midday_row(spark, store):
    rows = [order("k1", 5), order("k2", 900), order("k3", MINUTES_PER_DAY + 600)]
    backfill(store, orders(spark, *rows), CONTRACT, "shop")
    updated_df = orders(spark, *rows, order("late", 400))
    summary = backfill(store, updated_df, CONTRACT, "shop")
    assert (summary.batch_count, summary.window_end, summary.loaded_count) == (
        1,
        timestamp_at(900),
        3,
    )
    assert backfill(store, updated_df, CONTRACT, "shop").batch_count == 0
    assert collect_values(store.staging(), "standardized_record.pkid") == [
        "k1",
        "k2",
        "k3",
        "late",
    ]


def test_backfill_into_populated_store_orders_observations_by_time(spark, store):
    run_ingest(
        store,
        orders(spark, order(note=NFC_TEXT), order("k2", MINUTES_PER_DAY + 5)),
        "live",
        9 * MINUTES_PER_DAY,
    )
    backfill(
        store,
        orders(spark, order(note=NFD_TEXT), order("k2", MINUTES_PER_DAY + 5)),
        CONTRACT,
        "shop",
    )
    columns = [
        "first_seen_at",
        "last_seen_at",
        "last_seen_batch_id",
        "standardized_record.note",
    ]
    assert collect_rows(store.staging(), *columns) == [
        (
            timestamp_at(MINUTES_PER_DAY + 120),
            timestamp_at(9 * MINUTES_PER_DAY),
            "live",
            NFC_TEXT,
        ),
        (
            timestamp_at(2 * MINUTES_PER_DAY + 120),
            timestamp_at(9 * MINUTES_PER_DAY),
            "live",
            None,
        ),
    ]
    assert_audits_pass(store)


def test_explicit_window_recovers_missed_row_without_moving_watermark(spark, store):
    rows = [order("k1", 5), order("k2", 50)]
    run_ingest(store, orders(spark, *rows))
    updated_df = orders(spark, *rows, order("missed", 20), order(synced_at="unknown"))

    def collect_backfill_windows() -> list[tuple]:
        tables = store.runs(), store.raw(), store.staging()
        return collect_rows(audits.find_backfill_windows(updated_df, *tables, CONTRACT))

    [(_, *window)] = collect_backfill_windows()
    summary = run_ingest(store, updated_df, "repair", 70, window=window)
    assert summary == LoadSummary(
        1, 1, 1, 0, timestamp_at(20), None, "repair", timestamp_at(20), timestamp_at(20)
    )
    assert collect_backfill_windows() == []
    assert (
        run_ingest(
            store, updated_df, "empty", 80, window=(timestamp_at(21), timestamp_at(22))
        ).extracted_count
        == 0
    )
    with pytest.raises(errors.ReversedWindowError):
        run_ingest(
            store,
            updated_df,
            "reversed",
            90,
            window=(timestamp_at(22), timestamp_at(21)),
        )
    assert collect_rows(windows.get_committed_watermarks(store.runs())) == [
        ("shop", timestamp_at(50))
    ]


def test_ingest_windows_uses_requested_window_per_source(spark, store):
    rows = [
        order(minutes=m, connection_id=name) for name in "abcd" for m in (1, 2, 3, 4)
    ]
    requested_windows = [
        ("a", timestamp_at(2), timestamp_at(2)),
        ("a", timestamp_at(3), timestamp_at(3)),
        ("b", timestamp_at(8), timestamp_at(9)),
        ("c", timestamp_at(2), timestamp_at(1)),
    ]
    windows_df = make_df(
        spark,
        "source_name string, window_start timestamp, window_end timestamp",
        requested_windows,
    )
    result_df = ingest_windows(
        store, orders(spark, *rows), CONTRACT, SETTINGS, windows_df
    )
    assert collect_rows(result_df, "source_name", "error_summary", "loaded_count") == [
        ("a", None, 2),
        ("b", None, 0),
        ("c", "reversed_window", None),
    ]
    assert ingest_windows(
        store, orders(spark, *rows), CONTRACT, SETTINGS, windows_df.limit(0)
    ).isEmpty()


def test_interrupted_run_publishes_nothing_and_next_run_loads_all_rows(
    spark, store, monkeypatch
):
    source_df = orders(spark, order(), order(pay_time=""))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "upsert_staging", raise_interrupt)
        run_ingest(store, source_df, "killed")
    assert_nothing_published(store)
    run_ingest(
        Store(spark, store.folder.path, CONTRACT.record_type()), source_df, "next", 150
    )
    statuses = collect_rows(store.runs(), "batch_id", "status")
    assert statuses == [("killed", "running"), ("next", "succeeded")]
    assert (
        collect_values(store.raw(), "batch_id")
        == collect_values(store.rejects(), "batch_id")
        == ["next"]
    )


def test_first_violated_rule_rejects_row_and_preserves_row_numbers(spark, store):
    rules = [
        RejectRule(col("quantity") <= 0, "empty_line", "Nothing was ordered"),
        RejectRule(isnull("price"), "no_price", "The price is missing"),
    ]
    rows = [
        order("k1", quantity=0, price=None),
        order("k2", quantity=None),
        order("k3", price=None),
        order("k4", quantity=0, pay_time=""),
    ]
    assert (
        run_ingest(store, orders(spark, *rows), reject_rules=rules).rejected_count == 3
    )
    assert collect_rows(
        store.rejects(), "source_row_number", "source_row_hash", "rule_code"
    ) == [
        (1, fingerprint(rows[0]), "empty_line"),
        (3, fingerprint(rows[2]), "no_price"),
        (4, None, lineage.REJECT_RULE),
    ]
    first_reject = store.rejects().filter("source_row_number = 1").first()
    assert (first_reject.reason, json.loads(first_reject.source_record)) == (
        "Nothing was ordered",
        rows[0],
    )
    assert collect_values(store.raw(), "source_row_number") == [2]
    assert collect_values(store.staging(), "source_row_hash") == [fingerprint(rows[1])]
    with pytest.raises(ValueError, match="code and a reason"):
        RejectRule(lit(True), "code", " ")


@pytest.mark.usefixtures("at_scale")
def test_raw_files_are_sorted_by_sync_time(spark, store):
    run_ingest(store, orders(spark, *(order(minutes=37 * i % 101) for i in range(101))))
    files = (urlparse(path).path for path in store.rows(store.raw_table).inputFiles())
    times_per_file = sorted(
        pq.ParquetFile(file).read()["synced_at"].to_pylist() for file in files
    )
    assert len(times_per_file) > 1 and sum(times_per_file, []) == sorted(
        sum(times_per_file, [])
    )


def test_deduplicates_across_days_when_sync_time_is_not_hashed(spark, store):
    contract = CONTRACT.next_version(unhashed=["synced_at"])
    for minutes in (5, 3 * MINUTES_PER_DAY):
        ingest_source(
            store, orders(spark, order(minutes=minutes)), contract, "shop", SETTINGS
        )
    assert collect_values(store.staging(), "synced_at") == [
        timestamp_at(3 * MINUTES_PER_DAY)
    ]


def test_quality_gate_publishes_only_landed_batches_passing_both_error_rules(
    spark, store, tmp_path
):
    landing_store = Store(spark, str(tmp_path / "landed"), CONTRACT.record_type())
    run_rows = []
    for batch_id, extracted_count, end_minute in (
        ("good", 2, 5),
        ("lossy", 3, 5),
        ("stray", 2, 4),
    ):
        landing.append_raw(
            landing_store,
            orders(spark, order(), order()),
            CONTRACT,
            batch_id,
            timestamp_at(9),
        )
        run_rows.append(
            make_run(
                batch_id,
                extracted_count=extracted_count,
                extraction_end_synced_at=timestamp_at(end_minute),
            )
        )
    pending_batches = backlog.LandedBatches(
        runs(spark, *run_rows), landing_store.raw(), landing_store.rejects()
    )
    backlog.validate_and_publish_batches(store, pending_batches)
    assert collect_rows(
        store.runs(), "batch_id", "error_summary", "committed_watermark"
    ) == [
        ("good", None, timestamp_at(5)),
        ("lossy", "batch_row_count_reconciliation", None),
        ("stray", "batch_synced_at_window_violation_count", None),
    ]
    assert collect_values(store.raw(), "batch_id") == ["good", "good"]
    assert collect_rows(store.results(), "batch_id", "observed_value") == [
        ("lossy", 1),
        ("stray", 2),
    ]


def test_archive_window_includes_both_bounds_and_preserves_precision(spark, warehouse):
    in_window = [
        order(synced_at=timestamp_string_at(1)),
        order(synced_at=timestamp_string_at(2, 9), pay_time=""),
    ]
    out_of_window = [order(minutes=0.999), order(minutes=2.001), order(synced_at=None)]
    source_df = orders(spark, *in_window, *out_of_window)
    archived_rows = collect_rows(
        landing.archive_window(
            warehouse, source_df, CONTRACT, timestamp_at(1), timestamp_at(2)
        )
    )
    assert [(synced_at, json.loads(record)) for synced_at, record in archived_rows] == [
        (timestamp_at(1), in_window[0] | {"price": "90.50"}),
        (timestamp_at(2), in_window[1] | {"price": "90.50"}),
    ]


@pytest.mark.parametrize("contract", [None, CONTRACT], ids=["as stored", "verified"])
def test_bootstrapped_row_moves_to_date_partition_of_its_duplicate(
    spark, store, contract
):
    landing.append_raw(store, orders(spark, order()), CONTRACT, "old", timestamp_at(6))
    undated_df = store.raw().withColumn("synced_at", lit(None).cast("timestamp"))
    backlog.bootstrap_store(
        store, runs(spark, make_run("old", 6)), undated_df, store.staging(), contract
    )
    run_ingest(store, orders(spark, order()))
    assert collect_rows(
        store.staging(), "first_seen_batch_id", "last_seen_batch_id", "synced_at"
    ) == [("old", "one", timestamp_at(5))]


def test_cycle_retries_and_reports_only_after_success(spark, store):
    attempts = []

    def read_flaky_source():
        attempts.append(len(attempts))
        if len(attempts) <= 7:
            raise TimeoutError
        return orders(spark, order(), order(synced_at="unknown"))

    def run_cycle():
        window_only_settings = replace(SETTINGS, quarantine_malformed_sync=False)
        return cycle.run_cycle(
            store,
            read_flaky_source,
            CONTRACT,
            "shop",
            window_only_settings,
            retry_delay_seconds=0,
            clock=lambda: timestamp_at(60),
        )

    with pytest.raises(TimeoutError):
        run_cycle()
    assert len(attempts) == 4
    assert collect_rows(
        run_cycle(), "succeeded_run_count", "extracted_record_count"
    ) == [(1, 1)]


@pytest.mark.usefixtures("at_scale")
def test_raw_and_reject_appends_are_idempotent_and_share_contiguous_row_numbers(
    spark, store
):
    source_df = orders(
        spark,
        *[order()] * 40,
        order(pay_time=""),
        order(None),
        order(synced_at=None),
        order("k2"),
    )
    for _ in range(2):
        landing.append_raw(store, source_df, CONTRACT, "batch", timestamp_at(60))
        landing.append_rejects(store, source_df, CONTRACT, "batch", timestamp_at(60))
    assert collect_rows(store.rejects(), "source_row_number", "defect") == [
        (1, "synced_at"),
        (43, "pay_time"),
    ]
    assert collect_values(store.raw(), "source_row_number") == [*range(2, 43), 44]


def test_record_tables_use_zstd_without_dictionary_encoding(spark, store):
    run_ingest(store, orders(spark, *(order(minutes=minutes) for minutes in range(50))))
    for table in (store.extract_table, store.raw_table, store.staging_table):
        footers = [
            pq.read_metadata(urlparse(path).path)
            for path in store.rows(table).inputFiles()
        ]
        columns = [
            footer.row_group(0).column(n)
            for footer in footers
            for n in range(footer.num_columns)
        ]
        formats = {
            (column.compression, column.has_dictionary_page) for column in columns
        }
        assert formats == {("ZSTD", False)}
