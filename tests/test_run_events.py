"""Tests for log event sanitization and the run ledger built from log events."""

from __future__ import annotations

import json
import logging

from tests.samples import (
    CONTRACT,
    timestamp_at,
    make_df,
    order,
    orders,
    collect_rows,
    make_run,
    runs,
)
from tidegate.logs import RunLog
from tidegate.operators import audits, run_events
from tidegate.sources.export import EVENT_SCHEMA

HEADER_FIELDS = '"event":"e","level":"INFO"'
TIMESTAMP_FIELD = '"timestamp":"2026-03-08T00:00:00+00:00"'


def test_json_lines_keep_only_allowlisted_fields_and_preserve_literals(spark):
    # The password and phone number are fake, and one payload is intentionally truncated.
    cases = {
        '{"password": "made-up", "record": {"batch_id": "555-0100"}, "Batch_Id": 1}': (
            "",
            3,
        ),
        '{"duration_seconds": 1.50e0, "duplicate_count": null}': (
            '"duration_seconds":1.50e0,',
            1,
        ),
        '{"batch_id": "x", "batch_id": "1:\\u001F\\u00e9\\/\\""}': (
            '"batch_id":"1:\\u001f\u00e9/\\"",',
            0,
        ),
        '{"error_type": {"a": [true, 1.0, "2", null]}}': (
            '"error_type":{"a":[true,1.0,"2",null]},',
            0,
        ),
        '{"batch_id": "", "error_type": false}': (
            '"batch_id":"","error_type":false,',
            0,
        ),
        '{"batch_id": "x", "a": "cut': ("", 0),
        None: ("", 0),
    }
    rows = [
        (event_id, timestamp_at(0), "INFO", "e", payload)
        for event_id, payload in enumerate(cases)
    ]
    events_df = make_df(
        spark, EVENT_SCHEMA, [*rows, (99, timestamp_at(0), "INFO", " \t", "{}")]
    )
    assert collect_rows(run_events.to_allowlisted_json_lines(events_df)) == [
        (
            event_id,
            f"{{{allowed_fields}{HEADER_FIELDS},{TIMESTAMP_FIELD}}}",
            dropped_count,
        )
        for event_id, (allowed_fields, dropped_count) in enumerate(cases.values())
    ]


def test_run_logger_drops_unknown_and_null_fields(caplog):
    with caplog.at_level(logging.INFO, "tidegate"):
        # The password is a fake test value.
        RunLog(batch_id="b").info(
            "e", password="made-up", error_type=None, window_end=timestamp_at(0)
        )
    log_entry = json.loads(caplog.messages[0])
    assert list(log_entry) == ["batch_id", "event", "level", "timestamp", "window_end"]
    assert log_entry["window_end"] == "2026-03-08T00:00:00+00:00"


def test_run_completes_once_and_only_with_reconciled_counts(spark):
    counts = {
        "extracted_count": 3,
        "loaded_count": 2,
        "duplicate_count": 0,
        "rejected_count": 1,
    }
    events = [
        ("run_failed", "a", {}),
        (
            "run_started",
            "a",
            {"source_name": "shop", "window_end": "2026-03-08T07:00:00+07:00"},
        ),
        ("run_succeeded", "a", counts | {"loaded_count": 1}),
        ("run_succeeded", "a", counts | {"loaded_count": "2"}),
        ("run_succeeded", "a", counts | {"loaded_count": 3, "duplicate_count": -1}),
        ("run_succeeded", "a", counts),
        ("run_failed", "a", {}),
        ("run_started", "b", {"source_name": 7}),
        ("run_started", "b", {"source_name": "shop"}),
        ("run_failed", "never opened", {}),
        ("run_started", 12, {}),
    ]
    rows = [
        (
            event_id,
            timestamp_at(event_id),
            "INFO",
            event_name,
            json.dumps({"batch_id": batch_id} | fields),
        )
        for event_id, (event_name, batch_id, fields) in enumerate(events)
    ]
    assert collect_rows(
        run_events.build_ledger_from_events(make_df(spark, EVENT_SCHEMA, rows))
    ) == [
        (
            "a",
            "shop",
            "succeeded",
            timestamp_at(1),
            timestamp_at(5),
            timestamp_at(0),
            3,
            5,
        ),
        ("b", None, "running", timestamp_at(7), None, None, None, 1),
    ]


def test_leak_audit_flags_only_sensitive_values_in_paired_quotes(spark):
    # The error messages are synthetic test data.
    runs_df = runs(
        spark,
        make_run("a", error_summary="bad 'k1', '' and 'k1' near 'k2' in 'shop'"),
        make_run("b", error_summary="didn't find 'k1'"),
        make_run("c"),
    )
    leaks_df = audits.find_error_text_leaks(
        runs_df, orders(spark, order("k1"), order("k2"), order("")), CONTRACT
    )
    assert collect_rows(leaks_df) == [("a", "pkid", 2)]
