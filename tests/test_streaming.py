"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    NFC_TEXT,
    CONTRACT,
    NFD_TEXT,
    timestamp_at,
    make_df,
    make_payload,
    collect_rows,
    collect_values,
)
from tidegate.sources.export import EVENT_SCHEMA
from tidegate.sources.landing import DELIVERY_SCHEMA
from tidegate.sources.warehouse import Load
from tidegate.streaming import bursts, collisions, dedup, ingest, quality, runs
from tidegate.streaming.runtime import run_available_now


@pytest.fixture
def play(spark, tmp_path: Path, monkeypatch):
    """Run a job over micro-batches, crashing the last one just after a publish, then restarting."""
    original_publish = Load.publish

    def run_batches(
        job,
        batches: list[list[tuple]],
        ddl: str = DELIVERY_SCHEMA,
        fail_after_load: int = 1,
    ) -> None:
        input_dir = str(tmp_path / "stream")
        published_loads = []

        def publish_then_fail(load: Load) -> None:
            original_publish(load)
            published_loads.append(load)
            if len(published_loads) == fail_after_load:
                raise ConnectionError

        for rows in batches:
            make_df(spark, ddl, rows).write.mode("append").parquet(input_dir)
            stream_df = spark.readStream.schema(ddl).parquet(input_dir)
            if rows is batches[-1]:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Load, "publish", publish_then_fail)
                    run_available_now(job(stream_df))
            run_available_now(job(stream_df))

    return run_batches


def feed(*messages: tuple[str, str | None]) -> list[tuple]:
    """Build deliveries from (source, payload) pairs, with IDs from 0, received ten minutes apart."""
    return [
        (index, source, timestamp_at(10 * index), payload)
        for index, (source, payload) in enumerate(messages)
    ]


@pytest.mark.parametrize("fatal_load", [1, 2], ids=["after opening", "after closing"])
def test_ingestion_processes_each_delivery_exactly_once(play, text_store, fatal_load):
    rows = feed(
        ("a", make_payload()),
        ("a", "["),
        ("b", make_payload()),
        ("b", make_payload("k2", -9000)),
    )
    play(
        lambda stream_df: ingest.ingest_stream(stream_df, text_store, CONTRACT, "feed"),
        [rows[:2], rows[2:]],
        fail_after_load=fatal_load,
    )
    assert collect_values(text_store.raw(), "origin_id") == ["0", "2", "3"]
    assert collect_values(text_store.rejects(), "origin_id") == ["1"]
    assert text_store.staging().count() == 2
    assert (
        collect_rows(text_store.runs(), "status", "extracted_count")
        == [("succeeded", 2)] * 2
    )
    assert text_store.results().count() == 10


@pytest.mark.parametrize("cut", [1, 4])
def test_dedup_uses_per_source_watermarks_and_evicts_expired_state(
    play, warehouse, cut
):
    rows = feed(
        ("a", make_payload("k1", 100)),
        ("a", make_payload("k1", 100, price="9.05E1")),
        ("a", make_payload("on the limit", 90)),
        ("a", make_payload("too late", 89.999)),
        ("b", make_payload("k1", 1)),
        ("a", make_payload("invalid", 999, pay_time="")),
        ("a", make_payload("k2", 111)),
        ("a", make_payload("k1", 100)),
    )
    play(
        lambda stream_df: dedup.deduplicate(stream_df, warehouse, CONTRACT),
        [rows[:cut], rows[cut:]],
    )
    assert collect_rows(
        warehouse.rows(dedup.ACCEPTED_DELIVERIES_TABLE), "delivery_id", "payload"
    ) == [(delivery_id, rows[delivery_id][3]) for delivery_id in (0, 2, 4, 6)]
    assert collect_values(
        warehouse.latest(dedup.RECENT_CONTENTS_TABLE), "delivery_id"
    ) == [4, 6]


def test_each_additional_hash_for_identifier_emits_one_collision_alert(play, warehouse):
    rows = feed(
        ("a", make_payload(NFC_TEXT, 1)),
        ("a", make_payload(NFC_TEXT, 2)),
        ("a", make_payload(None, 1)),
        ("a", make_payload(None, 2)),
        ("b", make_payload(NFD_TEXT, 1)),
        ("b", make_payload(NFD_TEXT, -500)),
        ("b", make_payload(NFC_TEXT, -500)),
        ("a", make_payload(NFC_TEXT, 3)),
    )
    play(
        lambda stream_df: collisions.monitor_collisions(stream_df, warehouse, CONTRACT),
        [rows[:3], rows[3:]],
    )
    assert collect_rows(warehouse.rows(collisions.COLLISION_ALERTS_TABLE)) == [
        (1, "a", timestamp_at(10), 2),
        (5, "b", timestamp_at(50), 3),
        (7, "a", timestamp_at(70), 4),
    ]


def test_hourly_metrics_accumulate_across_micro_batches(play, warehouse):
    sync_minutes = [0, 0, 9.999, None, 40, 45, 60]
    rows = feed(
        *(
            ("a", None if minutes is None else make_payload(minutes=minutes))
            for minutes in sync_minutes
        )
    )
    play(
        lambda stream_df: quality.track_hourly_quality(stream_df, warehouse, CONTRACT),
        [rows[4:], rows[:4]],
    )
    assert collect_rows(quality.get_hourly_quality(warehouse)) == [
        ("a", timestamp_at(0), 6, 1, 1, timestamp_at(45)),
        ("a", timestamp_at(60), 1, 0, 0, timestamp_at(60)),
    ]


def test_late_delivery_merges_two_bursts(play, warehouse):
    three_days_before = 50 - 3 * 1440
    rows = feed(
        *(
            ("a", make_payload(minutes=minutes, quantity="x"))
            for minutes in (0, 20, 30.001, 10, 10, three_days_before, three_days_before)
        )
    )
    play(
        lambda stream_df: bursts.track_sync_slots(stream_df, warehouse, "synced_at"),
        [rows[:3], rows[3:]],
    )
    assert collect_rows(bursts.get_sync_bursts(warehouse)) == [
        ("a", timestamp_at(three_days_before), timestamp_at(three_days_before), 1),
        ("a", timestamp_at(0), timestamp_at(20), 4),
        ("a", timestamp_at(30.001), timestamp_at(30.001), 1),
    ]


def test_file_arriving_one_month_late_is_still_aggregated(spark, warehouse, tmp_path):
    month_minutes = 30 * 1440
    input_dir = str(tmp_path / "stream")
    for delivery_id, minutes in enumerate([0, month_minutes, month_minutes + 1, 5]):
        rows = [
            (delivery_id, "a", timestamp_at(minutes), make_payload(minutes=minutes))
        ]
        make_df(spark, DELIVERY_SCHEMA, rows).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(DELIVERY_SCHEMA).parquet(input_dir)
        run_available_now(quality.track_hourly_quality(stream_df, warehouse, CONTRACT))
        run_available_now(bursts.track_sync_slots(stream_df, warehouse, "synced_at"))
    assert collect_rows(quality.get_hourly_quality(warehouse)) == [
        ("a", timestamp_at(0), 2, 0, 0, timestamp_at(5)),
        ("a", timestamp_at(month_minutes), 2, 0, 0, timestamp_at(month_minutes + 1)),
    ]
    assert collect_rows(bursts.get_sync_bursts(warehouse)) == [
        ("a", timestamp_at(0), timestamp_at(5), 2),
        ("a", timestamp_at(month_minutes), timestamp_at(month_minutes + 1), 2),
    ]


def test_run_monitor_handles_out_of_order_events(play, warehouse):
    events = [
        ("just in time", "run_succeeded", 90),
        ("restarted", "run_started", 100),
        ("restarted", "run_succeeded", 110),
        ("never started", "run_failed", 5),
        ("open", "run_failed", 199),
        ("just in time", "run_failed", 90),
        ("just in time", "run_started", 0),
        ("restarted", "run_started", 10),
        ("open", "run_started", 200),
    ]
    rows = [
        (
            event_id,
            timestamp_at(minutes),
            "INFO",
            event_name,
            json.dumps({"batch_id": batch_id}),
        )
        for event_id, (batch_id, event_name, minutes) in enumerate(events)
    ]
    play(
        lambda stream_df: runs.monitor_runs(stream_df, warehouse),
        [rows[:5], rows[5:]],
        EVENT_SCHEMA,
    )
    assert collect_rows(runs.run_verdicts(warehouse)) == [
        ("just in time", timestamp_at(0), timestamp_at(90), "succeeded"),
        ("open", timestamp_at(200), None, "timed_out"),
        ("restarted", timestamp_at(10), None, "timed_out"),
    ]
    assert collect_values(
        runs.run_verdicts(warehouse, timestamp_at(290)), "verdict"
    ) == ["running", "succeeded", "timed_out"]
