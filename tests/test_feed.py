"""Tests for ingesting file deliveries and replaying rejected records."""

from __future__ import annotations

import pytest

from tests.samples import (
    CONTRACT,
    make_deliveries_df,
    fingerprint,
    make_df,
    order,
    make_payload,
    collect_rows,
    collect_values,
)
from tidegate.operators import audits
from tidegate.plans import feed
from tidegate.sources import landing
from tidegate.sources.store import Store


def test_every_landing_file_line_is_loaded_or_quarantined(spark, text_store, tmp_path):
    landing_path = tmp_path / "landing"
    precise_payload = make_payload(price="1.23456", quantity=5_000_000_000)
    landing.write_deliveries(
        make_deliveries_df(
            spark, precise_payload, precise_payload.replace(", ", ",\n"), None, "{}"
        ),
        str(landing_path),
    )
    # Simulate a line truncated by a partial write.
    (landing_path / "torn.json").write_text('{"delivery_id": 9, "payl\n')

    summary = feed.ingest_deliveries(
        text_store, landing.read_deliveries(spark, str(landing_path)), CONTRACT, "feed"
    )
    assert (summary.extracted_count, summary.loaded_count, summary.rejected_count) == (
        5,
        2,
        3,
    )
    assert collect_values(text_store.rejects(), "source_record") == [
        None,
        '{"delivery_id": 9, "payl',
        "{}",
    ]
    assert collect_rows(
        text_store.staging(),
        "standardized_record.price",
        "standardized_record.quantity",
    ) == [("1.23456", "5000000000")]
    assert audits.find_hash_mismatches(text_store.raw(), CONTRACT).isEmpty()


def test_typed_store_rejects_deliveries_to_avoid_rounding(spark, store):
    with pytest.raises(ValueError, match="holds text"):
        feed.ingest_deliveries(
            store, make_deliveries_df(spark, make_payload()), CONTRACT, "feed"
        )
    store.create_tables()
    mismatched_store = Store(
        spark, store.folder.path, CONTRACT.record_type(as_text=True)
    )
    with pytest.raises(ValueError, match="another type"):
        feed.ingest_deliveries(
            mismatched_store,
            make_deliveries_df(spark, make_payload()),
            CONTRACT,
            "feed",
        )


def test_replay_releases_only_valid_unstaged_rejects(spark, text_store):
    payloads = [
        "[",
        make_payload(pay_time=""),
        make_payload("old"),
        make_payload("new"),
        make_payload("new"),
    ]
    rejects_df = make_df(
        spark, "rejection_id bigint, source_record string", enumerate(payloads, start=6)
    )
    staged_df = make_df(spark, "source_row_hash string", [(fingerprint(order("old")),)])
    outcomes_df = feed.replay_rejects(text_store, rejects_df, staged_df, CONTRACT)
    assert collect_rows(outcomes_df, "rejection_id", "outcome") == [
        (6, "unreadable"),
        (7, "still_invalid"),
        (8, "already_staged"),
        (9, "released"),
        (10, "released"),
    ]
    assert collect_rows(text_store.raw(), "source_row_number", "origin_id") == [
        (1, "9"),
        (2, "10"),
    ]
