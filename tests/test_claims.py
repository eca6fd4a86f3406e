"""Source locking allows one active run per source, regardless of entry point or run duration."""

from __future__ import annotations

import threading
import time

import pytest

from tests.samples import (
    CONTRACT,
    SETTINGS,
    timestamp_at,
    order,
    orders,
    collect_rows,
    collect_values,
)
from tidegate.errors import ActiveRunError
from tidegate.plans.backfill import backfill
from tidegate.plans.ingest import ingest_source, ingest_sources
from tidegate.sources import claims
from tidegate.sources.claims import Claim


def test_long_running_ingest_blocks_concurrent_runs(spark, store, monkeypatch):
    source_df = orders(spark, order())
    original_upsert = store.upsert_staging

    def upsert_with_concurrent_runs(*args):
        with pytest.raises(ActiveRunError):
            ingest_source(
                store,
                source_df,
                CONTRACT,
                "shop",
                SETTINGS,
                clock=lambda: timestamp_at(600),
            )
        with pytest.raises(ActiveRunError):
            backfill(store, source_df, CONTRACT, "shop")
        original_upsert(*args)

    monkeypatch.setattr(store, "upsert_staging", upsert_with_concurrent_runs)
    ingest_source(
        store, source_df, CONTRACT, "shop", SETTINGS, clock=lambda: timestamp_at(60)
    )
    assert collect_values(store.runs(), "status") == ["succeeded"]


def test_multi_source_ingest_reports_locked_source_separately(spark, store):
    source_df = orders(spark, order(connection_id="free"), order(connection_id="held"))
    with Claim(store.folder, "held").held():
        result_df = ingest_sources(store, source_df, CONTRACT, SETTINGS)
    outcomes = collect_rows(result_df, "source_name", "error_summary")
    assert outcomes == [("free", None), ("held", "active_run")]


def test_lease_renews_while_held_and_expires_when_abandoned(store, monkeypatch):
    monkeypatch.setattr(claims, "LEASE_SECONDS", 2)
    store.folder.touch(f"{claims.CLAIMS_FOLDER}/all.dead")
    time.sleep(2.1)
    with Claim(store.folder, "shop").held():
        time.sleep(2.1)
        with pytest.raises(ActiveRunError), Claim(store.folder, "shop").held():
            pass
        with Claim(store.folder, "another shop").held() as other_lock:
            other_lock.confirm()
    assert store.folder.names(claims.CLAIMS_FOLDER) == ["all.dead"]


def test_lock_takeover_is_detected_before_publishing(store):
    with Claim(store.folder, None).held() as stale_lock:
        store.folder.touch(f"{claims.CLAIMS_FOLDER}/all.successor")
        with pytest.raises(ActiveRunError, match="taken over"):
            stale_lock.confirm()
