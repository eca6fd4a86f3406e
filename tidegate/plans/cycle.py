"""Scheduled daily job: ingest one incremental batch, then report on the source's health."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import UTC, date

from pyspark.sql import DataFrame

from tidegate.contract import Contract
from tidegate.errors import ActiveRunError
from tidegate.operators import marts
from tidegate.plans.ingest import ingest_source
from tidegate.settings import (
    REPORT_DAYS,
    RETRIES,
    RETRY_DELAY_SECONDS,
    Clock,
    IngestSettings,
    utc_now,
)
from tidegate.sources.store import Store
from tidegate.sources.tables import Source


def run_cycle(
    store: Store,
    read_source: Callable[[], DataFrame | Source],
    contract: Contract,
    source_name: str,
    settings: IngestSettings,
    *,
    listing: DataFrame | None = None,
    days: int = REPORT_DAYS,
    retries: int = RETRIES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    clock: Clock = utc_now,
) -> DataFrame:
    """Ingest the next batch and, only on success, return the source's recent health report.

    Each attempt reopens the source and is recorded as a separate run in the ledger. If the source
    already has an active run, ``ActiveRunError`` is raised without retrying.
    """
    store.create_tables()
    for retries_left in range(retries, -1, -1):
        try:
            ingest_source(
                store,
                read_source(),
                contract,
                source_name,
                settings,
                listing=listing,
                clock=clock,
            )
            break
        except Exception as error:
            if retries_left == 0 or isinstance(error, ActiveRunError):
                raise
            time.sleep(retry_delay_seconds)
    return get_health_report(store, source_name, days, clock().astimezone(UTC).date())


def get_health_report(
    store: Store, source_name: str, days: int = REPORT_DAYS, as_of: date | None = None
) -> DataFrame:
    """Return a source's recent daily health report using only the store's monitoring tables."""
    return marts.build_health_report(
        store.runs(), store.results(), store.snapshots(), source_name, days, as_of
    )
