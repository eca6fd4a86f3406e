"""Jobs that write one layer of the store: extracts, raw, quarantine, staging, ledger or log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators import ledger, run_events, staging
from tidegate.operators.staging import HASH
from tidegate.orders import ORDER_TABLE, SYNC_COLUMN, strict_reject_rules
from tidegate.plans import backlog, feed, ingest, landing, migrations, publish
from tidegate.queries.workspace import (
    RUN_TIME,
    create_store,
    create_store_for,
    create_warehouse,
)
from tidegate.session import make_scratch_path
from tidegate.sources.export import Export

ARCHIVED_WINDOW = (datetime(2026, 3, 10, tzinfo=UTC), datetime(2026, 3, 20, tzinfo=UTC))
LANDED_BATCH_ID = "full-extract"
STAGING_OVERVIEW_COLUMNS = [
    HASH,
    "first_seen_batch_id",
    "last_seen_batch_id",
    "first_seen_at",
    "last_seen_at",
    "synced_at",
    "standardized_record.item_name",
]


def window_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ten days of source data as JSON records, preserving full precision."""
    export = Export(spark, folder)
    return landing.archive_window(
        create_warehouse(spark), export.orders, export.contract, *ARCHIVED_WINDOW
    )


def raw_append(spark: SparkSession, folder: str) -> DataFrame:
    """Number the source rows as one batch and append the valid ones to the raw table."""
    export = Export(spark, folder)
    store = create_store(spark, export.contract.record_type())
    landing.append_raw(store, export.orders, export.contract, LANDED_BATCH_ID, RUN_TIME)
    return store.raw().select("source_row_number", HASH, "synced_at", "ingestion_id")


def reject_append(spark: SparkSession, folder: str) -> DataFrame:
    """Number the source rows as one batch and quarantine the invalid ones."""
    export = Export(spark, folder)
    store = create_store(spark, export.contract.record_type())
    landing.append_rejects(
        store, export.orders, export.contract, LANDED_BATCH_ID, RUN_TIME
    )
    rejects_df = store.rejects().withColumnRenamed("defect", "failed_columns")
    return rejects_df.select(
        "source_row_number", HASH, "rule_code", "reason", "failed_columns"
    )


def quarantine_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source as one batch, also rejecting incomplete rows, and return the rejects."""
    export = Export(spark, folder)
    store = create_store(spark, export.contract.record_type())
    ingest.ingest_extract(
        store,
        export.orders,
        export.contract,
        ORDER_TABLE,
        reject_rules=strict_reject_rules(),
        clock=lambda: RUN_TIME,
    )
    return store.rejects().select("source_row_number", HASH, "rule_code", "reason")


def staging_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert landed batches into the exported staging table; return it with each row's action."""
    export = Export(spark, folder)
    store = create_store_for(export.raw)
    merged_df = backlog.merge_staging(
        store, export.runs, export.raw, base=export.staged
    )
    return merged_df.select(*STAGING_OVERVIEW_COLUMNS, "action")


def staging_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild staging from the raw history alone, with an observation count per row hash."""
    export = Export(spark, folder)
    store = create_store_for(export.raw)
    backlog.merge_staging(store, export.runs, export.raw)
    counts_df = staging.count_observations(
        export.raw, ledger.filter_succeeded_runs(export.runs)
    )
    return store.staging().select(*STAGING_OVERVIEW_COLUMNS).join(counts_df, HASH)


def reject_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Revalidate quarantined records and load those that pass as a new batch."""
    export = Export(spark, folder)
    store = create_store(spark, export.contract.record_type(as_text=True))
    return feed.replay_rejects(store, export.rejects, export.staged, export.contract)


def contract_version_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the ledger so that every run has a positive hash contract version."""
    return migrations.backfill_contract_version(
        create_warehouse(spark), Export(spark, folder).runs
    )


def contract_upgrade_rehash(spark: SparkSession, folder: str) -> DataFrame:
    """Map staging to a v2 hash that excludes sync time, so unchanged re-syncs share a hash."""
    export = Export(spark, folder)
    upgraded_contract = export.contract.next_version(unhashed=[SYNC_COLUMN])
    mapping_df = migrations.map_hashes(
        create_warehouse(spark), export.staged, upgraded_contract
    )
    counts_df = staging.with_same_content_count(mapping_df).withColumnRenamed(
        "new_hash", "hash_v2"
    )
    return counts_df.select(HASH, "hash_v2", "same_content_count")


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the run ledger for loaders that only emit log events."""
    runs_df = run_events.build_ledger_from_events(Export(spark, folder)["run_events"])
    return publish.replace_table(create_warehouse(spark), "run_ledger", runs_df)


def log_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Publish log events as JSON Lines, using a field allowlist to exclude PII and secrets."""
    return publish.write_sanitized_log(
        Export(spark, folder)["run_events"], make_scratch_path(spark, "log")
    )
