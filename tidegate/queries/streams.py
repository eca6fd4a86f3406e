"""Streaming jobs run on a replay of stored rows, stopped and restarted after each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from tidegate.operators.staging import HASH
from tidegate.orders import SYNC_COLUMN
from tidegate.queries.workspace import create_store, create_warehouse
from tidegate.session import make_scratch_path
from tidegate.sources.export import Export
from tidegate.sources.replay import replay
from tidegate.streaming import bursts, collisions, dedup, ingest, quality, runs
from tidegate.streaming.runtime import run_available_now


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest deliveries in micro-batches and return staged hashes with their arrival statistics."""
    export = Export(spark, folder)
    store = create_store(spark, export.contract.record_type(as_text=True))
    _run_replay(
        export.feed,
        lambda feed: ingest.ingest_stream(feed, store, export.contract, "order_feed"),
    )
    arrival_stats_df = (
        store.raw()
        .groupBy(HASH)
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("raw_count"),
        )
    )
    return store.staging().select(HASH, "synced_at").join(arrival_stats_df, HASH)


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate deliveries by content, accepting data up to ten minutes late."""
    export = Export(spark, folder)
    warehouse = create_warehouse(spark)
    _run_replay(
        export.feed, lambda feed: dedup.deduplicate(feed, warehouse, export.contract)
    )
    return warehouse.rows(dedup.ACCEPTED_DELIVERIES_TABLE).select(
        "delivery_id", "source_name", HASH, "synced_at"
    )


def stream_hourly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Track hourly volume, rejects, lateness and freshness per source."""
    export = Export(spark, folder)
    warehouse = create_warehouse(spark)
    _run_replay(
        export.feed,
        lambda feed: quality.track_hourly_quality(feed, warehouse, export.contract),
    )
    return quality.get_hourly_quality(warehouse)


def stream_collision_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each delivery with new content for a known masked identifier."""
    export = Export(spark, folder)
    warehouse = create_warehouse(spark)
    _run_replay(
        export.feed,
        lambda feed: collisions.monitor_collisions(feed, warehouse, export.contract),
    )
    return warehouse.rows(collisions.COLLISION_ALERTS_TABLE)


def stream_sync_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of sync activity per source."""
    export = Export(spark, folder)
    warehouse = create_warehouse(spark)
    _run_replay(
        export.feed, lambda feed: bursts.track_sync_slots(feed, warehouse, SYNC_COLUMN)
    )
    return bursts.get_sync_bursts(warehouse)


def stream_run_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor log events for runs that fail or do not finish within 90 minutes."""
    export = Export(spark, folder)
    warehouse = create_warehouse(spark)
    _run_replay(
        export["run_events"],
        lambda events: runs.monitor_runs(events, warehouse),
        "logged_at",
    )
    return runs.run_verdicts(warehouse)


def _run_replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    arrival_column: str = "received_at",
) -> None:
    for stream in replay(
        df, arrival_column, make_scratch_path(df.sparkSession, "replay")
    ):
        run_available_now(job(stream))
