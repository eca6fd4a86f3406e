"""Sessionize each source's syncs into bursts to show how much an overlapping extraction rereads.

A session window would shuffle all of a source's deliveries to one task. Instead, the stream is
aggregated into time slots as long as the session gap. Deliveries in the same slot always belong to
the same burst, so bursts can be built from the slots, whose number per source and day is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from tidegate.functions import json_text, times
from tidegate.operators.payloads import MEMBERS, filter_parseable_json
from tidegate.settings import OVERLAP_MINUTES
from tidegate.sources.warehouse import Table, Warehouse
from tidegate.streaming.runtime import publish_partial_aggregates

GAP_MINUTES = OVERLAP_MINUTES
MAX_DELAY_MINUTES = 3 * 24 * 60

SYNC_SLOTS_TABLE = Table(
    "sync_slots",
    "source_name string, slot bigint, first_sync timestamp, last_sync timestamp,"
    " delivery_count bigint",
)


def track_sync_slots(
    deliveries_df: DataFrame, warehouse: Warehouse, sync_field: str
) -> DataStreamWriter:
    """Aggregate deliveries by source and time slot, regardless of file arrival order.

    Deliveries received more than three days after their sync time are excluded.
    """
    sync_time_text = json_text.get_string_member(col(MEMBERS), sync_field)
    synced_at = col("synced_at")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_by_slot(
            filter_parseable_json(batch_df)
            .select("source_name", "received_at", sync_time_text.alias("text"))
            .withColumn("synced_at", times.parse_utc(col("text")))
            .filter(
                col("received_at") <= times.add_minutes(synced_at, MAX_DELAY_MINUTES)
            )
            .select(
                "source_name",
                floor(unix_seconds(synced_at) / (GAP_MINUTES * 60)).alias("slot"),
                synced_at.alias("first_sync"),
                synced_at.alias("last_sync"),
                lit(1).alias("delivery_count"),
            )
        )

    return publish_partial_aggregates(
        deliveries_df, warehouse, SYNC_SLOTS_TABLE, aggregate_batch
    )


def get_sync_bursts(warehouse: Warehouse) -> DataFrame:
    """Return bursts of consecutive syncs at most ``GAP_MINUTES`` apart, including open bursts."""
    source_window = Window.partitionBy("source_name").orderBy("slot")
    previous_sync = F.max("last_sync").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("first_sync") > times.add_minutes(previous_sync, GAP_MINUTES)
    return (
        _aggregate_by_slot(warehouse.rows(SYNC_SLOTS_TABLE))
        .withColumn("after_gap", is_new_burst)
        .withColumn("burst", count_if("after_gap").over(source_window))
        .groupBy("source_name", "burst")
        .agg(
            F.min("first_sync").alias("burst_start"),
            F.max("last_sync").alias("burst_end"),
            F.sum("delivery_count").alias("delivery_count"),
        )
        .drop("burst")
    )


def _aggregate_by_slot(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy("source_name", "slot").agg(
        F.min("first_sync").alias("first_sync"),
        F.max("last_sync").alias("last_sync"),
        F.sum("delivery_count").alias("delivery_count"),
    )
