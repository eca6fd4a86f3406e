"""Track hourly volume, reject, lateness and freshness metrics per source as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from tidegate.contract import Contract
from tidegate.functions import times
from tidegate.operators.payloads import screen_payloads
from tidegate.settings import OVERLAP_MINUTES
from tidegate.sources.warehouse import Table, Warehouse
from tidegate.streaming.runtime import publish_partial_aggregates

HOURLY_QUALITY_TABLE = Table(
    "hourly_quality",
    "source_name string, hour_start timestamp, delivery_count bigint, invalid_count bigint,"
    " late_count bigint, max_synced_at timestamp",
)


def track_hourly_quality(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    contract: Contract,
    late_threshold_minutes: int = OVERLAP_MINUTES,
) -> DataStreamWriter:
    """Aggregate metrics by source and UTC hour of receipt, regardless of file arrival order."""
    is_late = col("received_at") > times.add_minutes(
        col("synced_at"), late_threshold_minutes
    )
    hour_start = timestamp_seconds(floor(unix_seconds("received_at") / 3600) * 3600)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            screen_payloads(batch_df, contract)
            .groupBy("source_name", hour_start.alias("hour_start"))
            .agg(
                count("*").alias("delivery_count"),
                count("defect").alias("invalid_count"),
                count_if(is_late).alias("late_count"),
                F.max("synced_at").alias("max_synced_at"),
            )
        )

    return publish_partial_aggregates(
        deliveries_df, warehouse, HOURLY_QUALITY_TABLE, aggregate_batch
    )


def get_hourly_quality(warehouse: Warehouse) -> DataFrame:
    """Return the hourly quality metrics, including the current partial hour."""
    count_exprs = (
        F.sum(name).alias(name)
        for name in ("delivery_count", "invalid_count", "late_count")
    )
    return (
        warehouse.rows(HOURLY_QUALITY_TABLE)
        .groupBy("source_name", "hour_start")
        .agg(*count_exprs, F.max("max_synced_at").alias("max_synced_at"))
    )
