"""Arrival-order deduplication and late-data detection for deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tidegate.functions import times
from tidegate.operators.ordering import with_preceding_max
from tidegate.operators.staging import HASH

ARRIVAL_ORDER = ["received_at", "delivery_id"]


def get_first_arrivals(
    valid_df: DataFrame, group_column: str, *extra_columns: str
) -> DataFrame:
    """Return the earliest delivery for each ``group_column`` value and content hash."""
    first_arrival = F.min(struct(*ARRIVAL_ORDER, *extra_columns)).alias("first")
    return (
        valid_df.groupBy(group_column, HASH)
        .agg(first_arrival)
        .select(group_column, HASH, "first.*")
    )


def with_high_watermarks(valid_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each source's first arrivals with its high watermark, the latest prior sync time."""
    first_arrivals_df = get_first_arrivals(
        valid_df, "source_name", "synced_at", *extra_columns
    )
    return with_preceding_max(
        first_arrivals_df, ["source_name"], ARRIVAL_ORDER, "synced_at", "high_mark"
    )


def is_too_late(overlap_minutes: int) -> Column:
    """Return whether the sync time lags ``high_mark`` by more than the overlap window."""
    is_late = col("synced_at") < times.add_minutes(col("high_mark"), -overlap_minutes)
    return is_late.eqNullSafe(True)


def compute_overlap_losses(valid_df: DataFrame, overlaps: Sequence[int]) -> DataFrame:
    """Count the missed records and affected sources for each overlap window, given in minutes."""
    missed_counts = array(*(count_if(is_too_late(minutes)) for minutes in overlaps))
    source_counts_df = (
        with_high_watermarks(valid_df)
        .groupBy("source_name")
        .agg(count("*").alias("records"), missed_counts.alias("missed"))
    )
    totals = [
        struct(
            lit(minutes).alias("overlap_minutes"),
            zeroifnull(F.sum("records")).alias("record_count"),
            zeroifnull(F.sum(col("missed")[index])).alias("missed_count"),
            count_if(col("missed")[index] > 0).alias("affected_source_count"),
        )
        for index, minutes in enumerate(overlaps)
    ]
    return source_counts_df.agg(array(*totals).alias("totals")).select(inline("totals"))
