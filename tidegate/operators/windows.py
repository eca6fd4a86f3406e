"""Extraction windows: inclusive sync time ranges with a lookback before the watermark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lag,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from tidegate.contract import Contract
from tidegate.functions import times
from tidegate.operators import scans
from tidegate.operators.ledger import (
    STARTED_AT,
    WINDOW_END,
    WINDOW_START,
    has_succeeded,
    filter_succeeded_runs,
)
from tidegate.operators.records import RECORD, pack_records
from tidegate.settings import IngestSettings

EMPTY_SOURCE = "empty_source"
REVERSED_WINDOW = "reversed_window"
FIRST_RUN = "first_run"
INCREMENTAL = "incremental"


def sync_times(df: DataFrame, source: Column, sync_column: str) -> DataFrame:
    """Select each row's ``source_name`` and its parsed sync time as ``synced_at``."""
    return df.select(
        source.alias("source_name"),
        times.parse_utc(col(sync_column)).alias("synced_at"),
    )


def get_high_watermarks(sync_times_df: DataFrame) -> DataFrame:
    """Return the latest sync time for each source, or null if it has none."""
    return sync_times_df.groupBy("source_name").agg(
        F.max("synced_at").alias("high_watermark")
    )


def get_committed_watermarks(runs: DataFrame) -> DataFrame:
    """Return the highest watermark committed by a successful run of each source."""
    return (
        filter_succeeded_runs(runs)
        .groupBy("source_name")
        .agg(F.max("committed_watermark").alias("committed_watermark"))
    )


def plan_windows(
    sync_times_df: DataFrame, runs: DataFrame, settings: IngestSettings
) -> DataFrame:
    """Plan and classify the next extraction window for every source in either input."""
    committed_watermark = when(has_succeeded(), col("committed_watermark"))
    watermarks = (
        sync_times_df.unionByName(
            runs.select(
                "source_name", committed_watermark.alias("committed_watermark")
            ),
            allowMissingColumns=True,
        )
        .groupBy("source_name")
        .agg(
            F.max("committed_watermark").alias("committed_watermark"),
            F.max("synced_at").alias("window_end"),
        )
    )
    watermark = col("committed_watermark")
    end = col("window_end")
    start = coalesce(
        times.add_minutes(watermark, -settings.overlap_minutes),
        times.timestamp_literal(settings.initial_start),
    )
    window_status = (
        when(end.isNull(), EMPTY_SOURCE)
        .when(start > end, REVERSED_WINDOW)
        .when(watermark.isNull(), FIRST_RUN)
        .otherwise(INCREMENTAL)
    )
    return watermarks.select(
        "source_name",
        watermark,
        start.alias("window_start"),
        end,
        window_status.alias("verdict"),
    )


def scan_window(
    df: DataFrame,
    contract: Contract,
    start: datetime,
    end: datetime,
    include_malformed: bool = False,
) -> DataFrame:
    """Return the rows synced in a window, optionally including rows with a malformed sync time.

    The two sets are scanned separately so the window bounds are always pushed down. For a large
    table, only files with matching rows are read in full, and the window is spread across all cores.
    """
    window_df = scans.balanced(
        df.filter(times.text_between(col(contract.sync_column), start, end))
    )
    return (
        window_df.union(scan_malformed(df, contract))
        if include_malformed
        else window_df
    )


def scan_malformed(df: DataFrame, contract: Contract) -> DataFrame:
    """Return rows with a malformed sync time, reading only that column from files with none."""
    return scans.narrowed(df.filter(times.is_malformed(col(contract.sync_column))))


def scan_source_windows(
    df: DataFrame, runs: DataFrame, contract: Contract, include_malformed: bool = False
) -> DataFrame:
    """Return the rows in each source's run window as packed records tagged with that run.

    Only the range from the earliest window start to the latest window end is scanned.
    """
    scan_range = runs.agg(
        unix_micros(F.min(WINDOW_START)), unix_micros(F.max(WINDOW_END))
    ).first()
    start, end = (times.from_micros(micros or 0) for micros in scan_range)
    sync_text = col(contract.sync_column)
    run_windows = runs.select(
        *_run_columns(), col("source_name").alias(contract.source_column)
    )
    scanned_df = scan_window(df, contract, start, end, include_malformed)
    return (
        pack_records(scanned_df, contract, contract.source_column, contract.sync_column)
        .join(run_windows, contract.source_column)
        .filter(_in_window(sync_text) | times.is_malformed(sync_text))
        .select("batch_id", "observed_at", RECORD)
    )


def plan_daily_windows(
    df: DataFrame, contract: Contract, overlap_minutes: int
) -> DataFrame:
    """Plan the windows that daily runs would have used, each ending at its day's latest sync time.

    ``sync_days`` lists the dates a window can contain rows for: its batch date and overlap dates.
    ``checksum`` changes when a row on the batch date is inserted, updated or deleted.
    """
    synced_at = times.parse_utc(col(contract.sync_column)).alias("synced_at")
    content_hash = xxhash64(*contract.names()).cast("decimal(20,0)").alias("content")
    window_ends = (
        df.select(synced_at, content_hash)
        .dropna(subset="synced_at")
        .groupBy(times.utc_date(col("synced_at")).alias("batch_date"))
        .agg(
            F.max("synced_at").alias(WINDOW_END),
            F.hex(xxhash64(F.sum("content"))).alias("checksum"),
        )
    )
    previous_end = lag(WINDOW_END).over(
        Window.partitionBy(lit(0)).orderBy("batch_date")
    )
    overlap_start = times.add_minutes(previous_end, -overlap_minutes)
    overlap_days = times.dates_between(
        times.utc_date(overlap_start), times.utc_date(previous_end)
    )
    return window_ends.withColumns(
        {
            WINDOW_START: coalesce(
                overlap_start, times.utc_midnight(col("batch_date"))
            ),
            "sync_days": concat(coalesce(overlap_days, array()), array("batch_date")),
        }
    )


def scan_daily_windows(df: DataFrame, runs: DataFrame, contract: Contract) -> DataFrame:
    """Return one source's rows, once per matching ``plan_daily_windows`` run, tagged with that run.

    The range join uses the date as an equi-join key, so each row is checked against few windows.
    """
    sync_text = col(contract.sync_column)
    run_windows = runs.select(*_run_columns(), explode("sync_days").alias("_sync_day"))
    dated_df = df.withColumn("_sync_day", times.parse_date(sync_text))
    return (
        dated_df.join(run_windows, "_sync_day")
        .filter(_in_window(sync_text))
        .drop("_sync_day")
    )


def _run_columns() -> list[Column | str]:
    return ["batch_id", col(STARTED_AT).alias("observed_at"), WINDOW_START, WINDOW_END]


def _in_window(sync_text: Column) -> Column:
    return times.parse_utc(sync_text).between(col(WINDOW_START), col(WINDOW_END))
