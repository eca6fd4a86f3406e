"""Run ledger statuses, run ordering, and per-source analysis of run history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tidegate.functions import times
from tidegate.operators.frames import union_all
from tidegate.operators.ordering import with_preceding_max, with_running_totals
from tidegate.session import get_shuffle_partitions
from tidegate.settings import RETRIES, RUN_LIMIT_MINUTES

RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"
STATUSES = (RUNNING, SUCCEEDED, FAILED)

STARTED_AT = "extraction_started_at"
ENDED_AT = "extraction_ended_at"
WINDOW_START = "overlap_start_synced_at"
WINDOW_END = "extraction_end_synced_at"
RUN_ORDER = [STARTED_AT, "batch_id"]
COUNT_COLUMNS = ["extracted_count", "loaded_count", "duplicate_count", "rejected_count"]

PAIRS_PER_CHUNK = 10_000


def has_succeeded() -> Column:
    """Return a predicate that matches successful runs."""
    return col("status") == SUCCEEDED


def filter_succeeded_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs, the only ones whose rows and watermark are committed."""
    return runs.filter(has_succeeded())


def is_active(as_of: Column, timeout_minutes: int = RUN_LIMIT_MINUTES) -> Column:
    """Return whether a run is active at ``as_of``. Runs past the timeout are considered dead."""
    started_at = col(STARTED_AT)
    within_timeout = (started_at <= as_of) & (
        as_of < times.add_minutes(started_at, timeout_minutes)
    )
    return (col("status") == RUNNING) & within_timeout


def close_runs(runs: DataFrame, error: Column) -> DataFrame:
    """Mark runs with an ``error`` as failed. The rest keep their counts and commit a watermark."""
    succeeded = error.isNull()
    return runs.withColumns(
        {
            "status": when(succeeded, SUCCEEDED).otherwise(FAILED),
            "committed_watermark": when(succeeded, col(WINDOW_END)),
            "error_summary": error,
        }
        | {name: when(succeeded, col(name)) for name in COUNT_COLUMNS}
    )


def fill_contract_version(runs: DataFrame) -> DataFrame:
    """Default the contract version to 1 for runs that predate versioning. Keep stored values."""
    stored_version = (
        col("hash_contract_version")
        if "hash_contract_version" in runs.columns
        else None
    )
    return runs.withColumn(
        "hash_contract_version", coalesce(lit(stored_version), lit(1)).cast("smallint")
    )


def find_failure_streaks(runs: DataFrame, max_retries: int = RETRIES) -> DataFrame:
    """Return each source's streaks of consecutive unsuccessful runs, with their recovery times."""
    sort_key = struct(*RUN_ORDER)
    is_success = col("success").isNotNull()
    flagged_runs = runs.select(
        "source_name", *RUN_ORDER, when(has_succeeded(), sort_key).alias("success")
    )
    # A failure streak and the successful run that ends it share the same preceding success.
    return (
        with_preceding_max(
            flagged_runs, ["source_name"], RUN_ORDER, "success", "last_success"
        )
        .groupBy("source_name", "last_success")
        .agg(
            F.min(when(~is_success, sort_key)).alias("first"),
            count_if(~is_success).alias("attempt_count"),
            F.min(col("success")[STARTED_AT]).alias("recovered_at"),
        )
        .filter(col("attempt_count") > 0)
        .select(
            col("first")["batch_id"].alias("first_batch_id"),
            "source_name",
            col("first")[STARTED_AT].alias("started_at"),
            "attempt_count",
            (col("attempt_count") > max_retries).alias("retries_exhausted"),
            "recovered_at",
        )
    )


def find_concurrent_runs(
    runs: DataFrame, timeout_minutes: int = RUN_LIMIT_MINUTES
) -> DataFrame:
    """Return pairs of overlapping runs of the same source, which could race on the watermark.

    A run with no end time is treated as active until it times out. In run order, a run overlaps
    exactly those later runs that start before it ends. A single sweep over start and end events
    finds that index range, so only overlapping pairs are generated.
    """
    intervals = _index_run_intervals(runs, timeout_minutes)
    # A run that hung for months overlaps many others, so split ranges into chunks to avoid skew.
    chunk_start = col("chunk")
    last_index = col("last_partner")
    chunk_indices = sequence(
        chunk_start, least(chunk_start + PAIRS_PER_CHUNK - 1, last_index)
    )
    overlaps = (
        intervals.filter(last_index > col("place"))
        .withColumn(
            "chunk",
            explode(sequence(col("place") + 1, last_index, lit(PAIRS_PER_CHUNK))),
        )
        .repartition(get_shuffle_partitions(runs.sparkSession), "batch_id", "chunk")
        .select(
            "source_name",
            col("batch_id").alias("earlier_batch_id"),
            col("end").alias("earlier_end"),
            explode(chunk_indices).alias("place"),
        )
    )
    return overlaps.join(intervals, ["source_name", "place"]).select(
        "earlier_batch_id",
        col("batch_id").alias("later_batch_id"),
        "source_name",
        col("start").alias("overlap_start"),
        least("end", "earlier_end").alias("overlap_end"),
    )


def find_coverage_gaps(runs: DataFrame, sync_times: DataFrame) -> DataFrame:
    """Return the gaps between each source's successful extraction windows, with row counts.

    ``sync_times`` must have ``source_name`` and ``synced_at``. Windows and sync times are swept
    together: any event after the latest preceding window end belongs to the gap starting there.
    """
    extraction_windows = (
        filter_succeeded_runs(runs)
        .filter(col(WINDOW_START) <= col(WINDOW_END))
        .groupBy("source_name", col(WINDOW_START).alias("at"))
        .agg(F.max(WINDOW_END).alias("until"), lit(0).cast("bigint").alias("rows"))
    )
    sync_counts = (
        sync_times.filter(
            col("synced_at") < extraction_windows.agg(F.max("at")).scalar()
        )
        .groupBy("source_name", col("synced_at").alias("at"))
        .agg(count("*").alias("rows"))
    )
    events = with_preceding_max(
        union_all([extraction_windows, sync_counts]),
        ["source_name"],
        ["at", "rows"],
        "until",
        "gap_start",
    )
    return (
        events.filter(col("at") > col("gap_start"))
        .groupBy("source_name", "gap_start")
        .agg(
            F.min(when(col("until").isNotNull(), col("at"))).alias("gap_end"),
            F.sum("rows").alias("source_row_count"),
        )
        .filter(col("gap_end").isNotNull())
    )


def compute_rolling_reliability(runs: DataFrame) -> DataFrame:
    """Compute rolling 7-day metrics from each source's first run, including dates with no runs."""
    daily_stats = runs.groupBy(
        "source_name", times.utc_date(col(STARTED_AT)).alias("metric_date")
    ).agg(
        count("*").alias("runs"),
        count_if(has_succeeded()).alias("successes"),
        F.max(when(has_succeeded(), col("committed_watermark"))).alias("reached"),
    )
    date_spine = (
        daily_stats.groupBy("source_name")
        .agg(F.min("metric_date").alias("first"))
        .withColumn("last", runs.agg(times.utc_date(F.max(STARTED_AT))).scalar())
        .select(
            "source_name",
            explode(times.dates_between(col("first"), col("last"))).alias(
                "metric_date"
            ),
        )
    )
    filled_stats = date_spine.join(
        daily_stats, ["source_name", "metric_date"], "left"
    ).fillna(0)
    # Each source has one row per date at this point, regardless of its run count.
    source_window = Window.partitionBy("source_name").orderBy("metric_date")
    rolling_window = source_window.rowsBetween(-6, 0)
    return filled_stats.select(
        "source_name",
        "metric_date",
        F.sum("runs").over(rolling_window).alias("run_count_7d"),
        F.sum("successes").over(rolling_window).alias("succeeded_count_7d"),
        count_if(col("successes") == 0).over(rolling_window).alias("missed_days_7d"),
        F.max("reached").over(source_window).alias("watermark"),
    )


def _index_run_intervals(runs: DataFrame, timeout_minutes: int) -> DataFrame:
    """Return each run's active interval and its index in run order (``place``).

    ``last_partner`` is the index of the last run that starts before this one ends.
    """
    end = coalesce(ENDED_AT, times.add_minutes(col(STARTED_AT), timeout_minutes))
    intervals = runs.select(
        "source_name", "batch_id", col(STARTED_AT).alias("start"), end.alias("end")
    )
    endpoints = array(
        struct(col("start").alias("at"), lit(1).alias("opens")),
        struct(col("end").alias("at"), lit(0).alias("opens")),
    )
    events = with_running_totals(
        intervals.filter(col("end") > col("start")).select(
            "source_name", "batch_id", inline(endpoints)
        ),
        ["source_name"],
        ["at", "opens", "batch_id"],
        {"started": "opens"},
    )
    return events.groupBy("source_name", "batch_id").agg(
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        F.min("started").alias("place"),
        F.max("started").alias("last_partner"),
    )
