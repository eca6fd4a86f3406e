"""Daily summary marts that contain only aggregates.

The marts count rows rather than orders or customers, and never sum monetary amounts. Masked
identifiers collide and order-level amounts repeat on every line, so those figures would be wrong.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tidegate.functions import times
from tidegate.operators import ledger, rules
from tidegate.settings import REPORT_DAYS, utc_now

DATE = "metric_date"
NULL_LABEL = "<NULL>"
FAILURE_COUNT_COLUMNS = [
    "failed_quality_rule_count",
    "warning_quality_failure_count",
    "error_quality_failure_count",
]


def with_metric_date(df: DataFrame, sync_column: str) -> DataFrame:
    """Keep rows with a well-formed sync timestamp and add its date as ``metric_date``."""
    sync_text = col(sync_column)
    return df.filter(times.is_well_formed(sync_text)).withColumn(
        DATE, sync_text.try_cast("date")
    )


def summarize_quality_by_batch(results: DataFrame) -> DataFrame:
    """Count quality results and failures per batch, with failures broken down by severity."""
    is_failed = col("status") == rules.FAILED
    severity = col("severity")
    counts = results.groupBy("batch_id").agg(
        count("*").alias("result_count"),
        count_if(is_failed).alias("failed_quality_rule_count"),
        count_if(is_failed & (severity == rules.WARNING)).alias(
            "warning_quality_failure_count"
        ),
        count_if(is_failed & (severity == rules.ERROR)).alias(
            "error_quality_failure_count"
        ),
    )
    return counts.withColumn("is_blocked", col("error_quality_failure_count") > 0)


def get_schema_hash_by_batch(snapshots: DataFrame) -> DataFrame:
    """Return one schema hash per batch, taking the maximum if it recorded multiple tables."""
    return snapshots.groupBy("batch_id").agg(F.max("schema_hash").alias("schema_hash"))


def build_daily_source_health(
    runs: DataFrame, results: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Summarize runs, records, rule failures, watermark and schema per source and UTC start date.

    Results and snapshots are first aggregated to one row per batch to avoid join fan-out.
    """
    batches = runs.join(summarize_quality_by_batch(results), "batch_id", "left").join(
        get_schema_hash_by_batch(snapshots), "batch_id", "left"
    )
    sum_columns = {
        "extracted_record_count": "extracted_count",
        "loaded_record_count": "loaded_count",
        "rejected_record_count": "rejected_count",
    } | {name: name for name in FAILURE_COUNT_COLUMNS}
    schema_sort_key = when(col("schema_hash").isNotNull(), struct(*ledger.RUN_ORDER))
    return batches.groupBy(
        times.utc_date(col(ledger.STARTED_AT)).alias(DATE), "source_name"
    ).agg(
        count("*").alias("run_count"),
        count_if(ledger.has_succeeded()).alias("succeeded_run_count"),
        count_if(col("status") == ledger.FAILED).alias("failed_run_count"),
        *(
            zeroifnull(F.sum(column)).alias(name)
            for name, column in sum_columns.items()
        ),
        F.max("committed_watermark").alias("latest_committed_watermark"),
        max_by("schema_hash", schema_sort_key).alias("latest_schema_hash"),
    )


def build_health_report(
    runs: DataFrame,
    results: DataFrame,
    snapshots: DataFrame,
    source_name: str,
    days: int = REPORT_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Return daily health metrics for one source, newest first.

    The report starts ``days - 1`` days before ``as_of``, which defaults to today in UTC.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    if not source_name.strip():
        raise ValueError("source_name cannot be blank")
    start_date = (as_of or utc_now().date()) - timedelta(days=days - 1)
    cutoff = times.timestamp_literal(datetime.combine(start_date, time.min, UTC))
    recent_runs = runs.filter(
        (col("source_name") == source_name) & (col(ledger.STARTED_AT) >= cutoff)
    )
    results, snapshots = (
        df.join(recent_runs, "batch_id", "left_semi") for df in (results, snapshots)
    )
    return build_daily_source_health(recent_runs, results, snapshots).orderBy(
        desc(DATE)
    )


def build_daily_freshness(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize freshness per source and day, using each batch's latest freshness result."""
    latest_checks = (
        results.filter(col("rule_code") == rules.SOURCE_FRESHNESS)
        .groupBy("batch_id")
        .agg(
            max_by("observed_value", "result_id").alias("lag"),
            max_by(col("status") == rules.FAILED, "result_id").alias("is_stale"),
        )
    )
    return (
        latest_checks.join(runs, "batch_id")
        .groupBy(times.utc_date(col(ledger.STARTED_AT)).alias(DATE), "source_name")
        .agg(
            count("*").alias("check_count"),
            count_if("is_stale").alias("stale_count"),
            F.min("lag").alias("min_lag_minutes"),
            F.max("lag").alias("max_lag_minutes"),
            avg(col("lag").cast("double")).alias("mean_lag_minutes"),
        )
    )


def build_daily_distribution(dated_df: DataFrame, column: str) -> DataFrame:
    """Return the daily row count and share for each value of a categorical column."""
    counts = dated_df.groupBy(
        DATE, coalesce(column, lit(NULL_LABEL)).alias(column)
    ).agg(count("*").alias("row_count"))
    daily_totals = counts.groupBy(DATE).agg(F.sum("row_count").alias("day_count"))
    return counts.join(daily_totals, DATE).select(
        *counts.columns, (col("row_count") / col("day_count")).alias("row_share")
    )


def build_sku_activity(dated_df: DataFrame) -> DataFrame:
    """Count rows, cancelled rows and distinct models per SKU and day, and rank SKUs by row count.

    Ranks are derived from the number of SKUs with each row count. A day with n rows has fewer than
    sqrt(2n) distinct counts, so no single task has to sort all of a day's SKUs.
    """
    activity = (
        dated_df.dropna(subset="item_sku")
        .groupBy(DATE, "item_sku")
        .agg(
            count("*").alias("row_count"),
            count_if(col("order_status") == "CANCELLED").alias("cancelled_row_count"),
            count_distinct("model_sku").alias("model_sku_count"),
        )
    )
    cumulative_skus = F.sum("count").over(
        Window.partitionBy(DATE).orderBy(desc("row_count"))
    )
    ranks = (
        activity.groupBy(DATE, "row_count")
        .count()
        .select(
            DATE,
            "row_count",
            (cumulative_skus - col("count") + 1).alias("activity_rank"),
        )
    )
    return activity.join(ranks, [DATE, "row_count"]).select(
        *activity.columns, "activity_rank"
    )
