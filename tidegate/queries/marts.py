"""Jobs that build the published marts and the health report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators import ledger, marts
from tidegate.plans import publish
from tidegate.queries.workspace import read_dated_orders, create_warehouse
from tidegate.settings import REPORT_DAYS
from tidegate.sources.export import Export


def daily_source_health(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every source's daily runs, record counts, failed rules, watermark and schema."""
    export = Export(spark, folder)
    health_df = marts.build_daily_source_health(
        export.runs, export.results, export.snapshots
    )
    return publish.replace_table(
        create_warehouse(spark), "daily_source_health", health_df
    )


def health_report(
    spark: SparkSession,
    folder: str,
    source_name: str = "conn-000001",
    days: int = REPORT_DAYS,
    as_of: date = date(2026, 1, 31),
) -> DataFrame:
    """Return a source's recent daily health, newest first, without querying the source."""
    export = Export(spark, folder)
    return marts.build_health_report(
        export.runs, export.results, export.snapshots, source_name, days, as_of
    )


def quality_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failed quality rules per batch, in total and by severity."""
    return marts.summarize_quality_by_batch(Export(spark, folder).results)


def schema_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schema hash that the health mart reports for each batch."""
    return marts.get_schema_hash_by_batch(Export(spark, folder).snapshots)


def status_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily distribution of source rows by order status."""
    distribution_df = marts.build_daily_distribution(
        read_dated_orders(spark, folder), "order_status"
    )
    return publish.overwrite_date_partitions(
        create_warehouse(spark), "status_mart", distribution_df
    )


def sku_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each SKU's daily activity as row counts."""
    activity_df = marts.build_sku_activity(read_dated_orders(spark, folder))
    return publish.overwrite_date_partitions(
        create_warehouse(spark), "sku_activity_mart", activity_df
    )


def freshness_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily data freshness for each source."""
    export = Export(spark, folder)
    freshness_df = marts.build_daily_freshness(export.results, export.runs)
    return publish.overwrite_date_partitions(
        create_warehouse(spark), "freshness_mart", freshness_df
    )


def rolling_source_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's rolling seven-day reliability against its daily schedule."""
    return ledger.compute_rolling_reliability(Export(spark, folder).runs)
