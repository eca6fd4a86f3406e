"""Exact and approximate profiles of the order source."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tidegate.operators import keys, ledger, order_profile, profiling, sketches, staging
from tidegate.operators.marts import DATE
from tidegate.operators.staging import HASH
from tidegate.orders import AMOUNT_COLUMNS, IDENTIFIER_COLUMN, SOURCE_COLUMN
from tidegate.plans import publish
from tidegate.queries.workspace import (
    filter_backlog_runs,
    read_dated_orders,
    create_warehouse,
)
from tidegate.settings import utc_now
from tidegate.sources.export import Export

ORDER_LINE_COLUMNS = ("order_sn", "item_id", "model_id")
SKU_COLUMNS = ("item_sku", "model_sku")
KEY_CANDIDATES = (
    ("pkid",),
    ("order_sn",),
    ORDER_LINE_COLUMNS,
    (*ORDER_LINE_COLUMNS, *SKU_COLUMNS),
    (*ORDER_LINE_COLUMNS, *SKU_COLUMNS, "synced_at"),
)
KEY_SEARCH_COLUMNS = (
    "pkid",
    *ORDER_LINE_COLUMNS,
    *SKU_COLUMNS,
    "create_time",
    "synced_at",
)
NEAR_KEY_MIN_DISTINCT_RATIO = Fraction(95, 100)
PERCENTILES = (1, 25, 50, 75, 99)
# Low enough that estimation error cannot exclude a SKU that accounts for 1% of the rows.
FREQUENT_VALUE_MIN_SHARE = 0.0075
SAMPLE_SIZE = 5


def profile_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the source's row count, identifier cardinality and time coverage."""
    return order_profile.volume(Export(spark, folder).orders)


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in the source's required fields."""
    return order_profile.completeness(Export(spark, folder).orders)


def profile_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Profile value ranges and anomalies for quantity and four amount columns."""
    return order_profile.ranges(Export(spark, folder).orders)


def profile_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count source rows per order status, most frequent first."""
    return order_profile.status(Export(spark, folder).orders)


def profile_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Profile source rows with out-of-order lifecycle timestamps."""
    return order_profile.lifecycle(Export(spark, folder).orders)


def profile_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often masked identifiers are duplicated."""
    return order_profile.collisions(Export(spark, folder).orders)


def profile_watermark_density(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how many source rows share the same sync timestamp."""
    return order_profile.watermark_density(Export(spark, folder).orders)


def source_profile_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all seven profile sections on one source snapshot and store them in long format."""
    stored_df = publish.publish_source_profile(
        create_warehouse(spark), Export(spark, folder).orders, utc_now()
    )
    return stored_df.select(
        "section", "subject", "metric", "number_value", "text_value"
    )


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw rows of each successful backlog run and insert each profile if absent."""
    export = Export(spark, folder)
    profiles_df = order_profile.build_batch_profiles(
        ledger.filter_succeeded_runs(filter_backlog_runs(export.runs)), export.raw
    )
    return publish.insert_if_absent(
        create_warehouse(spark),
        "profile_history",
        profiles_df,
        ["batch_id", "query_version"],
    )


def profile_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every source column."""
    return profiling.profile_columns(Export(spark, folder).orders)


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each single or composite candidate key uniquely identifies source rows."""
    return keys.candidate_keys(Export(spark, folder).orders, KEY_CANDIDATES)


def minimal_key_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minimal column combinations with a distinct ratio of at least 95%."""
    return keys.find_minimal_near_keys(
        Export(spark, folder).orders, KEY_SEARCH_COLUMNS, NEAR_KEY_MIN_DISTINCT_RATIO
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in every source column."""
    return sketches.estimate_column_cardinality(Export(spark, folder).orders)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the amount columns per connection."""
    return sketches.estimate_quantiles(
        Export(spark, folder).orders, SOURCE_COLUMN, AMOUNT_COLUMNS, PERCENTILES
    )


def approx_frequent_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent SKUs with their estimated row counts."""
    return sketches.estimate_frequent_values(
        Export(spark, folder).orders, "item_sku", FREQUENT_VALUE_MIN_SHARE
    )


def approx_rolling_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily masked identifier sketches and estimate rolling distinct counts from them."""
    daily_df = sketches.build_daily_sketches(
        read_dated_orders(spark, folder), IDENTIFIER_COLUMN
    )
    stored_df = publish.upsert_by_keys(
        create_warehouse(spark), "identifier_sketches", daily_df, [DATE]
    )
    return sketches.estimate_rolling_distinct(stored_df)


def approx_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of staged hashes and probe it with the raw table's hashes."""
    export = Export(spark, folder)
    bloom_df = sketches.build_bloom_filter(export.staged, HASH)
    stored_df = publish.replace_table(
        create_warehouse(spark), "staged_hash_filter", bloom_df
    )
    hash_counts_df = export.raw.groupBy(HASH).agg(count("*").alias("row_count"))
    return sketches.probe_bloom_filter(hash_counts_df, HASH, stored_df, "maybe_staged")


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of five staged records per connection and status."""
    strata = [SOURCE_COLUMN, "order_status"]
    return staging.stratified_sample(Export(spark, folder).staged, strata, SAMPLE_SIZE)
