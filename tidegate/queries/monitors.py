"""Drift monitors and baseline models. They flag anomalous rows and days without rejecting data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, col, isnull, lit

from tidegate.functions import times
from tidegate.operators import drift, expectations, fences, models, records
from tidegate.operators.marts import DATE
from tidegate.orders import AMOUNT_COLUMNS, SOURCE_COLUMN, SYNC_COLUMN, outlier_features
from tidegate.plans import publish
from tidegate.queries.workspace import read_dated_orders, create_warehouse
from tidegate.sources.export import Export

EXPECTATIONS_TRAINING_CUTOFF = date(2026, 4, 1)
SHIPPING_MODEL_TRAINING_CUTOFF = date(2026, 4, 10)
SHIPPING_FEATURES = ("payment_method", "cod", "shipping_carrier", "fulfillment_flag")


def status_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect order statuses that appear or disappear between days for each connection."""
    return drift.detect_category_drift(
        read_dated_orders(spark, folder), SOURCE_COLUMN, "order_status"
    )


def metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sudden daily changes in volume, null rate, freshness and price range."""
    metrics = {
        "null_update_time_rate": avg(isnull("update_time").cast("int")),
        "max_original_price": F.max("original_price"),
    }
    return drift.detect_metric_drift(
        drift.compute_daily_metrics(
            read_dated_orders(spark, folder), SYNC_COLUMN, metrics
        )
    )


def amount_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure week-over-week distribution drift for each amount column."""
    return drift.compute_weekly_distribution_drift(
        read_dated_orders(spark, folder), ("total_order_value", *AMOUNT_COLUMNS)
    )


def robust_range_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outlier bounds for quantity and each amount column."""
    return fences.compute_outlier_bounds(
        Export(spark, folder).orders, ("quantity", *AMOUNT_COLUMNS)
    )


def learned_column_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Learn and store expectations from valid rows before April, then check later valid rows."""
    export = Export(spark, folder)
    valid_df = records.filter_valid_rows(export.orders, export.contract)
    is_training = col(SYNC_COLUMN) < EXPECTATIONS_TRAINING_CUTOFF.isoformat()
    learned_df = expectations.learn_expectations(
        valid_df.filter(is_training), export.contract
    )
    stored_df = publish.replace_table(
        create_warehouse(spark), "column_expectations", learned_df
    )
    return expectations.check_expectations(
        valid_df.filter(~is_training), stored_df
    ).select(
        "column_name",
        "kind",
        col("lower_bound").cast("decimal(19,3)"),
        col("upper_bound").cast("decimal(19,3)"),
        array_size("allowed").alias("allowed_count"),
        "violation_count",
    )


def volume_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit trend and weekly seasonality to each connection's daily volume and flag anomalies."""
    return models.fit_volume_baseline(read_dated_orders(spark, folder), SOURCE_COLUMN)


def ship_before_pay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well payment and shipping features predict ship-before-pay on holdout rows."""
    pay_time = col("pay_time")
    shipped_time = col("shipped_time")
    df = read_dated_orders(spark, folder).filter(
        times.is_well_formed(pay_time) & times.is_well_formed(shipped_time)
    )
    is_training = col(DATE) < lit(SHIPPING_MODEL_TRAINING_CUTOFF)
    return models.predict_anomaly_rates(
        df, SHIPPING_FEATURES, shipped_time < pay_time, is_training
    )


def record_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank distinct valid records by outlier score over amounts, quantity and lifecycle gaps."""
    export = Export(spark, folder)
    return models.compute_outlier_scores(
        export.orders, export.contract, outlier_features()
    )
