"""Validation, standardization and fingerprinting of whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from tidegate.contract import ColumnSpec, Contract, ColumnKind
from tidegate.operators import payloads, profiling, records
from tidegate.orders import DATETIME_COLUMNS, SOURCE_COLUMN, SYNC_COLUMN
from tidegate.plans import publish
from tidegate.queries.workspace import create_warehouse
from tidegate.session import repartition_if_small
from tidegate.sources.export import Export

EVENTS_CONTRACT = Contract(
    "events",
    (
        ColumnSpec(1, "event_id", "bigint", is_nullable=False),
        ColumnSpec(2, "ts", "datetime2"),
        ColumnSpec(3, "user_id", "bigint"),
        ColumnSpec(4, "event_type", "nvarchar"),
        ColumnSpec(5, "props", "nvarchar"),
    ),
)


def fingerprint_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical JSON and hash of each distinct valid source record."""
    export = Export(spark, folder)
    return records.count_rows_by_content(export.orders, export.contract)


def fingerprint_events(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint the ``events`` table, which has typed timestamps, using its own contract."""
    events_df = records.format_timestamps(
        repartition_if_small(Export(spark, folder)[EVENTS_CONTRACT.table])
    )
    packed_df = records.pack_records(
        events_df, EVENTS_CONTRACT, "event_id", col("ts").alias("ts_text")
    )
    return records.with_fingerprint(packed_df, EVENTS_CONTRACT).select(
        "event_id", "ts_text", col("fingerprint").alias("source_row_hash")
    )


def summarize_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run validation, counting valid and rejected rows by connection and defect."""
    export = Export(spark, folder)
    validated_df = records.validate_rows(export.orders, export.contract, SOURCE_COLUMN)
    return validated_df.groupBy(
        SOURCE_COLUMN, isnull("defect").alias("is_valid"), "defect"
    ).agg(count("*").alias("row_count"))


def validate_datetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, malformed, impossible and valid datetimes per connection and column."""
    return profiling.profile_datetime_validity(
        Export(spark, folder).orders, SOURCE_COLUMN, DATETIME_COLUMNS
    )


def normalize_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Store the source with NFC-normalized text and return counts of changed or merged values."""
    export = Export(spark, folder)
    text_columns = export.contract.names(ColumnKind.TEXT)
    standardized_df = profiling.standardize_text(export.orders, text_columns)
    publish.replace_table(
        create_warehouse(spark), "standardized_orders", standardized_df
    )
    return profiling.measure_standardization_impact(export.orders, text_columns)


def parse_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each readable delivery's sync string as a UTC timestamp and flag invalid watermarks."""
    return payloads.parse_watermarks(Export(spark, folder).feed, SYNC_COLUMN)


def normalize_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert payload amounts and weights to canonical form and flag non-numeric values."""
    export = Export(spark, folder)
    return payloads.canonicalize_decimals(export.feed, export.contract)


def validate_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and invalid payload values per source and integer column."""
    export = Export(spark, folder)
    return payloads.profile_integer_validity(export.feed, export.contract)


def find_field_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find deliveries whose fields do not exactly match the contract."""
    export = Export(spark, folder)
    return payloads.find_field_set_mismatches(export.feed, export.contract)
