"""Publish marts, profiles and summaries. Each function returns the data as readers will see it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tidegate.functions import times
from tidegate.operators import order_profile, run_events, schemas
from tidegate.operators.marts import DATE
from tidegate.session import materialize
from tidegate.sources.warehouse import Table, Warehouse


def replace_table(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the table's new contents and register a temp view of the same name."""
    published_df = warehouse.add(Table.like(df, table_name), df)
    published_df.createOrReplaceTempView(table_name)
    return published_df


def overwrite_date_partitions(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> DataFrame:
    """Overwrite the date partitions present in ``df``, leaving other partitions unchanged."""
    table = Table.like(df, table_name, DATE)
    with warehouse.begin() as txn:
        # Rebalance so that one task writes a small date partition and many share a large one.
        txn.write_days(table, df.hint("rebalance", DATE))
    return warehouse.latest_by_day(table)


def upsert_by_keys(
    warehouse: Warehouse, table_name: str, df: DataFrame, keys: list[str]
) -> DataFrame:
    """Upsert ``df`` into the table, replacing existing rows with the same keys."""
    table = Table.like(df, table_name)
    warehouse.add(table, df)
    return warehouse.latest_by_key(table, keys)


def insert_if_absent(
    warehouse: Warehouse, table_name: str, df: DataFrame, keys: list[str]
) -> DataFrame:
    """Append only rows whose keys are not already in the table, so reruns are idempotent."""
    table = Table.like(df, table_name)
    with warehouse.begin(exclusive=[table]) as txn:
        txn.write(table, df.join(warehouse.rows(table), keys, "left_anti"))
    return warehouse.rows(table)


def publish_source_profile(
    warehouse: Warehouse, source_df: DataFrame, profiled_at: datetime
) -> DataFrame:
    """Profile an order source snapshot, append the result to the profile table and return it."""
    # A file-backed DataFrame has a fixed file list, but a database can change between reads.
    snapshot_df = source_df if source_df.inputFiles() else materialize(source_df)
    profile_df = materialize(order_profile.build_full_profile(snapshot_df))

    def get_volume_metric(metric: str, value_col: str) -> Column:
        matches_metric = (col("section") == "volume") & (col("metric") == metric)
        return profile_df.filter(matches_metric).select(value_col).scalar()

    enriched_df = profile_df.withColumns(
        {
            "profiled_at": times.timestamp_literal(profiled_at),
            "total_rows": get_volume_metric("total_rows", "number_value").cast(
                "bigint"
            ),
            "max_synced_at": get_volume_metric("max_synced_at", "text_value"),
            "query_version": lit(order_profile.QUERY_VERSION),
        }
    )
    return warehouse.add(Table.like(enriched_df, "source_profiles"), enriched_df)


def publish_schema_snapshots(
    warehouse: Warehouse, source_columns_df: DataFrame
) -> DataFrame:
    """Store the valid schema snapshots and return all of them, with a null hash if invalid."""
    snapshots_df = materialize(schemas.snapshots(source_columns_df))
    valid_df = snapshots_df.filter("is_valid").drop("is_valid")
    insert_if_absent(
        warehouse, "catalog_snapshots", valid_df, list(schemas.CAPTURE_KEYS)
    )
    schema_hash = when(col("is_valid"), col("schema_hash")).alias("schema_hash")
    return snapshots_df.select(
        *schemas.CAPTURE_KEYS, "column_count", "is_valid", schema_hash
    )


def write_sanitized_log(events_df: DataFrame, output_dir: str) -> DataFrame:
    """Write only the allowlisted fields of log events to a new directory of JSON Lines files."""
    lines_df = materialize(run_events.to_allowlisted_json_lines(events_df))
    lines_df.select("line").write.text(output_dir)
    return lines_df
