"""As-of dates and empty output stores for the built-in jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegate.functions import times
from tidegate.operators import marts
from tidegate.operators.ledger import STARTED_AT
from tidegate.operators.records import RECORD
from tidegate.orders import SYNC_COLUMN
from tidegate.session import make_scratch_path
from tidegate.settings import IngestSettings
from tidegate.sources.export import Export
from tidegate.sources.store import Store
from tidegate.sources.warehouse import Warehouse

SETTINGS = IngestSettings(initial_start=datetime(2026, 1, 1, tzinfo=UTC))
# The first scheduled run after the export was taken.
RUN_TIME = datetime(2026, 5, 1, 2, tzinfo=UTC)
# Runs started at or after this time have loaded raw rows, but are not yet scored or merged.
BACKLOG_START = datetime(2026, 2, 1, tzinfo=UTC)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared folder."""
    return Warehouse(spark, make_scratch_path(spark, "warehouse"))


def create_store(spark: SparkSession, record_type: str) -> Store:
    """Create an empty ingest store in the shared folder."""
    return Store(spark, make_scratch_path(spark, "store"), record_type)


def create_store_for(raw_df: DataFrame) -> Store:
    """Create an empty ingest store with the record schema of the given raw table."""
    return create_store(
        raw_df.sparkSession, raw_df.schema[RECORD].dataType.simpleString()
    )


def filter_backlog_runs(runs_df: DataFrame) -> DataFrame:
    """Return runs started at or after ``BACKLOG_START``, regardless of status."""
    return runs_df.filter(col(STARTED_AT) >= times.timestamp_literal(BACKLOG_START))


def get_orders_as_of(orders_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the source rows synced before ``as_of``."""
    return orders_df.filter(times.text_before(col(SYNC_COLUMN), as_of))


def read_dated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the source rows that have a sync timestamp, adding its date as ``metric_date``."""
    return marts.with_metric_date(Export(spark, folder).orders, SYNC_COLUMN)
