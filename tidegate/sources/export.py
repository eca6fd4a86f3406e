"""Reader for a folder containing the order source and its exported store as Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidegate.contract import Contract
from tidegate.operators import windows
from tidegate.orders import (
    ORDER_TABLE,
    SOURCE_COLUMN,
    SYNC_COLUMN,
    build_order_contract,
)
from tidegate.session import tune_session
from tidegate.sources.landing import DELIVERY_SCHEMA
from tidegate.sources.store import RUNS_TABLE

EVENT_SCHEMA = "event_id bigint, logged_at timestamp, log_level string, event_name string, field_json string"
_COLUMN_SCHEMA = (
    "ordinal_position int, column_name string, data_type string, character_maximum_length int,"
    " numeric_precision int, numeric_scale int, datetime_precision int"
)
# Tables that contain records are read with their stored schema so that it can be validated.
# Declared columns that are missing from older files are read as null.
DECLARED_SCHEMAS = {
    "contract_columns": f"{_COLUMN_SCHEMA}, is_nullable boolean, is_sensitive boolean",
    "source_columns": (
        f"source_name string, captured_at timestamp, {_COLUMN_SCHEMA}, is_nullable string"
    ),
    "ingest_runs": RUNS_TABLE.ddl,
    "order_feed": DELIVERY_SCHEMA,
    "run_events": EVENT_SCHEMA,
}


class Export(dict[str, DataFrame]):
    """A mapping of an export's table names to DataFrames, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__()
        self._spark = tune_session(spark)
        self._folder = folder.rstrip("/")

    def __missing__(self, name: str) -> DataFrame:
        path = f"{self._folder}/{name}.parquet"
        self[name] = self._spark.read.load(path, "parquet", DECLARED_SCHEMAS.get(name))
        return self[name]

    @cached_property
    def contract(self) -> Contract:
        """The data contract of the order source."""
        return build_order_contract(self["contract_columns"])

    @property
    def orders(self) -> DataFrame:
        return self[ORDER_TABLE]

    @property
    def sync_times(self) -> DataFrame:
        """The connection and sync timestamp of each source row."""
        return windows.sync_times(self.orders, self.orders[SOURCE_COLUMN], SYNC_COLUMN)

    @property
    def feed(self) -> DataFrame:
        return self["order_feed"]

    @property
    def runs(self) -> DataFrame:
        return self["ingest_runs"]

    @property
    def raw(self) -> DataFrame:
        return self["raw_observations"]

    @property
    def staged(self) -> DataFrame:
        return self["staged_records"]

    @property
    def rejects(self) -> DataFrame:
        return self["rejected_records"]

    @property
    def results(self) -> DataFrame:
        return self["rule_results"]

    @property
    def snapshots(self) -> DataFrame:
        return self["schema_snapshots"]
