"""Parquet tables with atomic commits.

Parquet has no transactions, so each job writes to its own new folders, called a *load*, and commits
them with a single empty marker file once every write has succeeded::

    <root>/<table>/load=<id>/[<day column>=<date>/]part-*.parquet
    <root>/_published/<id>

Readers skip loads without a commit marker. Files are never overwritten or deleted, so a failed job
leaves only orphaned folders, and readers keep a consistent snapshot during concurrent writes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tidegate.errors import ConcurrentLoadError
from tidegate.session import record_scans
from tidegate.sources.files import Folder

LOAD_COLUMN = "load"
COMMITS_FOLDER = "_published"
# Dictionary encoding dozens of columns is slower than plain encoding with light compression.
WIDE_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}
RECORD_SUFFIX = "_record"


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and optional date partition column.

    ``is_wide`` marks tables that store full records in a struct whose name ends in ``_record``.
    """

    name: str
    ddl: str
    day_column: str | None = None
    is_wide: bool = False

    @classmethod
    def like(cls, df: DataFrame, name: str, day_column: str | None = None) -> Table:
        """Build a table definition from a DataFrame's schema."""
        ddl = ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)
        return cls(name, ddl, day_column)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        input_columns = set(df.columns)
        column_exprs = (
            f"`{name}`" if name in input_columns else "NULL"
            for name in self.schema.names
        )
        return df.selectExpr(
            *(
                f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
                for expr, field in zip(column_exprs, self.schema, strict=True)
            )
        )


class Warehouse:
    """The committed state of the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)

    def begin(
        self, idempotency_key: str | None = None, exclusive: Iterable[Table] = ()
    ) -> Load:
        """Start a load transaction. As a context manager, it commits if the block succeeds.

        Args:
            idempotency_key: Identifies the work so that ``has_published`` can detect a retry.
            exclusive: Tables that the load reads and then modifies, checked for write conflicts.
        """
        last_load_id = max(self._published(), default="0")
        sequence = int(last_load_id.partition("-")[0]) + 1
        return Load(
            self,
            f"{sequence:010d}-{uuid.uuid4().hex[:8]}{_build_key_suffix(idempotency_key)}",
            exclusive,
        )

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Write and commit a single-table load, then return its rows as stored."""
        with self.begin() as load:
            load.write(table, df)
        return load.read(table)

    def has_published(self, idempotency_key: str) -> bool:
        """Return whether a load with this idempotency key has been committed."""
        return any(
            load_id.endswith(_build_key_suffix(idempotency_key))
            for load_id in self._published()
        )

    def loads(self, table: Table) -> list[str]:
        """Return the IDs of the committed loads that wrote to a table, oldest first."""
        written_ids = {
            name.removeprefix(f"{LOAD_COLUMN}=")
            for name in self.folder.names(table.name)
        }
        return sorted(written_ids.intersection(self._published()))

    def history(self, table: Table) -> DataFrame:
        """Return every row ever committed to a table, with its ``load`` ID."""
        return self.scan(
            table, [f"{LOAD_COLUMN}={load_id}" for load_id in self.loads(table)]
        )

    def rows(self, table: Table) -> DataFrame:
        """Return all committed rows of an append-only table."""
        return self.history(table).drop(LOAD_COLUMN)

    def latest(self, table: Table) -> DataFrame:
        """Return the latest snapshot of a table that each load fully replaces."""
        return self.scan(
            table, [f"{LOAD_COLUMN}={load_id}" for load_id in self.loads(table)[-1:]]
        ).drop(LOAD_COLUMN)

    def latest_by_key(self, table: Table, keys: list[str]) -> DataFrame:
        """Return the latest row for each key, treating loads as upserts."""
        values = struct(*(name for name in table.schema.names if name not in keys))
        latest_df = (
            self.history(table)
            .groupBy(*keys)
            .agg(max_by(values, LOAD_COLUMN).alias("newest"))
        )
        return latest_df.select(*keys, "newest.*")

    def latest_by_day(
        self, table: Table, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return the latest version of each date partition, optionally limited to ``days``."""
        committed_folders = {
            f"{LOAD_COLUMN}={load_id}" for load_id in self._published()
        }
        latest_folder_by_day = {
            day_folder.partition("=")[2]: f"{load_folder}/{day_folder}"
            for load_folder, day_folder in sorted(
                self.folder.find(table.name, "*", f"{table.day_column}=*")
            )
            if load_folder in committed_folders
        }
        selected_folders = [
            folder
            for day, folder in latest_folder_by_day.items()
            if days is None or day in days
        ]
        return self.scan(table, selected_folders).drop(LOAD_COLUMN)

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given table folders, committed or not, including the ``load`` column."""
        schema = f"{table.ddl}, {LOAD_COLUMN} string"
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        base_path = self.folder / table.name
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{name}" for name in folders))
        return df.selectExpr(*(f"`{name}`" for name in table.schema.names), LOAD_COLUMN)

    def _published(self) -> list[str]:
        return self.folder.names(COMMITS_FOLDER)


class Load:
    """A set of writes to any number of tables that become visible atomically on commit."""

    def __init__(
        self, warehouse: Warehouse, load_id: str, exclusive: Iterable[Table]
    ) -> None:
        self.id = load_id
        self._warehouse = warehouse
        self._based_on = {table: warehouse.loads(table) for table in exclusive}
        self._written: set[Table] = set()

    def __enter__(self) -> Load:
        return self

    def __exit__(self, error_type: type[BaseException] | None, *_: object) -> None:
        if error_type is None:
            self.publish()

    def write(self, table: Table, df: DataFrame) -> None:
        """Write rows to a table as part of this load."""
        self._save(table, _build_writer(table, df))
        self._written.add(table)

    def write_days(
        self, table: Table, df: DataFrame, days: Collection[str] = ()
    ) -> None:
        """Replace the date partitions in ``df``, plus those in ``days`` even if they have no rows.

        Each task writes one file per date it holds, so ``df`` should be partitioned by date.
        """
        self._save(table, _build_writer(table, df).partitionBy(table.day_column))
        for day in days:
            self._warehouse.folder.make(
                f"{self._folder_of(table)}/{table.day_column}={day}"
            )
        self._written.add(table)

    def read(self, table: Table) -> DataFrame:
        """Return the rows this load has written to a table, if any."""
        folders = [f"{LOAD_COLUMN}={self.id}"] if table in self._written else []
        return self._warehouse.scan(table, folders).drop(LOAD_COLUMN)

    def publish(self) -> None:
        """Commit all writes, or raise if a concurrent load has modified an exclusive table."""
        self.require_unchanged()
        self._warehouse.folder.touch(f"{COMMITS_FOLDER}/{self.id}")

    def require_unchanged(self) -> None:
        """Raise if another load has committed to an exclusive table since this one began."""
        for table, expected_load_ids in self._based_on.items():
            if self._warehouse.loads(table) != expected_load_ids:
                raise ConcurrentLoadError(
                    f"{table.name} was changed by another load; run again"
                )

    def _save(self, table: Table, writer: DataFrameWriter) -> None:
        with record_scans(self._warehouse.spark) if table.is_wide else nullcontext():
            writer.parquet(self._warehouse.folder / self._folder_of(table))

    def _folder_of(self, table: Table) -> str:
        return f"{table.name}/{LOAD_COLUMN}={self.id}"


def _build_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    return table.conform(df).write.options(
        **(_get_wide_table_options(table) if table.is_wide else {})
    )


def _get_wide_table_options(table: Table) -> dict[str, str]:
    """Return write options that omit costly record field statistics, unused by data skipping."""
    return WIDE_TABLE_OPTIONS | {
        f"parquet.column.statistics.enabled#{column.name}.{name}": "false"
        for column in table.schema
        if column.name.endswith(RECORD_SUFFIX)
        and isinstance(column.dataType, StructType)
        for name in column.dataType.names
    }


def _build_key_suffix(idempotency_key: str | None) -> str:
    return (
        ""
        if idempotency_key is None
        else "-" + hashlib.sha256(idempotency_key.encode()).hexdigest()[:24]
    )
