"""Sample data contract, test data builders and a Python reference for the row fingerprint."""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from decimal import Context, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegate.contract import ColumnSpec, Contract, ColumnKind
from tidegate.settings import IngestSettings
from tidegate.sources.export import DECLARED_SCHEMAS
from tidegate.sources.store import RUNS_TABLE

CONTRACT = Contract(
    "sample_orders",
    (
        ColumnSpec(1, "pkid", "nvarchar", 5, is_nullable=False, is_sensitive=True),
        ColumnSpec(2, "connection_id", "nvarchar", 30, is_nullable=False),
        ColumnSpec(3, "quantity", "int", None, 10, 0),
        ColumnSpec(4, "price", "decimal", None, 18, 2),
        ColumnSpec(5, "note", "nvarchar", 50),
        ColumnSpec(6, "pay_time", "datetime2", datetime_precision=7),
        ColumnSpec(
            7, "synced_at", "datetime2", datetime_precision=7, is_nullable=False
        ),
    ),
    sync_column="synced_at",
    source_column="connection_id",
    identifier_column="pkid",
    lineage_order=("synced_at", "pkid"),
)
ORDER_DDL = ", ".join(
    f"{spec.column_name} {spec.stored_type}" for spec in CONTRACT.columns
)
BASE_TIME = datetime(2026, 3, 8, tzinfo=UTC)
SETTINGS = IngestSettings(initial_start=BASE_TIME)

NFC_TEXT = "Caf\u00e9"
NFD_TEXT = "Cafe\u0301"


def timestamp_at(minutes: float) -> datetime:
    """Return BASE_TIME plus `minutes`. The base date is a DST transition day in New York."""
    return BASE_TIME + timedelta(minutes=minutes)


def timestamp_string_at(minutes: float, seventh_digit: int = 0) -> str:
    return f"{timestamp_at(minutes):%Y-%m-%dT%H:%M:%S.%f}{seventh_digit}"


def order(pkid: str | None = "k1", minutes: float = 5, **changes: object) -> dict:
    return {
        "pkid": pkid,
        "connection_id": "shop",
        "quantity": 2,
        "price": Decimal("90.50"),
        "note": None,
        "pay_time": None,
        "synced_at": timestamp_string_at(minutes),
    } | changes


def make_payload(pkid: str | None = "k1", minutes: float = 5, **changes: object) -> str:
    return json.dumps(order(pkid, minutes, **changes), default=str)


def make_run(
    batch_id: str, minutes: float = 0, status: str = "succeeded", **changes: object
) -> dict:
    return {
        "batch_id": batch_id,
        "source_name": "shop",
        "status": status,
        "extraction_started_at": timestamp_at(minutes),
    } | changes


def make_df(spark: SparkSession, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, ORDER_DDL, rows)


def runs(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, RUNS_TABLE.ddl, rows)


def make_deliveries_df(spark: SparkSession, *payloads: str | None) -> DataFrame:
    """Create deliveries for a single source, with IDs from 0 and received one minute apart."""
    rows = [
        (index, "shop", timestamp_at(index), payload)
        for index, payload in enumerate(payloads)
    ]
    return make_df(spark, DECLARED_SCHEMAS["order_feed"], rows)


def listing(source_name: str = "shop", minutes: float = 0) -> list[dict]:
    """Return the catalog rows for a table whose schema matches the contract."""
    snapshot_metadata = {
        "source_name": source_name,
        "captured_at": timestamp_at(minutes),
    }
    return [
        asdict(spec)
        | snapshot_metadata
        | {"is_nullable": "YES" if spec.is_nullable else "NO"}
        for spec in CONTRACT.columns
    ]


def make_source_columns_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, DECLARED_SCHEMAS["source_columns"], rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def format_canonical_decimal(number: Decimal) -> str:
    return format(number.normalize(Context(prec=100)), "f") if number else "0"


def fingerprint(record: dict, contract: Contract = CONTRACT) -> str:
    normalizers = {
        ColumnKind.TEXT: lambda text: unicodedata.normalize("NFC", text),
        ColumnKind.DECIMAL: lambda number: format_canonical_decimal(Decimal(number)),
        ColumnKind.INTEGER: int,
        ColumnKind.DATETIME: str,
    }
    values = [
        (
            None
            if record[spec.column_name] is None
            else normalizers[spec.kind](record[spec.column_name])
        )
        for spec in contract.columns
        if spec.column_name not in contract.unhashed
    ]
    canonical_json = json.dumps(
        [contract.marker, *values], ensure_ascii=False, separators=",:"
    )
    return hashlib.sha256(canonical_json.encode()).hexdigest()
