"""Versioned schema contract used to validate and fingerprint records."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields, replace
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructField

MAX_COLUMNS = 4096
UNLIMITED_LENGTH = -1
WIDEST_DECIMAL = "decimal(36,18)"


class ColumnKind(Enum):
    """Type category that determines how a column's values are validated and serialized."""

    TEXT = auto()
    INTEGER = auto()
    DECIMAL = auto()
    DATETIME = auto()


# Supported catalog types. Floats are excluded because they have no exact string representation.
KIND_BY_SQL_TYPE = {
    "nvarchar": ColumnKind.TEXT,
    "int": ColumnKind.INTEGER,
    "bigint": ColumnKind.INTEGER,
    "decimal": ColumnKind.DECIMAL,
    "datetime2": ColumnKind.DATETIME,
}


@dataclass(frozen=True)
class ColumnSpec:
    """Column metadata in the format of a database catalog."""

    ordinal_position: int
    column_name: str
    data_type: str
    character_maximum_length: int | None = None
    numeric_precision: int | None = None
    numeric_scale: int | None = None
    datetime_precision: int | None = None
    is_nullable: bool = True
    is_sensitive: bool = False

    def __post_init__(self) -> None:
        if self.data_type not in KIND_BY_SQL_TYPE:
            raise ValueError(
                f"column {self.column_name} has unsupported type {self.data_type}"
            )

    @property
    def kind(self) -> ColumnKind:
        return KIND_BY_SQL_TYPE[self.data_type]

    @property
    def stored_type(self) -> str | None:
        """The lossless Spark type for this column; None for a decimal missing precision or scale.

        Datetimes are stored as strings because they have seven fractional digits and Spark keeps six.
        """
        if self.kind is ColumnKind.INTEGER:
            return self.data_type
        if self.kind is not ColumnKind.DECIMAL:
            return "string"
        if self.numeric_precision is None or self.numeric_scale is None:
            return None
        return f"decimal({self.numeric_precision},{self.numeric_scale})"

    def accepts(self, field: StructField) -> bool:
        """Check whether a field's name and type match. An unsized decimal matches any decimal."""
        if field.name != self.column_name:
            return False
        if self.stored_type is None:
            return isinstance(field.dataType, DecimalType)
        return field.dataType.simpleString() == self.stored_type


@dataclass(frozen=True)
class Contract:
    """A table's ordered columns and their ingestion roles.

    Attributes:
        table: Table name. Together with ``version`` it prefixes every fingerprint's input, so
            hashes from different tables or versions do not collide.
        sync_column: Datetime column that drives incremental extraction. Required in valid rows.
        source_column: Column that identifies the source of a row.
        identifier_column: Masked identifier that is monitored for collisions. It is not a key.
        lineage_order: Sort columns used to assign row numbers within a batch.
        unhashed: Columns that are validated but excluded from the fingerprint.
    """

    table: str
    columns: tuple[ColumnSpec, ...]
    version: int = 1
    sync_column: str | None = None
    source_column: str | None = None
    identifier_column: str | None = None
    lineage_order: tuple[str, ...] = ()
    unhashed: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        names = self.names()
        if not names or len(set(names)) != len(names):
            raise ValueError("a contract needs at least one column and no name twice")
        if self.version < 1:
            raise ValueError("a contract version starts at 1")
        role_columns = {
            self.sync_column,
            self.source_column,
            self.identifier_column,
        } - {None}
        unknown_columns = role_columns.union(
            self.lineage_order, self.unhashed
        ).difference(names)
        if unknown_columns:
            raise ValueError(f"not columns of the contract: {sorted(unknown_columns)}")

    @classmethod
    def from_catalog(cls, catalog_df: DataFrame, table: str, **roles) -> Contract:
        """Build a contract from catalog metadata with one row of ColumnSpec fields per column."""
        rows = catalog_df.select(*(field.name for field in fields(ColumnSpec))).take(
            MAX_COLUMNS + 1
        )
        if len(rows) > MAX_COLUMNS:
            raise ValueError(f"a contract has at most {MAX_COLUMNS} columns")
        rows.sort(key=lambda row: row.ordinal_position)
        return cls(table, tuple(ColumnSpec(*row) for row in rows), **roles)

    @property
    def marker(self) -> str:
        return f"{self.table}:v{self.version}"

    def names(self, *kinds: ColumnKind) -> list[str]:
        """Return column names in contract order, optionally filtered by kind."""
        return [
            spec.column_name for spec in self.columns if not kinds or spec.kind in kinds
        ]

    def sensitive_names(self) -> list[str]:
        """Return the names of columns whose values must never be published."""
        return [spec.column_name for spec in self.columns if spec.is_sensitive]

    def require_roles(self, *roles: str) -> None:
        """Raise ValueError if any of the given roles has no column assigned."""
        if missing := [role for role in roles if getattr(self, role) is None]:
            raise ValueError(f"{self.marker} names no {' and no '.join(missing)}")

    def record_type(self, as_text: bool = False) -> str:
        """Return the record's struct DDL, with stored types or, for JSON input, all strings."""
        types = (
            "string" if as_text else spec.stored_type or WIDEST_DECIMAL
            for spec in self.columns
        )
        field_ddls = (
            f"`{name}`: {dtype}"
            for name, dtype in zip(self.names(), types, strict=True)
        )
        return f"struct<{', '.join(field_ddls)}>"

    def next_version(self, unhashed: Iterable[str]) -> Contract:
        """Return the next contract version, excluding the given columns from the fingerprint."""
        return replace(self, version=self.version + 1, unhashed=frozenset(unhashed))
