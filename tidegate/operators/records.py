"""Contract records: building them from rows, validating them and fingerprinting them.

A record is a struct column with the contract's columns. One read from a table has typed numbers;
one read from JSON holds every value as the text it came in, so that no digit is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    ltrim,
    sha2,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from tidegate.contract import Contract, ColumnKind
from tidegate.functions import times
from tidegate.functions.decimals import (
    canonical_decimal,
    to_plain_string,
    strip_trailing_zeros,
)
from tidegate.functions.json_text import (
    KEEP_NULLS_OPTIONS,
    normalize_escapes,
    to_json_items,
)
from tidegate.functions.text import nfc
from tidegate.session import cached_expression, repartition_if_small

RECORD = "source_record"
BROKEN_RULE_TYPE = "struct<code: string, reason: string>"


@dataclass(frozen=True, eq=False)
class RejectRule:
    """Quarantines the valid rows for which ``condition`` is true, under its own code and reason.

    The reason is stored with each row and should reveal no value.
    """

    condition: Column
    code: str
    reason: str

    def __post_init__(self) -> None:
        if not self.code.strip() or not self.reason.strip():
            raise ValueError("a reject rule needs a code and a reason")


def format_timestamps(rows: DataFrame) -> DataFrame:
    """Turn every typed timestamp column into seven-digit datetime text, instants as UTC."""
    rendered = {}
    for field in rows.schema:
        if isinstance(field.dataType, TimestampNTZType):
            rendered[field.name] = times.render_datetime(rows[field.name])
        elif isinstance(field.dataType, TimestampType):
            rendered[field.name] = times.render_datetime(
                times.to_utc_ntz(rows[field.name])
            )
    return rows.withColumns(rendered)


def pack_records(rows: DataFrame, contract: Contract, *keep: Column | str) -> DataFrame:
    """Pack the contract's columns into ``source_record``, beside the columns to ``keep``."""
    fields = ", ".join(f"`{name}`" for name in contract.names())
    return rows.select(*keep, expr(f"struct({fields})").alias(RECORD))


@cached_expression
def failed_columns(contract: Contract, record: str = RECORD) -> Column:
    """The datetime columns that make a record invalid, joined by commas; empty if none does.

    Only malformed text and a missing sync time count. Other nulls, lengths and ranges are
    monitored, because their meaning at the source is too uncertain to refuse a row for them.
    """
    failures = []
    for name in contract.names(ColumnKind.DATETIME):
        text = col(record)[name]
        required = name == contract.sync_column
        fails = ~times.is_well_formed(text) if required else times.is_malformed(text)
        failures.append(when(fails, name))
    return concat_ws(",", *failures)


def filter_valid_rows(rows: DataFrame, contract: Contract) -> DataFrame:
    """The contract's columns of the rows that ingestion would load."""
    return (
        pack_records(rows, contract)
        .filter(failed_columns(contract) == "")
        .select(f"{RECORD}.*")
    )


def with_fingerprint(
    frame: DataFrame, contract: Contract, record: str = RECORD
) -> DataFrame:
    """Add ``failed_columns``, and ``canonical_json`` and ``fingerprint`` for valid records.

    The canonical JSON is an array of the contract's marker and the values in column order: text
    in NFC, decimals as strings in their shortest form, integers as numbers. The fingerprint is its
    SHA-256. It identifies content, never an order or a customer.
    """
    for step in _build_fingerprint_projections(
        contract, record, _get_decimal_scales(frame, contract, record)
    ):
        frame = frame.withColumns(step)
    return frame.drop("_decimals", "_json")


def validate_rows(
    rows: DataFrame,
    contract: Contract,
    *keep: Column | str,
    reject_rules: Sequence[RejectRule] = (),
) -> DataFrame:
    """Decide on every row whether it is loaded or quarantined.

    Valid rows get a ``source_row_hash``, and the first of the ``reject_rules`` that they break as
    ``broken_rule``. The others get a ``defect``. Rows with either have their full record as
    ``rejected_text``. ``synced_at`` is the sync time, where there is one.
    """
    breaks = (
        when(rule.condition, struct(lit(rule.code), lit(rule.reason)))
        for rule in reject_rules
    )
    broken = coalesce(*breaks, lit(None)).cast(BROKEN_RULE_TYPE).alias("broken_rule")
    return validate_records(pack_records(rows, contract, *keep, broken), contract)


def validate_records(packed: DataFrame, contract: Contract) -> DataFrame:
    """Like ``screen_rows``, for rows that are packed ``as_records`` already."""
    if "broken_rule" not in packed.columns:
        packed = packed.withColumn("broken_rule", lit(None).cast(BROKEN_RULE_TYPE))
    records = with_fingerprint(packed, contract)
    invalid = col("failed_columns") != ""
    refused = invalid | isnotnull("broken_rule")
    screened = with_record_json(
        records, contract, "rejected_text", only=refused
    ).withColumns(
        {
            "synced_at": times.parse_utc(col(RECORD)[contract.sync_column]),
            "defect": when(invalid, col("failed_columns")),
            "broken_rule": when(~invalid, col("broken_rule")),
        }
    )
    return screened.withColumnRenamed("fingerprint", "source_row_hash").drop(
        "canonical_json", "failed_columns"
    )


def with_record_json(
    frame: DataFrame, contract: Contract, name: str, only: Column | None = None
) -> DataFrame:
    """Add the record as a JSON object with its nulls, decimal scales and text as extracted."""
    json = _record_to_json(contract)
    written = frame.withColumn(name, json if only is None else when(only, json))
    return written.withColumn(name, normalize_escapes(col(name)))


def count_rows_by_content(rows: DataFrame, contract: Contract) -> DataFrame:
    """Each distinct content among the valid rows: its hash, canonical JSON and row count."""
    records = with_fingerprint(
        pack_records(repartition_if_small(rows), contract), contract
    )
    return (
        records.filter(col("failed_columns") == "")
        .groupBy(col("fingerprint").alias("source_row_hash"), "canonical_json")
        .agg(count("*").alias("row_count"))
    )


def _get_decimal_scales(
    frame: DataFrame, contract: Contract, record: str
) -> tuple[tuple[str, int | None], ...]:
    """The stored scale of each decimal column; None where the record holds it as text."""
    layout = frame.schema[record].dataType
    return tuple(
        (name, getattr(layout[name].dataType, "scale", None))
        for name in contract.names(ColumnKind.DECIMAL)
    )


@cached_expression
def _build_fingerprint_projections(
    contract: Contract, record: str, scales: tuple[tuple[str, int | None], ...]
) -> list[dict[str, Column]]:
    """The projections of ``with_fingerprint``, apart so that no costly value is computed twice."""
    values = {name: col(f"{record}.`{name}`") for name in contract.names()}
    steps = []
    failures = failed_columns(contract, record)

    as_text = [name for name, scale in scales if scale is None]
    if as_text:
        texts = array(*(values[name] for name in as_text))
        steps.append({"_decimals": transform(texts, canonical_decimal)})
        spelled = {name: col("_decimals")[place] for place, name in enumerate(as_text)}
        unusable = [
            when(values[n].isNotNull() & spelled[n].isNull(), n) for n in as_text
        ]
        failures = ltrim(concat_ws(",", failures, *unusable), lit(","))
        values |= spelled
    for name, scale in scales:
        if scale is not None:
            text = to_plain_string(values[name])
            values[name] = strip_trailing_zeros(text) if scale else text

    canonical = normalize_escapes(col("_json"), between=nfc)
    return [
        *steps,
        {"failed_columns": failures, "_json": _to_json_array(contract, values)},
        {"canonical_json": when(col("failed_columns") == "", canonical)},
        {"fingerprint": sha2("canonical_json", 256)},
    ]


def _to_json_array(contract: Contract, values: dict[str, Column]) -> Column:
    """An array has one type, so the strings between integers are written a stretch at a time."""
    hashed = [
        spec for spec in contract.columns if spec.column_name not in contract.unhashed
    ]
    items = [to_json_items(lit(contract.marker))]
    for integers, specs in groupby(
        hashed, key=lambda spec: spec.kind is ColumnKind.INTEGER
    ):
        stretch = [values[spec.column_name] for spec in specs]
        if integers:
            items += [coalesce(value.cast("string"), lit("null")) for value in stretch]
        else:
            items.append(to_json_items(*stretch))
    return concat(lit("["), concat_ws(",", *items), lit("]"))


@cached_expression
def _record_to_json(contract: Contract) -> Column:
    fields = []
    for spec in contract.columns:
        value = col(f"{RECORD}.`{spec.column_name}`")
        is_decimal = spec.kind is ColumnKind.DECIMAL
        fields.append(
            to_plain_string(value).alias(spec.column_name) if is_decimal else value
        )
    return to_json(struct(*fields), KEEP_NULLS_OPTIONS)
