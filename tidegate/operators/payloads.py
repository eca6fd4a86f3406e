"""Strict parsing, validation and field-level reporting for JSON payloads.

Types are never coerced: ``"2"`` and ``2.0`` are not integers, a JSON number is not a decimal, and
a missing key is not a null. A malformed payload never fails a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    count_if,
    explode,
    map_contains_key,
    map_keys,
    map_values,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tidegate.contract import Contract, ColumnKind
from tidegate.functions import json_text, times
from tidegate.functions.decimals import canonical_decimal
from tidegate.operators.frames import with_optimizer_barrier, typed_lit
from tidegate.operators.records import RECORD, with_fingerprint
from tidegate.session import cached_expression, repartition_if_small

PAYLOAD = "payload"
MEMBERS = "members"

UNREADABLE = "unreadable"
WRONG_FIELDS = "wrong_fields"
INVALID_VALUE = "invalid_value"


def with_json_members(df: DataFrame, json_column: str = PAYLOAD) -> DataFrame:
    """Parse ``json_column`` into a ``members`` map that retains string markers.

    The map is null unless the text is exactly one complete JSON object.
    """
    parsed_df = repartition_if_small(df).withColumn(
        "_parsed", json_text.parse_members(col(json_column))
    )
    return with_optimizer_barrier(
        parsed_df, MEMBERS, json_text.get_members(col("_parsed"))
    ).drop("_parsed")


def filter_parseable_json(df: DataFrame, json_column: str = PAYLOAD) -> DataFrame:
    """Keep rows where ``json_column`` is one complete JSON object, and add its ``members``."""
    return with_json_members(df, json_column).filter(col(MEMBERS).isNotNull())


def screen_payloads(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Validate each ``payload`` against the contract to decide whether to load or quarantine it.

    Valid payloads get a ``source_record`` of string values, a ``source_row_hash`` and a
    ``synced_at``. Invalid ones get a ``defect`` and keep their original text as ``rejected_text``.
    Key order, whitespace, escapes, decimal formatting and Unicode form do not affect the hash.
    """
    ordered_values, record, defect = _build_record_columns(contract)
    parsed_df = (
        with_json_members(deliveries)
        .withColumn("_values", ordered_values)
        .withColumn("defect", defect)
    )
    hashed_df = with_fingerprint(
        with_optimizer_barrier(parsed_df, RECORD, record), contract
    )
    value_defect = when(col("failed_columns") != "", INVALID_VALUE)
    validated_df = hashed_df.withColumn("defect", coalesce("defect", value_defect))
    is_valid = col("defect").isNull()
    return validated_df.select(
        *(name for name in deliveries.columns if name != PAYLOAD),
        when(is_valid, col(RECORD)).alias(RECORD),
        when(is_valid, col("fingerprint")).alias("source_row_hash"),
        when(is_valid, times.parse_utc(col(RECORD)[contract.sync_column])).alias(
            "synced_at"
        ),
        "defect",
        when(~is_valid, col(PAYLOAD)).alias("rejected_text"),
    )


def filter_valid_payloads(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Return the deliveries that pass contract validation."""
    return screen_payloads(deliveries, contract).filter(col("defect").isNull())


def parse_watermarks(deliveries: DataFrame, sync_field: str) -> DataFrame:
    """Parse the sync timestamp of each parseable payload as UTC and flag invalid watermarks.

    Any number of fractional digits is accepted. Time zone suffixes are rejected because the
    source's timestamps are timezone-naive.
    """
    sync_text = json_text.get_string_member(col(MEMBERS), sync_field)
    synced_at = times.parse_utc(col("_text"), times.WATERMARK_PATTERN)
    return (
        filter_parseable_json(deliveries)
        .select("delivery_id", sync_text.alias("_text"))
        .select(
            "delivery_id",
            synced_at.isNotNull().alias("is_valid"),
            synced_at.alias("synced_at"),
        )
    )


def canonicalize_decimals(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per non-null decimal field, with its canonical form if it is valid."""
    names = contract.names(ColumnKind.DECIMAL)
    value = col("value")
    canonical = when(
        json_text.is_string(value), canonical_decimal(json_text.unmarked(value))
    )
    exploded_df = filter_parseable_json(deliveries).select(
        "delivery_id", posexplode(_extract_member_values(names)).alias("place", "value")
    )
    return (
        exploded_df.filter(value.isNotNull())
        .withColumn("canonical_value", canonical)
        .select(
            "delivery_id",
            typed_lit(names, "array<string>")[col("place")].alias("column_name"),
            col("canonical_value").isNotNull().alias("is_valid"),
            "canonical_value",
        )
    )


def profile_integer_validity(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Count missing, null, valid and invalid values per source and integer column."""
    key = col("key")
    is_present = map_contains_key(MEMBERS, key)
    value = col("value")
    fields = (
        filter_parseable_json(deliveries)
        .withColumn("key", explode(_marked_keys(contract.names(ColumnKind.INTEGER))))
        .select(
            "source_name",
            json_text.unmarked(key).alias("column_name"),
            is_present.alias("present"),
            json_text.get_member(col(MEMBERS), key).alias("value"),
        )
    )
    return fields.groupBy("source_name", "column_name").agg(
        count_if(~col("present")).alias("missing_count"),
        count_if(col("present") & value.isNull()).alias("null_count"),
        count_if(json_text.is_integer(value)).alias("valid_count"),
        count_if(~json_text.is_integer(value)).alias("invalid_count"),
    )


def find_field_set_mismatches(deliveries: DataFrame, contract: Contract) -> DataFrame:
    """Return deliveries that cannot be parsed or whose keys differ from the contract's columns."""
    actual_keys = map_keys(MEMBERS)
    expected_keys = _marked_keys(contract.names())
    missing = array_except(expected_keys, actual_keys)
    unexpected = sort_array(array_except(actual_keys, expected_keys))
    is_readable = col(MEMBERS).isNotNull()
    return (
        with_json_members(deliveries)
        .filter(~is_readable | ~_has_exact_keys(contract.names()))
        .select(
            "delivery_id",
            is_readable.alias("is_readable"),
            transform(missing, json_text.unmarked).alias("missing_fields"),
            transform(unexpected, json_text.unmarked).alias("unexpected_fields"),
        )
    )


def _marked_keys(names: list[str]) -> Column:
    return typed_lit([json_text.to_marked_key(name) for name in names], "array<string>")


def _has_keys_in_order(names: list[str]) -> Column:
    """Return whether the payload's keys match ``names`` in order.

    This fast path covers nearly all payloads and is much cheaper than per-key lookups.
    """
    return map_keys(MEMBERS) == _marked_keys(names)


def _has_exact_keys(names: list[str]) -> Column:
    key_set = sort_array(array_distinct(map_keys(MEMBERS)))
    return _has_keys_in_order(names) | (key_set == _marked_keys(sorted(names)))


def _extract_member_values(names: list[str]) -> Column:
    """Return the member values for ``names`` in order, with string markers intact."""
    return transform(
        _marked_keys(names), lambda key: json_text.get_member(col(MEMBERS), key)
    )


@cached_expression
def _build_record_columns(contract: Contract) -> tuple[Column, Column, Column]:
    """Build columns for ``_values`` in contract order, the record, and any key or type defect."""
    names = contract.names()
    ordered_values = when(_has_keys_in_order(names), map_values(MEMBERS)).otherwise(
        _extract_member_values(names)
    )

    values = col("_values")
    integer_flags = [spec.kind is ColumnKind.INTEGER for spec in contract.columns]
    fields = [
        (
            values[index] if integer_flags[index] else json_text.unmarked(values[index])
        ).alias(name)
        for index, name in enumerate(names)
    ]
    type_checks = zip_with(
        values,
        typed_lit(integer_flags, "array<boolean>"),
        lambda value, expects_integer: when(
            expects_integer, json_text.is_integer(value)
        ).otherwise(json_text.is_string(value)),
    )
    defect = (
        when(col(MEMBERS).isNull(), UNREADABLE)
        .when(~_has_exact_keys(names), WRONG_FIELDS)
        .when(array_contains(type_checks, False), INVALID_VALUE)
        .when(json_text.has_lone_surrogate(col(PAYLOAD)), INVALID_VALUE)
    )
    return ordered_values, struct(*fields), defect
