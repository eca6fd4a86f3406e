"""Validate schemas against the contract, fingerprint them and track changes over time.

A catalog listing has one row per table column, with the eight catalog attributes. Rows that share
the ``CAPTURE_KEYS`` values form a capture: one table's schema at one point in time. The size of a
capture is therefore the table's column count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_union,
    bool_and,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    max_by,
    nullifzero,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from tidegate.contract import ColumnSpec, Contract
from tidegate.errors import SchemaDriftError
from tidegate.functions.json_text import KEEP_NULLS_OPTIONS, normalize_escapes
from tidegate.operators.frames import typed_lit
from tidegate.operators.ordering import with_preceding_max

# The attributes of a column in a database catalog, and their types.
ATTRIBUTES = {
    "ordinal_position": "int",
    "column_name": "string",
    "data_type": "string",
    "character_maximum_length": "int",
    "numeric_precision": "int",
    "numeric_scale": "int",
    "datetime_precision": "int",
    "is_nullable": "boolean",
}
POSITION, *DESCRIPTION = ATTRIBUTES
DEFINITION_TYPE = (
    f"array<struct<{', '.join(f'{n}: {t}' for n, t in ATTRIBUTES.items())}>>"
)
CAPTURE_KEYS = ("source_name", "captured_at")

_DIFF_SIDES = ("before", "now")


def find_schema_mismatches(schema: StructType, contract: Contract) -> list[str]:
    """Return the names of the columns where a file schema differs from the contract.

    Files do not preserve lengths or nullability, so only order, names and types are compared.
    """
    return [
        field.name if spec is None else spec.column_name
        for spec, field in zip_longest(contract.columns, schema.fields)
        if spec is None or field is None or not spec.accepts(field)
    ]


def validate_schema(schema: StructType, contract: Contract) -> None:
    """Raise ``SchemaDriftError`` if a file schema does not match the contract."""
    if mismatches := find_schema_mismatches(schema, contract):
        raise SchemaDriftError(
            f"{len(mismatches)} columns differ from {contract.marker}, first {mismatches[0]}"
        )


def contract_to_definition(contract: Contract) -> Column:
    """Convert the contract's columns to a schema definition."""
    return typed_lit([asdict(spec) for spec in contract.columns], DEFINITION_TYPE)


def file_schema_to_definition(schema: StructType, contract: Contract) -> Column:
    """Convert a file schema to a definition, using contract attributes for matching columns."""

    def describe_column(
        position: int, field: StructField, spec: ColumnSpec | None
    ) -> dict:
        if spec is not None and spec.accepts(field):
            return asdict(spec)
        return {
            POSITION: position,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "is_nullable": field.nullable,
        }

    specs = dict(enumerate(contract.columns, start=1))
    entries = [
        describe_column(n, field, specs.get(n))
        for n, field in enumerate(schema, start=1)
    ]
    return typed_lit(entries, DEFINITION_TYPE)


def check_file_schemas(
    spark: SparkSession, schemas: dict[str, StructType], contract: Contract
) -> DataFrame:
    """Compare file schemas with the contract, returning one row per table and column position."""
    specs = {spec.ordinal_position: spec for spec in contract.columns}
    rows = []
    for table, schema in schemas.items():
        fields = dict(enumerate(schema, start=1))
        for position in sorted(specs.keys() | fields.keys()):
            spec, field = specs.get(position), fields.get(position)
            row = {"table_name": table, POSITION: position, "matches_contract": False}
            if field is not None:
                row["column_name"] = field.name
                row["stored_type"] = field.dataType.simpleString()
                has_stored_type = spec is not None and spec.stored_type is not None
                row["matches_contract"] = has_stored_type and spec.accepts(field)
            rows.append(row)
    row_type = (
        "table_name: string, ordinal_position: int, column_name: string, stored_type: string,"
        " matches_contract: boolean"
    )
    return spark.tvf.inline(typed_lit(rows, f"array<struct<{row_type}>>"))


def check_column_order(catalog_df: DataFrame, contract: Contract) -> DataFrame:
    """Check each capture for the contract's column count and order, and find the first mismatch."""
    expected = typed_lit(contract.names(), "array<string>")
    observed = col("names")
    ordered_names = sort_array(collect_list(struct(POSITION, "column_name")))[
        "column_name"
    ]
    name_matches = zip_with(
        expected, observed, lambda left, right: left.eqNullSafe(right)
    )
    mismatch_position = col("first_mismatch")
    return (
        catalog_df.groupBy(*CAPTURE_KEYS)
        .agg(ordered_names.alias("names"))
        .withColumn(
            "first_mismatch",
            nullifzero(array_position(name_matches, False).cast("int")),
        )
        .select(
            *CAPTURE_KEYS,
            size(observed).alias("column_count"),
            when(size(observed) != len(contract.columns), "count_differs")
            .when(mismatch_position.isNotNull(), "name_differs")
            .otherwise("ok")
            .alias("verdict"),
            mismatch_position,
            try_element_at(expected, mismatch_position).alias("expected_name"),
            try_element_at(observed, mismatch_position).alias("observed_name"),
        )
    )


def schema_drift(catalog_df: DataFrame, contract: Contract) -> DataFrame:
    """Return each capture's differences from the contract by position, including type widening."""
    expected_columns = contract_to_definition(contract)
    spec = col("wanted")
    # Safe to broadcast: a contract has at most MAX_COLUMNS rows.
    contract_df = broadcast(
        catalog_df.sparkSession.tvf.explode(expected_columns).toDF("wanted")
    )
    joined_df = catalog_df.join(contract_df, col(POSITION) == spec[POSITION], "left")

    expected = {name: spec[name] for name in DESCRIPTION}
    expected["is_nullable"] = when(spec["is_nullable"], "YES").otherwise("NO")
    is_match = struct(*(expected[name].alias(name) for name in DESCRIPTION)) == struct(
        *DESCRIPTION
    )
    unexpected_diff = _build_diff_struct(
        "unexpected_column", lit(None), col("column_name")
    )
    attribute_diffs = [
        _build_diff_struct(name, expected[name], col(name)) for name in DESCRIPTION
    ]
    diffs = when(spec.isNull(), array(unexpected_diff)).otherwise(
        array(*attribute_diffs)
    )
    mismatched_df = (
        joined_df.filter(~is_match)
        .select(*CAPTURE_KEYS, POSITION, inline(diffs))
        .filter(~col("expected").eqNullSafe(col("observed")))
    )

    expected_positions = expected_columns[POSITION]
    missing_df = (
        joined_df.groupBy(*CAPTURE_KEYS)
        .agg(
            array_except(expected_positions, collect_set(spec[POSITION])).alias(
                "absent"
            )
        )
        .select(*CAPTURE_KEYS, explode("absent").alias(POSITION))
        .join(contract_df, col(POSITION) == spec[POSITION])
        .withColumn(
            "gap", _build_diff_struct("missing_column", spec["column_name"], lit(None))
        )
        .select(*CAPTURE_KEYS, POSITION, "gap.*")
    )
    return mismatched_df.unionByName(missing_df)


def snapshots(catalog_df: DataFrame) -> DataFrame:
    """Return each capture's ordered ``schema_definition``, column count and ``schema_hash``.

    A nullability value other than YES or NO becomes null and sets ``is_valid`` to false.
    """
    is_nullable = when(
        col("is_nullable").isin("YES", "NO"), col("is_nullable") == "YES"
    )
    captures = (
        catalog_df.withColumn("is_nullable", is_nullable)
        .groupBy(*CAPTURE_KEYS)
        .agg(
            sort_array(collect_list(struct(*ATTRIBUTES))).alias("schema_definition"),
            bool_and(col("is_nullable").isNotNull()).alias("is_valid"),
        )
    )
    return with_schema_hash(captures)


def with_schema_hash(df: DataFrame) -> DataFrame:
    """Add ``column_count`` and ``schema_hash``, the SHA-256 of the definition's key-sorted JSON."""
    entries = transform(
        "schema_definition",
        lambda entry: struct(*(entry[name].alias(name) for name in sorted(ATTRIBUTES))),
    )
    return (
        df.withColumn("_json", to_json(entries, KEEP_NULLS_OPTIONS))
        .withColumn("column_count", size("schema_definition"))
        .withColumn("schema_hash", sha2(normalize_escapes(col("_json")), 256))
        .drop("_json")
    )


def get_latest_definitions(catalog_df: DataFrame) -> DataFrame:
    """Return the ``schema_definition`` of each source's latest capture."""
    latest_definition = max_by("schema_definition", "captured_at").alias(
        "schema_definition"
    )
    return snapshots(catalog_df).groupBy("source_name").agg(latest_definition)


def count_drifted_positions(contract: Contract) -> Column:
    """Count positions where ``schema_definition`` differs from the contract in any attribute."""
    expected = contract_to_definition(contract)
    observed = col("schema_definition")
    unmatched = concat(
        array_except(expected, observed), array_except(observed, expected)
    )
    return size(array_distinct(unmatched[POSITION])).cast("bigint")


def build_schema_change_history(stored_snapshots: DataFrame) -> DataFrame:
    """Return columns added, removed, altered or moved between each table's consecutive snapshots.

    Only the definitions are compared, because a stored hash or count may be wrong.
    """
    table_keys = ["source_schema", "source_table"]
    sort_keys = ["captured_at", "snapshot_id"]
    versions = stored_snapshots.select(
        *table_keys, *sort_keys, struct(*sort_keys).alias("stamp")
    )
    snapshot_pairs = with_preceding_max(
        versions, table_keys, sort_keys, "stamp", "previous"
    ).select("snapshot_id", col("previous.snapshot_id").alias("previous_snapshot_id"))
    # Use a sort-merge join: repeated definitions compress so well that Spark would broadcast them.
    definitions = stored_snapshots.select("snapshot_id", "schema_definition").hint(
        "merge"
    )
    changed_df = (
        snapshot_pairs.join(definitions.toDF("snapshot_id", "now"), "snapshot_id")
        .join(
            definitions.toDF("previous_snapshot_id", "before"), "previous_snapshot_id"
        )
        .filter(col("now") != col("before"))
    )
    with_names_df = changed_df.withColumns(
        {f"{side}_names": col(side)["column_name"] for side in _DIFF_SIDES}
    )
    deduplicated_df = with_names_df.withColumns(
        {side: _deduplicate_by_column_name(side) for side in _DIFF_SIDES}
    )
    diff_df = deduplicated_df.withColumns(
        {"before": array_except("before", "now"), "now": array_except("now", "before")}
    )
    column_pairs = transform(
        array_union("before.column_name", "now.column_name"),
        lambda name: struct(
            name.alias("column_name"),
            _find_column_entry("before", name).alias("old"),
            _find_column_entry("now", name).alias("new"),
        ),
    )
    column_changes = diff_df.select(
        "snapshot_id", "previous_snapshot_id", inline(column_pairs)
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(
            _select_fields(old, DESCRIPTION) != _select_fields(new, DESCRIPTION),
            "altered",
        )
        .otherwise("moved")
    )
    return column_changes.select(
        "snapshot_id",
        "column_name",
        "previous_snapshot_id",
        change_type.alias("change"),
        old[POSITION].alias("old_position"),
        new[POSITION].alias("new_position"),
    )


def _build_diff_struct(attribute: str, expected: Column, observed: Column) -> Column:
    return struct(
        lit(attribute).alias("attribute"),
        expected.cast("string").alias("expected"),
        observed.cast("string").alias("observed"),
    )


def _deduplicate_by_column_name(side: str) -> Column:
    names = col(f"{side}_names")
    return F.filter(
        side,
        lambda entry, index: array_position(names, entry["column_name"]) == index + 1,
    )


def _find_column_entry(side: str, name: Column) -> Column:
    return get(F.filter(side, lambda entry: entry["column_name"] == name), 0)


def _select_fields(entry: Column, names: Sequence[str]) -> Column:
    return struct(*(entry[name].alias(name) for name in names))
