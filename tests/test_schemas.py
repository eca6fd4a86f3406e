"""Tests for schema drift, column order, schema hashes and schema change history."""

from __future__ import annotations

import hashlib
import json

from tests.samples import (
    CONTRACT,
    timestamp_at,
    make_df,
    listing,
    make_source_columns_df,
    order,
    orders,
    collect_rows,
)
from tidegate.operators import audits, schemas
from tidegate.plans import publish


def test_schema_drift_reports_every_difference(spark):
    columns = listing()
    columns[0] |= {"character_maximum_length": -1, "is_nullable": "no"}
    columns[3] |= {"data_type": "float", "numeric_scale": None}
    columns[6] |= {"ordinal_position": 8}
    drift_df = schemas.schema_drift(
        make_source_columns_df(spark, columns + listing("clean")), CONTRACT
    )
    assert collect_rows(
        drift_df, "ordinal_position", "attribute", "expected", "observed"
    ) == [
        (1, "character_maximum_length", "5", "-1"),
        (1, "is_nullable", "NO", "no"),
        (4, "data_type", "decimal", "float"),
        (4, "numeric_scale", "2", None),
        (7, "missing_column", "synced_at", None),
        (8, "unexpected_column", None, "synced_at"),
    ]


def test_column_order_check_reports_first_mismatch(spark):
    swapped_columns = listing("swapped")
    swapped_columns[1]["ordinal_position"], swapped_columns[2]["ordinal_position"] = (
        3,
        2,
    )
    columns_df = make_source_columns_df(
        spark, listing("ok")[::-1] + listing("short")[:-1] + swapped_columns
    )
    assert collect_rows(
        schemas.check_column_order(columns_df, CONTRACT).drop("captured_at")
    ) == [
        ("ok", 7, "ok", None, None, None),
        ("short", 6, "count_differs", 7, "synced_at", None),
        ("swapped", 7, "name_differs", 2, "connection_id", "quantity"),
    ]


def test_schema_hash_is_sha256_of_key_sorted_definition(spark, warehouse):
    special_char_columns = listing("odd")
    invalid_columns = listing("invalid")
    special_char_columns[0]["column_name"] = 'a"\x1fe\u0301'
    invalid_columns[0]["is_nullable"] = None
    definition = [
        {name: column[name] for name in schemas.ATTRIBUTES}
        | {"is_nullable": column["is_nullable"] == "YES"}
        for column in special_char_columns
    ]
    definition_json = json.dumps(
        definition, sort_keys=True, ensure_ascii=False, separators=",:"
    )
    snapshots_df = publish.publish_schema_snapshots(
        warehouse,
        make_source_columns_df(spark, special_char_columns[::-1] + invalid_columns),
    )
    assert collect_rows(snapshots_df, "source_name", "is_valid", "schema_hash") == [
        ("invalid", False, None),
        ("odd", True, hashlib.sha256(definition_json.encode()).hexdigest()),
    ]


def test_change_history_matches_columns_by_first_occurrence(spark):
    def make_definition(*columns: tuple[str | None, str]) -> list[dict]:
        return [
            {"ordinal_position": position, "column_name": name, "data_type": data_type}
            for position, (name, data_type) in enumerate(columns, start=1)
        ]

    old_schema = make_definition(("a", "int"), ("b", "int"), ("c", "int"), ("d", "int"))
    new_schema = make_definition(
        ("a", "int"),
        ("c", "int"),
        ("d", "bigint"),
        ("e", "int"),
        ("a", "x"),
        (None, "x"),
    )
    snapshots_df = make_df(
        spark,
        "snapshot_id bigint, source_schema string, source_table string, captured_at timestamp,"
        f" schema_definition {schemas.DEFINITION_TYPE}",
        [
            (9, "s", "t", timestamp_at(0), old_schema),
            (1, "s", "t", timestamp_at(1), new_schema),
            (2, "s", "t", timestamp_at(1), new_schema),
            (3, "s", "u", timestamp_at(2), []),
        ],
    )
    assert collect_rows(schemas.build_schema_change_history(snapshots_df)) == [
        (1, "b", 9, "removed", 2, None),
        (1, "c", 9, "moved", 3, 2),
        (1, "d", 9, "altered", 4, 3),
        (1, "e", 9, "added", None, 4),
    ]


def test_data_is_checked_against_declared_nullability_and_length(spark):
    orders_df = orders(
        spark, order(None), order(""), order("\U0001f381" * 3), order(synced_at=None)
    )
    findings = {
        name: metrics
        for name, *metrics in collect_rows(
            audits.check_contract_conformance(orders_df, CONTRACT)
        )
    }
    assert findings["pkid"] == [1, 1, 6]
    assert findings["synced_at"] == [1, 0, None]
    assert findings["note"] == findings["price"] == [0, 0, None]
