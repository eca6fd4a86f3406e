"""Tests for contract and settings validation."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.types import DecimalType, DoubleType, StructField

from tests.samples import CONTRACT, SETTINGS
from tidegate.contract import ColumnSpec


def test_rejects_float_columns():
    with pytest.raises(ValueError, match="unsupported type float"):
        ColumnSpec(1, "price", "float")


@pytest.mark.parametrize(
    "change",
    [
        {"columns": ()},
        {"columns": CONTRACT.columns * 2},
        {"version": 0},
        {"sync_column": "other"},
    ],
)
def test_rejects_invalid_contract(change):
    with pytest.raises(ValueError):
        replace(CONTRACT, **change)


def test_marker_includes_contract_version():
    assert CONTRACT.marker == "sample_orders:v1"
    assert CONTRACT.next_version(["synced_at"]).marker == "sample_orders:v2"


def test_decimal_accepts_any_precision_and_scale_only_when_unspecified():
    wider_field = StructField("price", DecimalType(20, 4))
    assert ColumnSpec(1, "price", "decimal").accepts(wider_field)
    assert not ColumnSpec(1, "price", "decimal", None, 18, 2).accepts(wider_field)
    assert not ColumnSpec(1, "price", "decimal").accepts(
        StructField("price", DoubleType())
    )


@pytest.mark.parametrize(
    "change",
    [
        {"initial_start": datetime(2026, 1, 1)},
        {"overlap_minutes": -1},
        {"freshness_threshold_minutes": -1},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(SETTINGS, **change)
