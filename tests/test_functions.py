"""Test column expressions against explicit cases and the Python standard library."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.samples import (
    NFC_TEXT,
    NFD_TEXT,
    timestamp_at,
    make_df,
    format_canonical_decimal,
    timestamp_string_at,
)
from tidegate.functions import decimals, text, times


def apply_column_function(spark, column_fn, values, data_type="string") -> list:
    input_df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    result = input_df.select("place", column_fn(col("value")).alias("result")).toArrow()
    return result.sort_by("place")["result"].to_pylist()


def assert_maps(spark, column_fn, cases: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, column_fn, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_canonical_decimal_returns_shortest_plain_notation(spark):
    cases = {
        "100.00": "100",
        "90.50": "90.5",
        "-6.00": "-6",
        "-0.00": "0",
        "-0.50": "-0.5",
        "0.0012300": "0.00123",
        "+007.10": "7.1",
        ".5": "0.5",
        "5.": "5",
        "1200": "1200",
        "1.2E+3": "1200",
        "1e-18": "0.000000000000000001",
        "0e99999999999": "0",
        "1.5" + "0" * 60: "1.5",
    }
    assert_maps(spark, decimals.canonical_decimal, cases)


def test_canonical_decimal_returns_null_for_invalid_input(spark):
    malformed = [
        "NaN",
        "-Infinity",
        "",
        ".",
        "1e",
        "1,000",
        " 1.0",
        "1.0\n",
        "\u0661.0",
        "1d",
        None,
    ]
    out_of_range = [
        "1e18",
        "1e-19",
        "0." + "1" * 19,
        "1e-999999999",
        "9" * 18 + "." + "9" * 19,
    ]
    assert_maps(
        spark, decimals.canonical_decimal, dict.fromkeys(malformed + out_of_range)
    )


DECIMAL_STRINGS = st.from_regex(
    r"[+-]?[0-9]{1,20}(\.[0-9]{0,20})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)


@given(st.lists(DECIMAL_STRINGS, min_size=40, max_size=40))
def test_canonical_decimal_matches_python_decimal(spark, texts):
    def compute_expected(value: str) -> str | None:
        canonical = format_canonical_decimal(Decimal(value))
        return (
            canonical if max(map(len, canonical.lstrip("-").split("."))) <= 18 else None
        )

    assert apply_column_function(spark, decimals.canonical_decimal, texts) == [
        *map(compute_expected, texts)
    ]


def test_is_well_formed_requires_valid_timestamp_with_seven_fractional_digits(spark):
    valid = [
        "2024-02-29T23:59:59.9999999",
        "0001-01-01T00:00:00.0000000",
        "9999-12-31T23:59:59.9999999",
    ]
    invalid = [
        "2026-02-29T00:00:00.0000000",
        "0000-01-01T00:00:00.0000000",
        "2026-01-02T24:00:00.0000000",
        "2026-01-02T03:04:60.0000000",
        "2026-01-02T03:04:05.123456",
        "2026-01-02 03:04:05.1234567",
        "2026-01-02T03:04:05.1234567Z",
        "2026-01-02T03:04:05.1234567\n",
        "",
        None,
    ]
    assert_maps(
        spark,
        times.is_well_formed,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_watermark_is_parsed_as_utc_and_truncated_to_microseconds(spark):
    cases = {
        "2026-03-08T02:30:00.1234569": timestamp_at(150).replace(microsecond=123456),
        "2026-03-08 02:30:00": timestamp_at(150),
        "2026-03-08T02:30:00."
        + "9" * 30: timestamp_at(150).replace(microsecond=999999),
        "2026-03-08T02:30:00+00:00": None,
        "2026-03-08T02:30:00.": None,
        "2026-03-08": None,
    }
    assert_maps(
        spark, lambda value: times.parse_utc(value, times.WATERMARK_PATTERN), cases
    )


def test_log_timestamps_require_utc_offset(spark):
    cases = {
        "2026-03-08T09:00:00+07:00": timestamp_at(120),
        "2026-03-08T02:00:00Z": timestamp_at(120),
        "2026-03-08T02:00:00": None,
    }
    assert_maps(spark, times.parse_with_offset, cases)


def test_render_datetime_preserves_time_in_session_dst_gap(spark):
    cases = {
        datetime(2026, 3, 8, 2, 30, 0, 120000): "2026-03-08T02:30:00.1200000",
        datetime(1, 1, 1): "0001-01-01T00:00:00.0000000",
        None: None,
    }
    assert_maps(spark, times.render_datetime, cases, "timestamp_ntz")


def test_date_extraction_and_iso_formatting_use_utc(spark):
    assert_maps(
        spark,
        times.utc_date,
        {timestamp_at(0): date(2026, 3, 8), timestamp_at(-1e-6): date(2026, 3, 7)},
        "timestamp",
    )
    cases = {
        timestamp_at(150): "2026-03-08T02:30:00+00:00",
        timestamp_at(0.001): "2026-03-08T00:00:00.060000+00:00",
    }
    assert_maps(spark, times.render_iso, cases, "timestamp")


def test_window_bounds_are_inclusive_at_microsecond_precision(spark):
    cases = {
        "2026-03-08T00:09:59.9999999": False,
        timestamp_string_at(10): True,
        timestamp_string_at(20, seventh_digit=9): True,
        "2026-03-08T00:20:00.0000010": False,
        timestamp_string_at(15)[:-1]: False,
    }
    assert_maps(
        spark,
        lambda value: times.text_between(value, timestamp_at(10), timestamp_at(20)),
        cases,
    )


def test_nfc_applies_only_canonical_composition(spark):
    cases = {
        NFD_TEXT: NFC_TEXT,
        "\u212b": "\u00c5",
        "\ufb01": "\ufb01",
        " Ab ": " Ab ",
        "": "",
        None: None,
    }
    assert_maps(spark, text.nfc, cases)


@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=40,
        max_size=40,
    )
)
def test_nfc_matches_python_unicodedata(spark, texts):
    decomposed = [unicodedata.normalize("NFD", value) for value in texts]
    assert apply_column_function(spark, text.nfc, decomposed) == [
        unicodedata.normalize("NFC", v) for v in texts
    ]


def test_utf16_length_counts_code_units(spark):
    assert_maps(
        spark,
        text.utf16_length,
        {"ab ": 3, NFC_TEXT: 4, "\U0001f381": 2, "": 0, None: None},
    )


def test_is_hash_requires_exactly_64_lowercase_hex_digits(spark):
    invalid = ["a" * 63, "a" * 65, "A" * 64, "g" * 64, "a" * 64 + "\n"]
    assert_maps(
        spark,
        text.is_hash,
        {"0f" * 32: True, None: None} | dict.fromkeys(invalid, False),
    )
