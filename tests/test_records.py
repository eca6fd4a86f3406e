"""Tests that row and JSON payload fingerprints match a reference implementation byte for byte."""

from __future__ import annotations

import json
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from tests.samples import (
    NFC_TEXT,
    CONTRACT,
    NFD_TEXT,
    make_deliveries_df,
    fingerprint,
    order,
    orders,
    make_payload,
    collect_rows,
    timestamp_string_at,
    collect_values,
)
from tidegate.operators import payloads, records

# Characters that exercise the interaction between JSON escaping and Unicode composition.
SPECIAL_CHAR_TEXT = st.text(
    '"\\/[], nbtu0AFe\n\t\x00\x01\x1a\x1f\x7f\u0301\u0303\u0307\u2028\U0001f381'
)
ORDERS = st.lists(
    st.builds(
        order,
        pkid=st.none() | SPECIAL_CHAR_TEXT,
        note=st.none() | SPECIAL_CHAR_TEXT,
        quantity=st.none() | st.integers(-(2**31), 2**31 - 1),
        price=st.none() | st.decimals(-(10**15), 10**15, places=2),
    ),
    min_size=25,
    max_size=25,
)


def validate_payloads(spark, *raw_payloads: str | None) -> list[tuple]:
    validated_df = payloads.screen_payloads(
        make_deliveries_df(spark, *raw_payloads), CONTRACT
    )
    return [
        row[1:]
        for row in collect_rows(
            validated_df, "delivery_id", "defect", "source_row_hash"
        )
    ]


def test_canonical_json_for_known_row(spark):
    row = order(
        note=f'{NFD_TEXT} "\x1f\n\u0303',
        pay_time=timestamp_string_at(1, seventh_digit=7),
    )
    assert collect_values(
        records.count_rows_by_content(orders(spark, row), CONTRACT), "canonical_json"
    ) == [
        f'["sample_orders:v1","k1","shop",2,"90.5","{NFC_TEXT} \\"\\u001f\\n\u0303",'
        '"2026-03-08T00:01:00.0000007","2026-03-08T00:05:00.0000000"]'
    ]


@given(ORDERS)
def test_row_fingerprints_match_reference_implementation(spark, rows):
    validated_df = records.validate_rows(orders(spark, *rows), CONTRACT)
    assert collect_values(validated_df, "source_row_hash") == sorted(
        map(fingerprint, rows)
    )


@given(ORDERS, st.booleans(), st.booleans())
def test_payload_fingerprint_matches_row_fingerprint(
    spark, rows, ensure_ascii, sort_keys
):
    raw_payloads = [
        json.dumps(row, default=str, ensure_ascii=ensure_ascii, sort_keys=sort_keys)
        for row in rows
    ]
    assert validate_payloads(spark, *raw_payloads) == [
        (None, fingerprint(row)) for row in rows
    ]


def test_only_canonically_equal_rows_count_as_duplicates(spark):
    duplicate_rows = [order(note=NFC_TEXT), order(note=NFD_TEXT)]
    distinct_rows = [
        order(),
        order(note=""),
        order(note="null"),
        order(synced_at=timestamp_string_at(5, 1)),
    ]
    counts_df = records.count_rows_by_content(
        orders(spark, *duplicate_rows, *distinct_rows), CONTRACT
    )
    assert collect_values(counts_df, "row_count") == [1, 1, 1, 1, 2]


def test_synced_at_is_still_required_when_excluded_from_fingerprint(spark):
    upgraded_contract = CONTRACT.next_version(["synced_at"])
    packed_df = records.pack_records(
        orders(spark, order(minutes=1), order(minutes=2), order(synced_at=None)),
        upgraded_contract,
    )
    hashes = collect_values(
        records.with_fingerprint(packed_df, upgraded_contract), "fingerprint"
    )
    assert hashes == [None, *[fingerprint(order(), upgraded_contract)] * 2]


def test_rejects_only_invalid_datetimes_and_preserves_rejected_values(spark):
    accepted_row = order(pkid=None, quantity=-1, note="x" * 500)
    rejected_row = order(
        price=Decimal("100.20"), note="\x1b", pay_time="soon", synced_at=None
    )
    validated_df = records.validate_rows(
        orders(spark, accepted_row, rejected_row), CONTRACT
    )
    assert collect_rows(validated_df, "defect", "source_row_hash", "rejected_text") == [
        (None, fingerprint(accepted_row), None),
        (
            "pay_time,synced_at",
            None,
            json.dumps(rejected_row, default=str, separators=",:"),
        ),
    ]


def test_malformed_or_non_object_json_is_unreadable(spark):
    # Every payload validated here is intentionally malformed.
    valid_json = make_payload()
    malformed = [
        None,
        "",
        " ",
        "null",
        "2",
        '"a"',
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:30],
    ]
    malformed += [
        valid_json + suffix
        for suffix in (" x", valid_json, ",", ',{"end":0}]}', '],"a":[{}', '"')
    ]
    malformed += [
        "{'a':1}",
        '{"a":NaN,"b":1}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\n"}',
        '{"a":"\\x"}',
        "{1:2}",
    ]
    assert validate_payloads(spark, *malformed) == [("unreadable", None)] * len(
        malformed
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 24), st.text('{}[]",:\\ 1e.u', max_size=2)),
        min_size=60,
        max_size=60,
    )
)
def test_parseability_matches_python_json_on_mutated_input(spark, mutations):
    # Each mutation replaces one character of a synthetic JSON object.
    valid_json = '{"a":"b\\"\\\\","c":[1,{}]} '
    raw_payloads = [
        valid_json[:index] + replacement + valid_json[index + 1 :]
        for index, replacement in mutations
    ]

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    parseable_ids = collect_values(
        payloads.filter_parseable_json(make_deliveries_df(spark, *raw_payloads)),
        "delivery_id",
    )
    assert parseable_ids == [
        delivery_id
        for delivery_id, text in enumerate(raw_payloads)
        if is_json_object(text)
    ]


def test_payload_keys_must_match_contract_columns_exactly(spark):
    raw_payloads = [
        "{}",
        make_payload(extra=1),
        make_payload().replace("pkid", "PKID"),
        make_payload().replace('"note": null, ', ""),
    ]
    assert validate_payloads(spark, *raw_payloads) == [("wrong_fields", None)] * 4
    deliveries_df = make_deliveries_df(spark, make_payload(), *raw_payloads[2:], "[")
    assert collect_rows(
        payloads.find_field_set_mismatches(deliveries_df, CONTRACT)
    ) == [
        (1, True, ["pkid"], ["PKID"]),
        (2, True, ["note"], []),
        (3, False, None, None),
    ]


def test_payload_values_are_not_coerced(spark):
    overrides = [{"quantity": value} for value in ("2", 2.0, True, [2])]
    overrides += [
        {"price": 90.5},
        {"price": "NaN"},
        {"note": 7},
        {"note": {}},
        {"synced_at": None},
    ]
    raw_payloads = [make_payload(**override) for override in overrides] + [
        make_payload().replace(": 2,", ": 2e0,")
    ]
    assert validate_payloads(spark, *raw_payloads) == [("invalid_value", None)] * len(
        raw_payloads
    )


def test_payload_numbers_preserve_precision_beyond_column_types(spark):
    overrides = {"quantity": 10**45, "price": "1.23456E-3"}
    assert validate_payloads(spark, make_payload(**overrides)) == [
        (None, fingerprint(order(**overrides)))
    ]


def test_duplicate_json_key_uses_last_value(spark):
    payload = '{"quantity": "x", "note": "early", ' + make_payload(quantity=0)[
        1:
    ].replace(": 0,", ": -0,")
    assert validate_payloads(spark, payload) == [(None, fingerprint(order(quantity=0)))]


def test_integer_profile_distinguishes_missing_from_null(spark):
    raw_payloads = [
        "{}",
        '{"quantity":null}',
        '{"quantity":-7}',
        '{"quantity":"7"}',
        '{"Quantity":7}',
        "x",
    ]
    profile_df = payloads.profile_integer_validity(
        make_deliveries_df(spark, *raw_payloads), CONTRACT
    )
    assert collect_rows(profile_df) == [("shop", "quantity", 2, 1, 1, 1)]


def test_accepts_arbitrary_precision_integers(spark):
    digits = "7" * 5000
    deliveries_df = make_deliveries_df(
        spark, make_payload().replace('"quantity": 2', f'"quantity": -{digits}')
    )
    validated_df = payloads.screen_payloads(deliveries_df, CONTRACT)
    assert collect_rows(validated_df, "defect", "source_record.quantity") == [
        (None, f"-{digits}")
    ]
    assert collect_rows(
        payloads.profile_integer_validity(deliveries_df, CONTRACT), "valid_count"
    ) == [(1,)]


def test_rejects_unpaired_surrogates_and_accepts_valid_pairs(spark):
    # Intentionally malformed strings, plus valid strings that only look malformed.
    high = chr(0xD83C)
    low = chr(0xDF81)
    backslash = chr(92)
    invalid_notes = [high, low, low + high, high + backslash + low, backslash + high]
    valid_notes = [chr(0x1F381), f"{backslash}ud83c", "?"]
    deliveries_df = make_deliveries_df(
        spark, *(make_payload(note=note) for note in invalid_notes + valid_notes)
    )
    assert collect_rows(
        payloads.screen_payloads(deliveries_df, CONTRACT), "delivery_id", "defect"
    ) == list(
        enumerate(["invalid_value"] * len(invalid_notes) + [None] * len(valid_notes))
    )
