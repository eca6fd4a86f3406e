"""Byte-exact JSON serialization and strict, type-preserving parsing using Spark built-ins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from tidegate.functions.decimals import INTEGER_PATTERN

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

_ESCAPE_PATTERN = r"\\(?:u[0-9A-Fa-f]{4}|.)"
# JSON always escapes control characters, so a raw one is safe to use as a delimiter.
_SPLIT_DELIMITER = "\x01"
_STRING_MARKER = " "
_MAX_BYTES = 2**31 - 1
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    # Raise the parser's default limits on number length, string length and nesting depth.
    "maxNumLen": str(_MAX_BYTES),
    "maxStringLen": str(_MAX_BYTES),
    "maxNestingDepth": str(_MAX_BYTES),
}


def normalize_escapes(
    json: Column, between: Callable[[Column], Column] = lambda t: t
) -> Column:
    r"""Lowercase the ``\u`` escape sequences in ``to_json`` output.

    ``between`` is applied to the text between escapes. Normalizing across an escape would corrupt
    it: the ``n`` of ``\n`` would compose with a following combining tilde.
    """
    segments = split(
        regexp_replace(
            json, _ESCAPE_PATTERN, f"{_SPLIT_DELIMITER}$0{_SPLIT_DELIMITER}"
        ),
        _SPLIT_DELIMITER,
    )
    normalized = transform(
        segments,
        lambda segment, index: when(index % 2 == 0, between(segment)).otherwise(
            translate(segment, "ABCDEF", "abcdef")
        ),
    )
    return when(json.contains("\\"), array_join(normalized, "")).otherwise(
        between(json)
    )


def to_json_items(*values: Column | str) -> Column:
    """Serialize values of the same type as comma-separated JSON, without array brackets."""
    array_bytes = to_json(array(*values)).cast("binary")
    # A negative offset drops the last byte without having to compute the length.
    without_closing_bracket = substring(array_bytes, -_MAX_BYTES, _MAX_BYTES - 1)
    return substring(without_closing_bracket, 2, _MAX_BYTES).cast("string")


def parse_members(text: Column) -> Column:
    """Parse JSON, distinguishing strings from other types. Read the result with ``get_members``.

    ``from_json`` returns the same string for ``"2"`` and ``2`` and ignores trailing content. To
    preserve types, a space is inserted after every string delimiter: after a closing quote it is
    whitespace, and after an opening quote it marks the key or value as a string. A sentinel object
    with an unmarked key, which no input can forge, is appended to verify that all input was parsed.
    """
    unicode_escaped = replace(
        replace(text, lit("\\\\"), lit("\\u005c")), lit('\\"'), lit("\\u0022")
    )
    normalized = when(text.contains('\\"'), unicode_escaped).otherwise(text)
    marked = replace(normalized, lit('"'), lit('"' + _STRING_MARKER))
    return from_json(
        concat(lit('{"objects":['), marked, lit(',{"end":0}]}')),
        "objects array<map<string,string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def get_members(parsed: Column) -> Column:
    """Return the map of marked members, or null unless the input was exactly one complete object."""
    objects = parsed["objects"]
    has_sentinel = map_contains_key(get(objects, 1), "end")
    return when(parsed["corrupt"].isNull() & has_sentinel, get(objects, 0))


def has_lone_surrogate(text: Column) -> Column:
    """Check JSON for an escaped unpaired surrogate, which cannot be UTF-8 encoded or hashed."""
    surrogate_pattern = r"\\u[dD][89a-fA-F]"
    valid_escape_pattern = r"\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F].."
    return text.contains("\\u") & regexp_replace(text, valid_escape_pattern, " ").rlike(
        surrogate_pattern
    )


def to_marked_key(name: str) -> str:
    """Prefix a key with the string marker to match the keys of parsed members."""
    return _STRING_MARKER + name


def get_member(members: Column, key: Column | str) -> Column:
    """Return the marked value for a marked key, or null if absent. Duplicates use the last value."""
    reverse_position = array_position(reverse(map_keys(members)), key).cast("int")
    return get(map_values(members), size(members) - reverse_position)


def unmarked(value: Column) -> Column:
    """Strip the string marker from a key or from a value known to be a string."""
    return substring(value.cast("binary"), 2, _MAX_BYTES).cast("string")


def is_string(value: Column) -> Column:
    """Check whether a marked value was a JSON string."""
    return value.startswith(_STRING_MARKER)


def is_integer(value: Column) -> Column:
    """Check whether a marked value was a JSON integer of any size (no point or exponent)."""
    return value.rlike(INTEGER_PATTERN)


def get_string_member(members: Column, name: str) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    value = get_member(members, to_marked_key(name))
    return when(is_string(value), unmarked(value))


def get_integer_member(members: Column, name: str) -> Column:
    """Return the member as ``decimal(38,0)`` if it is a JSON integer that fits, otherwise null."""
    value = get_member(members, to_marked_key(name))
    return when(is_integer(value), value.try_cast("decimal(38,0)"))
