"""Unicode normalization, string length and hash format helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    encode,
    java_method,
    length,
    lit,
    octet_length,
    shiftright,
    when,
)

HASH_PATTERN = r"\A[0-9a-f]{64}\z"


def nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library that Spark bundles for collations.

    Spark treats every Java call as non-deterministic, so select the result before grouping or
    joining on it.
    """
    composed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) > length(text), composed).otherwise(text)


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, the unit used for ``nvarchar`` sizes."""
    code_units = shiftright(octet_length(encode(text, "UTF-16BE")), 1)
    return when(octet_length(text) > length(text), code_units).otherwise(
        octet_length(text)
    )


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def is_hash(text: Column) -> Column:
    """Check whether text is a lowercase SHA-256 hex digest. Returns null for null input."""
    return text.rlike(HASH_PATTERN)
