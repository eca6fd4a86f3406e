"""Timestamp parsing, formatting and UTC arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    replace,
    rpad,
    sequence,
    substring,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_MINUTE = 60_000_000
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Record timestamp format: seven fractional digits and no time zone.
RECORD_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{7}\z"
# Watermark format: optional fractional seconds of any precision and no time zone.
WATERMARK_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?\z"
# ISO 8601 format with an explicit UTC offset.
OFFSET_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def _matches_timestamp_pattern(text: Column, pattern: str) -> Column:
    """Check format and year. Spark's cast validates dates but allows many formats and year 0000."""
    return text.rlike(pattern) & (text >= "0001")


def is_well_formed(text: Column) -> Column:
    """Check whether text is a valid timestamp in the record format. Returns false for null."""
    return (
        _matches_timestamp_pattern(text, RECORD_TIMESTAMP_PATTERN)
        & text.try_cast("timestamp_ntz").isNotNull()
    )


def is_malformed(text: Column) -> Column:
    """Check whether text is non-null but not a well-formed timestamp."""
    return text.isNotNull() & ~is_well_formed(text)


def null_if_malformed(text: Column) -> Column:
    """Null out malformed timestamp strings. Valid ones sort chronologically at 100 ns precision."""
    return when(is_well_formed(text), text)


def is_before(first: Column, second: Column) -> Column:
    """Check whether both timestamp strings are well-formed and the first is strictly earlier."""
    return (first < second) & is_well_formed(first) & is_well_formed(second)


def parse_utc(text: Column, pattern: str = RECORD_TIMESTAMP_PATTERN) -> Column:
    """Parse a naive timestamp as UTC, truncated to microseconds; null on a pattern mismatch."""
    return when(
        _matches_timestamp_pattern(text, pattern),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def parse_with_offset(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset. Returns null for any other input."""
    return when(
        _matches_timestamp_pattern(text, OFFSET_TIMESTAMP_PATTERN),
        text.try_cast("timestamp"),
    )


def parse_date(text: Column) -> Column:
    """Return the date of a well-formed timestamp string, otherwise null."""
    return when(is_well_formed(text), text.try_cast("date"))


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def dates_between(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    epoch_days = sequence(unix_date(start), unix_date(end))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))


def add_minutes(moment: Column, minutes: int) -> Column:
    """Add elapsed minutes to a timestamp."""
    return timestamp_micros(unix_micros(moment) + minutes * MICROS_PER_MINUTE)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded half up to ten decimal places."""
    micros = (unix_micros(end) - unix_micros(start)).cast("decimal(26,6)")
    return (micros / MICROS_PER_MINUTE).cast("decimal(38,10)")


def to_utc_ntz(moment: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(moment)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def render_datetime(wall_clock: Column) -> Column:
    """Convert a ``timestamp_ntz`` or its database string representation to the record format.

    ``date_format`` would apply the session time zone and shift times that fall in a DST gap.
    """
    text = wall_clock.cast("string")
    fraction = rpad(substring(text, 21, 7), 7, "0")
    date_part = substring(text, 1, 10)
    time_part = substring(text, 12, 8)
    return concat(date_part, lit("T"), time_part, lit("."), fraction)


def render_iso(moment: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``, omitting a zero fraction."""
    text = substring(render_datetime(to_utc_ntz(moment)), 1, 26)
    return concat(replace(text, lit(".000000")), lit("+00:00"))


def timestamp_literal(moment: datetime | None) -> Column:
    """Convert a timezone-aware Python datetime to a timestamp literal."""
    micros = None if moment is None else (moment - EPOCH) // timedelta(microseconds=1)
    return timestamp_micros(lit(micros).cast("bigint"))


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def text_at_or_after(text: Column, start: datetime) -> Column:
    """Check whether text sorts at or after ``start``. Allows Parquet and JDBC predicate pushdown."""
    return text >= format_utc_micros(start) + "0"


def text_between(text: Column, start: datetime, end: datetime) -> Column:
    """Check whether text is a well-formed timestamp in [start, end], at microsecond precision."""
    return (
        text_at_or_after(text, start)
        & (text <= format_utc_micros(end) + "9")
        & is_well_formed(text)
    )


def text_before(text: Column, end: datetime) -> Column:
    """Check whether text is a well-formed timestamp strictly before ``end``."""
    return (text < format_utc_micros(end)) & is_well_formed(text)


def format_utc_micros(moment: datetime) -> str:
    """Format a datetime as a UTC record timestamp, without the seventh fractional digit."""
    return (
        moment.astimezone(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
    )
