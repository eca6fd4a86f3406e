"""Sanitize loader log events for publishing and derive each run's status from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    col,
    concat,
    count,
    from_json,
    isnotnull,
    least,
    lit,
    map_keys,
    regexp_replace,
    size,
    struct,
    try_add,
    when,
    zeroifnull,
    zip_with,
)

from tidegate.functions import json_text, times
from tidegate.functions.text import is_blank
from tidegate.logs import SAFE_FIELDS
from tidegate.operators import ledger
from tidegate.operators.joins import salted_join
from tidegate.operators.payloads import (
    MEMBERS,
    filter_parseable_json,
    with_json_members,
)
from tidegate.session import materialize
from tidegate.settings import RUN_LIMIT_MINUTES

RUN_STARTED = "run_started"
RUN_SUCCEEDED = "run_succeeded"
RUN_FAILED = "run_failed"
EVENT_ORDER = ["logged_at", "event_id"]
LIFECYCLE_EVENT_COLUMNS = ["batch_id", "event_name", *EVENT_ORDER]

# A JSON parser would reformat numbers, so every scalar is wrapped in a string ("<literal>:" for a
# number or boolean, ":<text>" for a string) and unwrapped after the line is assembled.
_SCALAR_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+|true|false)'
_WRAP_REPLACEMENT = '"$2:$1"'
_WRAPPED_SCALAR_PATTERN = r'("):((?:[^"\\]++|\\.)*+")|"([^":]++):"'
_UNWRAP_REPLACEMENT = "$1$2$3"


def to_allowlisted_json_lines(events: DataFrame) -> DataFrame:
    """Serialize each named event as a JSON ``line`` with only allowlisted fields, sorted by key."""
    wrapped_json = when(
        isnotnull(MEMBERS),
        regexp_replace("field_json", _SCALAR_PATTERN, _WRAP_REPLACEMENT),
    )
    allowed_struct = from_json(
        wrapped_json, ", ".join(f"`:{name}` string" for name in SAFE_FIELDS)
    )
    allowed_fields = {name: col("safe")[f":{name}"] for name in SAFE_FIELDS}
    header = {
        "event": col("event_name"),
        "level": col("log_level"),
        "timestamp": times.render_iso(col("logged_at")),
    }
    values = allowed_fields | {
        name: concat(lit(":"), text) for name, text in header.items()
    }
    names = sorted(values)
    members = zip_with(
        lit([f'":{name}":' for name in names]),
        array(*(values[name] for name in names)),
        lambda key, value: concat(key, _to_json_value(value)),
    )
    line = concat(lit("{"), array_join(members, ","), lit("}"))
    input_field_count = zeroifnull(array_size(array_distinct(map_keys(MEMBERS))))
    allowed_field_count = size(array_compact(array(*allowed_fields.values())))
    return (
        with_json_members(events.filter(~is_blank(col("event_name"))), "field_json")
        .withColumn("safe", allowed_struct)
        .select(
            "event_id",
            regexp_replace(line, _WRAPPED_SCALAR_PATTERN, _UNWRAP_REPLACEMENT).alias(
                "line"
            ),
            (input_field_count - allowed_field_count).alias("dropped_field_count"),
        )
        .withColumn("line", json_text.normalize_escapes(col("line")))
    )


def filter_lifecycle_events(events: DataFrame) -> DataFrame:
    """Return start and terminal events that have a batch ID, with their parsed ``members``."""
    lifecycle_events = events.filter(
        col("event_name").isin(RUN_STARTED, RUN_SUCCEEDED, RUN_FAILED)
    )
    batch_id = json_text.get_string_member(col(MEMBERS), "batch_id")
    return (
        filter_parseable_json(lifecycle_events, "field_json")
        .withColumn("batch_id", batch_id)
        .dropna(subset="batch_id")
    )


def build_ledger_from_events(events: DataFrame) -> DataFrame:
    """Build a ledger with one row per started run.

    A run ends at its first valid terminal event. A success event is valid only if its row counts
    reconcile.
    """
    members = col(MEMBERS)
    event_name = col("event_name")
    total, *subtotals = counts = [col(name) for name in ledger.COUNT_COLUMNS]
    is_reconciled = (least(*counts) >= 0) & (
        total == try_add(try_add(*subtotals[:2]), subtotals[2])
    )
    lifecycle_events = materialize(
        filter_lifecycle_events(events).select(
            *LIFECYCLE_EVENT_COLUMNS,
            json_text.get_string_member(members, "source_name").alias("source_name"),
            json_text.get_string_member(members, "window_end").alias("window_end"),
            *(
                json_text.get_integer_member(members, name).alias(name)
                for name in ledger.COUNT_COLUMNS
            ),
        )
    )
    start_event = when(
        event_name == RUN_STARTED, struct(*EVENT_ORDER, "source_name", "window_end")
    )
    started_runs = (
        lifecycle_events.groupBy("batch_id")
        .agg(F.min(start_event).alias("opening"), count("*").alias("event_count"))
        .dropna(subset="opening")
    )
    is_after_start = struct(*EVENT_ORDER) > struct(
        "opening.logged_at", "opening.event_id"
    )
    is_valid_terminal = (event_name == RUN_FAILED) | (
        (event_name == RUN_SUCCEEDED) & is_reconciled
    )
    runs = _with_terminal_event(
        started_runs,
        lifecycle_events.filter(is_valid_terminal),
        is_after_start,
        "extracted_count",
    )

    is_success = col("closing.event_name") == RUN_SUCCEEDED
    window_end = times.parse_with_offset(col("opening.window_end"))
    extracted_count = col("closing.extracted_count").try_cast("bigint")
    accepted_event_count = 1 + isnotnull("closing").cast("int")
    return runs.select(
        "batch_id",
        "opening.source_name",
        _derive_run_status().alias("status"),
        col("opening.logged_at").alias("started_at"),
        col("closing.logged_at").alias("ended_at"),
        when(is_success, window_end).alias("committed_watermark"),
        when(is_success, extracted_count).alias("extracted_count"),
        (col("event_count") - accepted_event_count).alias("refused_event_count"),
    )


def get_run_outcomes(
    lifecycle_events: DataFrame, limit_minutes: int = RUN_LIMIT_MINUTES
) -> DataFrame:
    """Return each started run's first terminal status within the time limit, else ``running``."""
    is_start = col("event_name") == RUN_STARTED
    started_runs = (
        lifecycle_events.filter(is_start)
        .groupBy("batch_id")
        .agg(F.min("logged_at").alias("started_at"))
    )
    started_at = col("started_at")
    is_within_limit = col("logged_at").between(
        started_at, times.add_minutes(started_at, limit_minutes)
    )
    return _with_terminal_event(
        started_runs, lifecycle_events.filter(~is_start), is_within_limit
    ).select(
        "batch_id",
        started_at,
        col("closing.logged_at").alias("closed_at"),
        _derive_run_status().alias("verdict"),
    )


def _to_json_value(value: Column) -> Column:
    """Serialize a parsed value to JSON. Objects and arrays are already JSON; null stays null."""
    scalar = when(value.isNotNull(), json_text.to_json_items(value))
    return when(value.rlike(r"\A[\[{]"), value).otherwise(scalar)


def _with_terminal_event(
    started_runs: DataFrame,
    terminal_events: DataFrame,
    condition: Column,
    *extra_columns: str,
) -> DataFrame:
    """Add ``closing``: each run's earliest terminal event that satisfies ``condition``."""
    earliest_event = F.min(struct(*EVENT_ORDER, "event_name", *extra_columns)).alias(
        "closing"
    )
    candidates = salted_join(
        terminal_events, started_runs, ["batch_id"], row_key=["event_id"]
    )
    earliest_per_run = (
        candidates.filter(condition).groupBy("batch_id").agg(earliest_event)
    )
    return started_runs.join(earliest_per_run, "batch_id", "left")


def _derive_run_status() -> Column:
    terminal_event_name = col("closing.event_name")
    return (
        when(terminal_event_name == RUN_SUCCEEDED, ledger.SUCCEEDED)
        .when(terminal_event_name == RUN_FAILED, ledger.FAILED)
        .otherwise(ledger.RUNNING)
    )
