"""The constraints that a database would enforce, checked on files that cannot.

As in SQL, a check that evaluates to null is met.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    regexp_extract_all,
    try_element_at,
    when,
    zeroifnull,
)

from tidegate.contract import UNLIMITED_LENGTH, Contract, ColumnKind
from tidegate.functions import times
from tidegate.functions.text import is_hash, utf16_length
from tidegate.operators import ledger, rules
from tidegate.operators.frames import (
    typed_lit,
    count_column_values,
    for_each_name,
    alias_columns,
    unpivot_non_null,
    union_all,
)
from tidegate.operators.joins import salted_join, disable_broadcast
from tidegate.operators.records import pack_records, with_fingerprint
from tidegate.operators.staging import HASH
from tidegate.operators.windows import get_committed_watermarks
from tidegate.session import repartition_if_small, write_scratch

# The key of each stored table.
PRIMARY_KEYS = {
    "ingest_runs": ["batch_id"],
    "raw_observations": ["batch_id", "source_row_number"],
    "staged_records": [HASH],
    "rejected_records": ["batch_id", "source_row_number"],
    "rule_results": ["batch_id", "rule_code"],
    "schema_snapshots": ["batch_id", "source_schema", "source_table"],
}
# The columns that must name a run of the ledger.
RUN_FOREIGN_KEYS = [
    ("raw_observations", "batch_id"),
    ("staged_records", "first_seen_batch_id"),
    ("staged_records", "last_seen_batch_id"),
    ("rejected_records", "batch_id"),
    ("rule_results", "batch_id"),
    ("schema_snapshots", "batch_id"),
]


def count_violations(frame: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """How many rows break each named check, from one scan."""
    counts = frame.agg(
        *alias_columns({name: count_if(~check) for name, check in checks.items()})
    )
    return counts.unpivot([], list(checks), "constraint_name", "violation_count")


def check_ledger_invariants(runs: DataFrame) -> DataFrame:
    """Violations of the seven checks that make a ledger row consistent in itself."""
    extracted, loaded, duplicate, rejected = counts = [
        col(name) for name in ledger.COUNT_COLUMNS
    ]
    adds_up = extracted.cast("decimal(20,0)") - loaded - duplicate - rejected == 0
    ended = col(ledger.ENDED_AT)
    watermark = col("committed_watermark")
    complete = ended.isNotNull() & watermark.isNotNull() & extracted.isNotNull()
    return count_violations(
        runs,
        {
            "known_status": col("status").isin(*ledger.STATUSES),
            "time_order": ended >= col(ledger.STARTED_AT),
            "nonnegative_counts": least(*counts) >= 0,
            "reconciled_counts": coalesce(adds_up, coalesce(*counts).isNull()),
            "watermark_only_on_success": ledger.has_succeeded() | watermark.isNull(),
            "success_complete": ~ledger.has_succeeded() | complete,
            "positive_version": col("hash_contract_version") > 0,
        },
    )


def row_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of required values, hash format, ranges and allowed labels, per stored table."""
    hashed = {"hash_format": is_hash(col(HASH))}
    numbered = hashed | {"positive_row_number": col("source_row_number") >= 1}
    timed = col("synced_at").isNotNull() & col("observed_at").isNotNull()
    checks = {
        "raw_observations": numbered | {"not_null": timed},
        "staged_records": hashed
        | {"seen_order": col("last_seen_at") >= col("first_seen_at")},
        "rejected_records": numbered | {"not_null": col("reason").isNotNull()},
        "rule_results": {
            "not_null": col("details").isNotNull(),
            "known_severity": col("severity").isin(*rules.SEVERITIES),
            "known_status": col("status").isin(*rules.STATUSES),
            "nonnegative_affected": col("affected_row_count") >= 0,
        },
        "schema_snapshots": {
            "hash_format": is_hash(col("schema_hash")),
            "positive_column_count": col("column_count") >= 1,
        },
    }
    return union_all(
        count_violations(tables[name], table_checks).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table_checks in checks.items()
    )


def unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per stored table, the key values held by several rows and the rows in excess."""
    rows = col("count")
    return union_all(
        tables[name]
        .groupBy(*key)
        .count()
        .agg(
            lit(name).alias("table_name"),
            count_if(rows > 1).alias("violation_count"),
            zeroifnull(F.sum(rows - 1)).alias("surplus_row_count"),
        )
        for name, key in PRIMARY_KEYS.items()
    )


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column that names a run, the rows and the distinct batches unknown to the ledger."""
    known = tables["ingest_runs"].select("batch_id")
    return union_all(
        tables[name]
        .groupBy(col(column).alias("batch_id"))
        .count()
        .join(known, "batch_id", "left_anti")
        .agg(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            zeroifnull(F.sum("count")).alias("violation_count"),
            count("*").alias("unknown_batch_count"),
        )
        for name, column in RUN_FOREIGN_KEYS
    )


def find_hash_mismatches(raw: DataFrame, contract: Contract) -> DataFrame:
    """The raw rows whose stored hash is not the fingerprint of their record."""
    recomputed = col("fingerprint")
    problem = (
        when(recomputed.isNull(), "invalid_record")
        .when(~is_hash(col(HASH)), "ill_formed_hash")
        .when(recomputed != col(HASH), "hash_mismatch")
    )
    return (
        with_fingerprint(repartition_if_small(raw), contract)
        .filter(~recomputed.eqNullSafe(col(HASH)))
        .select(
            "ingestion_id",
            "batch_id",
            problem.alias("problem"),
            recomputed.alias("recomputed_hash"),
        )
    )


def check_contract_conformance(rows: DataFrame, contract: Contract) -> DataFrame:
    """Per contract column, the values that break its nullability or its declared length."""
    required = [spec.column_name for spec in contract.columns if not spec.is_nullable]
    texts = contract.names(ColumnKind.TEXT)
    limits = {
        spec.column_name: spec.character_maximum_length
        for spec in contract.columns
        if spec.kind is ColumnKind.TEXT
        and spec.character_maximum_length != UNLIMITED_LENGTH
    }
    name = col("column_name")
    length = col("value")
    cells = col("count")
    limit = try_element_at(typed_lit(limits, "map<string,int>"), name)
    lacks_value = length.isNull() & name.isin(required)
    findings = (
        count_column_values(
            rows, list(dict.fromkeys(texts + required)), utf16_length(col("value"))
        )
        .groupBy(name)
        .agg(
            F.sum(when(lacks_value, cells)).alias("null_violation_count"),
            F.sum(when(length > limit, cells)).alias("too_long_count"),
            F.max(when(name.isin(texts), length)).alias("max_length"),
        )
    )
    return for_each_name(findings, "column_name", contract.names())


def count_missing_records(
    rows: DataFrame,
    runs: DataFrame,
    raw: DataFrame,
    staged: DataFrame,
    contract: Contract,
) -> DataFrame:
    """Per source and sync day, the contents behind the watermark and those that never landed.

    This finds rows that reached the source later than the overlap, which no batch can notice.
    """
    missing = col("is_missing")
    return (
        _get_expected_records(rows, runs, raw, staged, contract)
        .groupBy("source_name", times.utc_date(col("sync_time")).alias("sync_day"))
        .agg(
            count("*").alias("due_count"),
            count_if(missing).alias("missing_count"),
            F.min(when(missing, col("sync_time"))).alias("earliest_missing"),
        )
    )


def find_backfill_windows(
    rows: DataFrame,
    runs: DataFrame,
    raw: DataFrame,
    staged: DataFrame,
    contract: Contract,
) -> DataFrame:
    """Per source that is ``missing_from_store`` something, the shortest window with all of it."""
    return (
        _get_expected_records(rows, runs, raw, staged, contract)
        .filter("is_missing")
        .groupBy("source_name")
        .agg(
            F.min("sync_time").alias("window_start"),
            F.max("sync_time").alias("window_end"),
        )
    )


def find_error_text_leaks(
    runs: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Per run and sensitive column, how many of its values the run's error text quotes."""
    quoted = array_distinct(regexp_extract_all("error_summary", lit("'([^']*+)'"), 1))
    pieces = runs.select("batch_id", explode(quoted).alias("value")).filter(
        col("value") != ""
    )
    values = unpivot_non_null(
        rows, [], contract.sensitive_names(), "column_name", "string"
    )
    holders = values.distinct().join(
        pieces.select("value").distinct(), "value", "left_semi"
    )
    return (
        salted_join(pieces, holders, ["value"])
        .groupBy("batch_id", "column_name")
        .agg(count("*").alias("leaked_value_count"))
    )


def _get_expected_records(
    rows: DataFrame,
    runs: DataFrame,
    raw: DataFrame,
    staged: DataFrame,
    contract: Contract,
) -> DataFrame:
    """Each source's distinct contents up to its watermark, and whether each ``is_missing``."""
    timed = rows.withColumns(
        {
            "source_name": col(contract.source_column),
            "sync_time": times.parse_utc(col(contract.sync_column)),
        }
    )
    # Written out, the watermarks have a known size, and the wide rows need no shuffle to meet them.
    behind = timed.join(
        write_scratch(get_committed_watermarks(runs)), "source_name"
    ).filter(col("sync_time") <= col("committed_watermark"))
    due = (
        with_fingerprint(
            pack_records(
                repartition_if_small(behind), contract, "source_name", "sync_time"
            ),
            contract,
        )
        .filter(col("failed_columns") == "")
        .select("source_name", "sync_time", col("fingerprint").alias(HASH))
    )
    loaded = raw.join(ledger.filter_succeeded_runs(runs), "batch_id", "left_semi")
    landed = union_all([staged.select(HASH), loaded.select(HASH)]).distinct()
    return (
        due.distinct()
        .join(disable_broadcast(landed.withColumn("landed", lit(True))), HASH, "left")
        .withColumn("is_missing", isnull("landed"))
    )
