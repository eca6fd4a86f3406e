"""Data quality rules. Batch metrics are computed once, and each rule is evaluated against them.

Every operator takes a DataFrame of runs, so one job can evaluate a single batch or the full
history. Warning-level failures are only reported; error-level failures block publishing the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tidegate.contract import Contract
from tidegate.functions import times
from tidegate.functions.json_text import KEEP_NULLS_OPTIONS
from tidegate.functions.text import is_blank
from tidegate.operators.duplicates import find_colliding_identifiers, count_collisions
from tidegate.operators.frames import alias_columns, union_all
from tidegate.operators.ledger import STARTED_AT, WINDOW_END, WINDOW_START
from tidegate.operators.schemas import count_drifted_positions
from tidegate.session import cached_expression
from tidegate.settings import FRESHNESS_THRESHOLD_MINUTES

# Rule codes stored with each result.
EXACT_DUPLICATES = "batch_exact_duplicate_count"
IDENTIFIER_COLLISIONS = "masked_pkid_collision_count"
SOURCE_FRESHNESS = "source_freshness_lag_minutes"
WINDOW_VIOLATIONS = "batch_synced_at_window_violation_count"
ROW_RECONCILIATION = "batch_row_count_reconciliation"
SCHEMA_CONTRACT = "source_schema_drift_count"

INFO, WARNING, ERROR = SEVERITIES = ("info", "warning", "error")
PASSED, FAILED = STATUSES = ("passed", "failed")

VALUE_TYPE = "decimal(38,10)"


def with_row_counts(
    runs: DataFrame, raw: DataFrame, rejects: DataFrame | None = None
) -> DataFrame:
    """Add each run's stored row counts: ``raw_count``, ``outside_count`` and ``reject_count``."""
    window_bounds = runs.select("batch_id", WINDOW_START, WINDOW_END)
    stored_df = raw.join(window_bounds, "batch_id").select(
        "batch_id", lit(True).alias("is_raw"), _is_outside_window().alias("is_outside")
    )
    if rejects is not None:
        stored_df = union_all(
            [stored_df, rejects.select("batch_id", lit(False).alias("is_raw"))]
        )
    counts = stored_df.groupBy("batch_id").agg(
        count_if("is_raw").alias("raw_count"),
        count_if("is_outside").alias("outside_count"),
        count_if(~col("is_raw")).alias("reject_count"),
    )
    return with_counts(runs, counts)


def with_repeat_counts(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``repeat_count``: each run's raw row count minus its distinct row hashes."""
    repeat_count = count("*") - count_distinct("source_row_hash")
    return with_counts(
        runs, raw.groupBy("batch_id").agg(repeat_count.alias("repeat_count"))
    )


def with_collision_counts(
    runs: DataFrame,
    merged_runs: DataFrame,
    raw: DataFrame,
    staged: DataFrame,
    identifier: str,
) -> DataFrame:
    """Add ``collision_count``. ``merged_runs`` are all runs whose rows merge into ``staged``."""
    return with_counts(runs, count_collisions(merged_runs, raw, staged, identifier))


def with_all_counts(
    runs: DataFrame,
    extract: DataFrame,
    raw: DataFrame,
    rejects: DataFrame,
    staged: DataFrame,
    identifier: str,
) -> DataFrame:
    """Add row, duplicate and collision counts for new runs in a single aggregation.

    ``raw`` holds the raw rows of those runs. Also adds ``extracted_count`` and the ``oldest`` and
    ``newest`` sync time of the extract.
    """
    dfs_by_kind = {
        "run": runs.select("batch_id"),
        "extracted_count": extract.select("batch_id", "synced_at"),
        "raw_count": raw.select("batch_id", "synced_at"),
        "content_count": raw.select("batch_id", "source_row_hash").distinct(),
        "reject_count": rejects.select("batch_id"),
        "collision_count": find_colliding_identifiers(raw, staged, identifier),
    }
    tagged_df = union_all(
        df.withColumn("kind", lit(name)) for name, df in dfs_by_kind.items()
    )
    counts = {
        name: count_if(col("kind") == name) for name in dfs_by_kind if name != "run"
    }
    metrics = counts | {
        "repeat_count": counts["raw_count"] - counts["content_count"],
        "outside_count": count_if((col("kind") == "raw_count") & _is_outside_window()),
        "oldest": F.min("synced_at"),
        "newest": F.max("synced_at"),
    }
    run_metadata = runs.drop(*metrics)
    return (
        tagged_df.join(run_metadata, "batch_id")
        .groupBy(*run_metadata.columns)
        .agg(*alias_columns(metrics))
    )


def with_counts(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join counts on ``batch_id``, defaulting to zero so that every run is evaluated."""
    count_columns = [name for name in counts.columns if name != "batch_id"]
    return (
        runs.drop(*count_columns)
        .join(counts, "batch_id", "left")
        .fillna(0, subset=count_columns)
    )


def check_exact_duplicates() -> Column:
    """Warn if a batch contains rows with the same content hash."""
    definition = "raw rows of the batch minus their distinct source_row_hash values"
    return build_rule_result(
        EXACT_DUPLICATES,
        WARNING,
        col("repeat_count"),
        {"duplicate_definition": definition},
    )


def check_identifier_collisions() -> Column:
    """Warn if identifiers in a batch map to more than one content hash in staging."""
    details = {
        "collision_definition": "identifiers of the batch with more than one hash in staging",
        "identifiers_included": False,
    }
    return build_rule_result(
        IDENTIFIER_COLLISIONS, WARNING, col("collision_count"), details
    )


def check_source_freshness(
    threshold_minutes: int = FRESHNESS_THRESHOLD_MINUTES,
) -> Column:
    """Warn if the latest row was older than the threshold when the run started."""
    lag = times.minutes_between(col(WINDOW_END), col(STARTED_AT))
    details = {
        "extraction_started_at": times.render_iso(col(STARTED_AT)),
        "source_max_synced_at": times.render_iso(col(WINDOW_END)),
    }
    stale_flag = (lag > threshold_minutes).cast("int")
    result = build_rule_result(
        SOURCE_FRESHNESS, WARNING, lag, details, threshold_minutes, affected=stale_flag
    )
    return when(col(WINDOW_END).isNotNull(), result)


def check_window_violations() -> Column:
    """Fail a batch that loaded rows outside its extraction window. Both bounds are inclusive."""
    details = {"valid_range": f"{WINDOW_START} <= synced_at <= {WINDOW_END}"}
    return build_rule_result(WINDOW_VIOLATIONS, ERROR, col("outside_count"), details)


def check_row_reconciliation() -> Column:
    """Fail a batch whose row counts do not reconcile. Return null if the counts are invalid."""
    has_valid_counts = (col("extracted_count") >= 0) & (
        zeroifnull("duplicate_count") >= 0
    )
    return when(has_valid_counts, _build_reconciliation_result())


def check_schema_contract(contract: Contract) -> Column:
    """Fail a run whose source schema has drifted from the contract."""
    details = {"contract": contract.marker, "observed_schema_hash": col("schema_hash")}
    return build_rule_result(
        SCHEMA_CONTRACT, ERROR, count_drifted_positions(contract), details
    )


@cached_expression
def standard_rules(freshness_threshold_minutes: int) -> tuple[Column, ...]:
    """Return the five rules evaluated for every batch."""
    return (
        check_exact_duplicates(),
        check_identifier_collisions(),
        check_source_freshness(freshness_threshold_minutes),
        check_window_violations(),
        check_row_reconciliation(),
    )


@cached_expression
def blocking_result() -> Column:
    """Return a batch's first error-level failure, or null if the batch can be published.

    A batch with no extracted row count cannot be reconciled and is blocked.
    """
    failures = (
        when(rule["status"] == FAILED, rule)
        for rule in (check_window_violations(), _build_reconciliation_result())
    )
    return coalesce(*failures)


def accounted_count() -> Column:
    """Return the number of rows in a batch that were loaded, rejected or skipped as duplicates."""
    return col("raw_count") + col("reject_count") + zeroifnull("duplicate_count")


def build_rule_result(
    code: str,
    severity: str,
    observed: Column,
    details: dict[str, object],
    threshold: int = 0,
    affected: Column | None = None,
) -> Column:
    """Build a rule result struct with the standard schema. The rule passes if no row is affected.

    ``affected`` defaults to the absolute value of ``observed``. ``details`` holds literals or
    columns and must not expose source values.
    """
    affected = F.abs(observed) if affected is None else affected
    details_struct = struct(
        *alias_columns({key: lit(value) for key, value in details.items()})
    )
    return struct(
        lit(code).alias("rule_code"),
        lit(severity).alias("severity"),
        when(affected == 0, PASSED).otherwise(FAILED).alias("status"),
        observed.cast(VALUE_TYPE).alias("observed_value"),
        lit(threshold).cast(VALUE_TYPE).alias("threshold_value"),
        zeroifnull(affected).cast("bigint").alias("affected_row_count"),
        to_json(details_struct, KEEP_NULLS_OPTIONS).alias("details"),
    )


def evaluate_rules(
    run_metrics: DataFrame, rules: Sequence[Column], *extra_columns: Column | str
) -> DataFrame:
    """Evaluate the rules and return one row per run and rule, omitting null results."""
    return (
        run_metrics.withColumn("result", explode(array(*rules)))
        .filter(col("result").isNotNull())
        .select("batch_id", "result.*", *extra_columns)
    )


def is_well_formed_result() -> Column:
    """Check a result for a rule code, a known severity and status, and a non-negative row count."""
    is_valid = (
        ~is_blank(col("rule_code"))
        & col("severity").isin(*SEVERITIES)
        & col("status").isin(*STATUSES)
        & (col("affected_row_count") >= 0)
    )
    return is_valid.eqNullSafe(True)


def _is_outside_window() -> Column:
    return (col("synced_at") < col(WINDOW_START)) | (col("synced_at") > col(WINDOW_END))


def _build_reconciliation_result() -> Column:
    details = {
        "extracted_count": col("extracted_count"),
        "loaded_count": col("raw_count"),
        "duplicate_count": zeroifnull("duplicate_count"),
        "rejected_count": col("reject_count"),
        "accounted_count": accounted_count(),
    }
    return build_rule_result(
        ROW_RECONCILIATION, ERROR, col("extracted_count") - accounted_count(), details
    )
