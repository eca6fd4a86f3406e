"""Data quality checks for backlog batches, and analyses of duplicates and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegate.operators import arrivals, clusters, duplicates, ledger, payloads, rules
from tidegate.operators.records import RECORD
from tidegate.operators.staging import HASH, STAGED_RECORD
from tidegate.orders import IDENTIFIER_COLUMN
from tidegate.plans.backlog import LandedBatches, score_batches
from tidegate.queries.workspace import filter_backlog_runs, create_store_for
from tidegate.sources.export import Export

CANDIDATE_OVERLAPS = (0, 1, 5, 10, 30, 60, 360, 1440)
LINKING_IDENTIFIERS = (IDENTIFIER_COLUMN, "package_number")


def quality_rule_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the five quality rules for each successful backlog run and store the results."""
    export = Export(spark, folder)
    store = create_store_for(export.raw)
    batches = LandedBatches(export.runs, export.raw, export.rejects)
    score_batches(
        store,
        ledger.filter_succeeded_runs(filter_backlog_runs(export.runs)),
        batches,
        export.staged,
        IDENTIFIER_COLUMN,
    )
    return store.results().drop("result_id", "evaluated_at")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Warn about backlog runs that loaded exact duplicate records."""
    export = Export(spark, folder)
    metrics_df = rules.with_repeat_counts(filter_backlog_runs(export.runs), export.raw)
    return _evaluate_rule(metrics_df, rules.check_exact_duplicates())


def identifier_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Warn about successful backlog runs where distinct records share a masked identifier."""
    export = Export(spark, folder)
    succeeded_df = ledger.filter_succeeded_runs(export.runs)
    metrics_df = rules.with_collision_counts(
        filter_backlog_runs(succeeded_df),
        succeeded_df,
        export.raw,
        export.staged,
        IDENTIFIER_COLUMN,
    )
    return _evaluate_rule(metrics_df, rules.check_identifier_collisions())


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Warn about backlog runs that started when the latest source row was over a day old."""
    return _evaluate_rule(
        filter_backlog_runs(Export(spark, folder).runs), rules.check_source_freshness()
    )


def window_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report failures for backlog runs that loaded rows outside their extraction window."""
    export = Export(spark, folder)
    metrics_df = rules.with_row_counts(filter_backlog_runs(export.runs), export.raw)
    return _evaluate_rule(metrics_df, rules.check_window_violations())


def row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report failures for backlog runs whose extracted and stored row counts do not reconcile."""
    export = Export(spark, folder)
    metrics_df = rules.with_row_counts(
        filter_backlog_runs(export.runs), export.raw, export.rejects
    )
    accounted_count = rules.accounted_count().alias("accounted_count")
    return _evaluate_rule(metrics_df, rules.check_row_reconciliation(), accounted_count)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify raw rows as new, re-ingested or exact duplicates, and flag identifier collisions."""
    export = Export(spark, folder)
    return duplicates.classify_duplicates(
        export.raw,
        ledger.filter_succeeded_runs(export.runs),
        export.staged,
        IDENTIFIER_COLUMN,
    )


def collision_field_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns differ between source records with the same masked identifier."""
    export = Export(spark, folder)
    return duplicates.count_field_differences(
        export.orders, export.contract
    ).withColumnsRenamed(
        {
            "differing_count": "differing_pkid_count",
            "colliding_count": "colliding_pkid_count",
        }
    )


def find_collision_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group stored records into connected components by shared identifiers.

    A component does not represent an order.
    """
    export = Export(spark, folder)
    staged_df, raw_df = (
        df.select(
            HASH,
            *(col(record_column)[name].alias(name) for name in LINKING_IDENTIFIERS),
        )
        for df, record_column in ((export.staged, STAGED_RECORD), (export.raw, RECORD))
    )
    return clusters.cluster_by_identifiers(
        staged_df.union(raw_df), HASH, LINKING_IDENTIFIERS
    )


def evaluate_overlap_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late deliveries that each candidate overlap window would miss."""
    export = Export(spark, folder)
    return arrivals.compute_overlap_losses(
        payloads.filter_valid_payloads(export.feed, export.contract), CANDIDATE_OVERLAPS
    )


def _evaluate_rule(
    metrics_df: DataFrame, rule: Column, *extra_columns: Column
) -> DataFrame:
    return rules.evaluate_rules(metrics_df, [rule], *extra_columns).drop("details")
