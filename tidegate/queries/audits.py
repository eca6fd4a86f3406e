"""Audits of the exported store and the run history in its ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators import audits, ledger
from tidegate.sources.export import Export


def ledger_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Count the runs that violate each of the seven ledger invariants."""
    return audits.check_ledger_invariants(Export(spark, folder).runs)


def row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rows with a missing required value or an invalid hash, number or label."""
    return audits.row_constraints(Export(spark, folder))


def unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate keys in each stored table."""
    return audits.unique_keys(Export(spark, folder))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rows whose batch is missing from the ledger."""
    return audits.orphan_rows(Export(spark, folder))


def stored_hash_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw rows whose recomputed hash does not match the stored hash."""
    export = Export(spark, folder)
    return audits.find_hash_mismatches(export.raw, export.contract)


def contract_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Report violations of the contract's nullability and length constraints per source column."""
    export = Export(spark, folder)
    return audits.check_contract_conformance(export.orders, export.contract)


def source_to_target_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count records behind the watermark that are missing from the store, per source and day."""
    export = Export(spark, folder)
    return audits.count_missing_records(
        export.orders, export.runs, export.raw, export.staged, export.contract
    )


def error_text_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs whose error text leaks a sensitive source value, without exposing the value."""
    export = Export(spark, folder)
    return audits.find_error_text_leaks(export.runs, export.orders, export.contract)


def window_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report source time ranges that no successful run covered, and the rows affected."""
    export = Export(spark, folder)
    return ledger.find_coverage_gaps(export.runs, export.sync_times)


def concurrent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of the same source that overlapped in time."""
    return ledger.find_concurrent_runs(Export(spark, folder).runs)


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's failure streaks, whether they exhausted retries, and when they ended."""
    return ledger.find_failure_streaks(Export(spark, folder).runs)
