"""Jobs that score, validate and publish already landed batches and merge them into staging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, zeroifnull

from tidegate.contract import Contract
from tidegate.errors import InvalidResultError
from tidegate.functions import times
from tidegate.operators import ledger, rules, staging
from tidegate.operators.staging import HASH
from tidegate.session import run_concurrently, write_scratch
from tidegate.settings import FRESHNESS_THRESHOLD_MINUTES, Clock, utc_now
from tidegate.sources.store import (
    REJECTED_RECORDS_TABLE,
    RULE_RESULTS_TABLE,
    RUNS_TABLE,
    Store,
)


@dataclass(frozen=True)
class LandedBatches:
    """A run ledger with the raw rows and rejected records of its runs."""

    runs: DataFrame
    raw: DataFrame
    rejects: DataFrame


def append_results(store: Store, results: DataFrame, clock: Clock = utc_now) -> None:
    """Append results for new (batch, rule) pairs. Nothing is stored if any of them is malformed."""
    join_keys = ["batch_id", "rule_code"]
    with store.begin(exclusive=[RULE_RESULTS_TABLE]) as txn:
        new_results = results.join(
            store.rows(RULE_RESULTS_TABLE), join_keys, "left_anti"
        )
        store.write_results(txn, new_results, times.timestamp_literal(clock()))
        if (
            not txn.read(RULE_RESULTS_TABLE)
            .filter(~rules.is_well_formed_result())
            .isEmpty()
        ):
            raise InvalidResultError(
                "a result has a blank rule code, an unknown severity or status, or negative rows"
            )


def score_batches(
    store: Store,
    batches: DataFrame,
    landed: LandedBatches,
    staged: DataFrame,
    identifier_column: str,
    freshness_threshold_minutes: int = FRESHNESS_THRESHOLD_MINUTES,
) -> None:
    """Evaluate the five standard rules for each batch as of its run time and store the results.

    ``staged`` is the staging snapshot from before the landed rows were merged.
    """
    succeeded_runs = ledger.filter_succeeded_runs(landed.runs)
    batch_metrics = (
        rules.with_row_counts(batches, landed.raw, landed.rejects)
        .transform(rules.with_repeat_counts, landed.raw)
        .transform(
            rules.with_collision_counts,
            succeeded_runs,
            landed.raw,
            staged,
            identifier_column,
        )
    )
    results = rules.evaluate_rules(
        batch_metrics, rules.standard_rules(freshness_threshold_minutes)
    )
    append_results(store, results)


def validate_and_publish_batches(
    store: Store, landed: LandedBatches, clock: Clock = utc_now
) -> None:
    """Validate landed batches and publish each one to a store atomically.

    A batch that fails an error-level rule is recorded as a failed run with that rule result, but
    its rows and watermark are not committed. Warnings never block publishing.
    """
    runs_with_counts = rules.with_row_counts(landed.runs, landed.raw, landed.rejects)
    validated_runs = write_scratch(
        runs_with_counts.withColumns(
            {
                "blocking": rules.blocking_result(),
                "loaded_count": col("raw_count"),
                "duplicate_count": zeroifnull("duplicate_count"),
                "rejected_count": col("reject_count"),
            }
        )
    )
    passed_batch_ids = validated_runs.filter(isnull("blocking")).select("batch_id")
    raw, rejects = (
        df.join(passed_batch_ids, "batch_id", "left_semi")
        for df in (landed.raw, landed.rejects)
    )
    failures = rules.evaluate_rules(validated_runs, [col("blocking")])
    with store.begin() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.write(store.raw_table, raw),
            lambda: txn.write(REJECTED_RECORDS_TABLE, rejects),
            lambda: store.write_results(
                txn, failures, times.timestamp_literal(clock())
            ),
        )
        txn.write(
            RUNS_TABLE, ledger.close_runs(validated_runs, col("blocking.rule_code"))
        )


def merge_staging(
    store: Store, runs: DataFrame, raw: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Overwrite staging with the raw rows of successful runs, upserted into ``base`` if given.

    Returns:
        The new staging rows, each with its ``action``: inserted, updated or unchanged.
    """
    observations = staging.get_observations(raw, ledger.filter_succeeded_runs(runs))
    with store.begin(exclusive=[store.staging_table]) as txn:
        upserts = store.replace_staging(txn, observations, base)
    merged = store.staging().join(upserts.select(HASH, "action"), HASH, "left")
    return merged.fillna(staging.UNCHANGED, "action")


def bootstrap_store(
    store: Store,
    runs: DataFrame,
    raw: DataFrame,
    staged: DataFrame,
    contract: Contract | None = None,
) -> None:
    """Initialize a store from another's ledger, staging and unmerged raw rows, leaving them intact.

    If ``contract`` is given, hashes are verified once up front so later batches can skip that scan.
    """
    observations = staging.get_observations(raw, ledger.filter_succeeded_runs(runs))
    with store.begin(exclusive=[store.staging_table]) as txn:
        run_concurrently(
            store.spark,
            lambda: store.replace_staging(txn, observations, staged, contract),
            lambda: txn.write(RUNS_TABLE, ledger.fill_contract_version(runs)),
        )
