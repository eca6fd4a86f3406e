"""The batch lifecycle shared by all ingestion paths: open, load, run quality checks and close.

The loader takes a DataFrame of runs, so one pass can handle a single batch, one batch per source,
or a full backfill. A run is published as ``running`` before any rows are read. Its rows, quality
results, staging changes and final ledger row are then published atomically.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    unix_micros,
    when,
)

from tidegate.contract import Contract
from tidegate.errors import QualityGateError
from tidegate.functions import times
from tidegate.logs import RunLog
from tidegate.operators import ledger, lineage, rules, schemas, staging
from tidegate.operators.ledger import ENDED_AT, STARTED_AT, WINDOW_END, WINDOW_START
from tidegate.session import collect_to_local_df, run_concurrently
from tidegate.settings import FRESHNESS_THRESHOLD_MINUTES, Clock, utc_now
from tidegate.sources.claims import Claim
from tidegate.sources.store import (
    REJECTED_RECORDS_TABLE,
    RUNS_TABLE,
    SCHEMA_SNAPSHOTS_TABLE,
    Store,
)
from tidegate.sources.warehouse import Load


@dataclass(frozen=True)
class LoadSummary:
    """Total row counts of completed runs and the sync time range that their windows cover.

    ``failure`` is the error summary of one of the failed runs, if any. ``batch_id`` is set only if
    there is exactly one run.
    """

    batch_count: int
    extracted_count: int
    loaded_count: int
    rejected_count: int
    committed_watermark: datetime | None
    failure: str | None
    batch_id: str | None
    window_start: datetime | None
    window_end: datetime | None

    @classmethod
    def of(cls, runs_df: DataFrame) -> LoadSummary:
        count_cols = ("extracted_count", "loaded_count", "rejected_count")
        timestamp_cols = ("committed_watermark", WINDOW_START, WINDOW_END)
        rows = runs_df.select(
            "batch_id",
            "error_summary",
            *count_cols,
            *(unix_micros(c).alias(c) for c in timestamp_cols),
        ).collect()

        def get_non_null(name: str) -> list:
            return [row[name] for row in rows if row[name] is not None]

        return cls(
            len(rows),
            *(sum(get_non_null(name)) for name in count_cols),
            committed_watermark=times.from_micros(
                max(get_non_null("committed_watermark"), default=None)
            ),
            failure=max(get_non_null("error_summary"), default=None),
            batch_id=rows[0].batch_id if len(rows) == 1 else None,
            window_start=times.from_micros(
                min(get_non_null(WINDOW_START), default=None)
            ),
            window_end=times.from_micros(max(get_non_null(WINDOW_END), default=None)),
        )

    def unless_withheld(self) -> LoadSummary:
        """Return this summary, or raise a QualityGateError naming the failed rule."""
        if self.failure is not None:
            raise QualityGateError(self.failure)
        return self


@dataclass(frozen=True)
class Loader:
    """Opens, loads and closes runs in a store while their sources are locked."""

    store: Store
    claim: Claim
    contract: Contract
    log: RunLog
    clock: Clock = utc_now
    freshness_threshold_minutes: int = FRESHNESS_THRESHOLD_MINUTES

    def __post_init__(self) -> None:
        self.contract.require_roles("sync_column", "identifier_column")

    @contextmanager
    def open(
        self, runs_df: DataFrame, drifted: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Register planned runs with ``record`` and yield those that are now running.

        An exception in the block marks all runs that are still open as failed. The ledger stores
        only the exception type, because the message may contain source values.
        """
        is_running = col("status") == ledger.RUNNING
        running_df = self.record(runs_df, drifted).filter(is_running)
        try:
            yield running_df
        except Exception as error:
            # The error may have occurred after the commit, so skip runs that are already closed.
            still_running_df = (
                self.store.runs()
                .filter(is_running)
                .join(running_df, "batch_id", "left_semi")
            )
            self.store.add(
                RUNS_TABLE, self._close(still_running_df, lit(type(error).__name__))
            )
            self.log.error("run_failed", error_type=type(error).__name__)
            raise

    def record(self, runs_df: DataFrame, drifted: DataFrame | None = None) -> DataFrame:
        """Publish planned runs with their schema snapshots and return their ledger rows.

        ``runs_df`` has each run's ID, source, start time, window and ``schema_definition``. A run
        that already has an ``error_summary`` is recorded as failed and loads nothing. Those in
        ``drifted`` also get a failed schema check result.
        """
        self.store.create_tables()
        has_error = isnotnull("error_summary")
        ledger_df = runs_df.withColumns(
            {
                "status": when(has_error, ledger.FAILED).otherwise(ledger.RUNNING),
                ENDED_AT: when(has_error, col(STARTED_AT)),
                "created_at": self._now(),
                "hash_contract_version": lit(self.contract.version),
            }
        )
        snapshots_df = schemas.with_schema_hash(runs_df).withColumns(
            {
                "snapshot_id": concat_ws("/", "batch_id", lit(self.contract.table)),
                "source_schema": col("source_name"),
                "source_table": lit(self.contract.table),
                "captured_at": col(STARTED_AT),
            }
        )
        with self.store.begin() as txn:
            run_concurrently(
                self.store.spark,
                lambda: txn.write(RUNS_TABLE, ledger_df),
                lambda: txn.write(SCHEMA_SNAPSHOTS_TABLE, snapshots_df),
            )
            if drifted is not None:
                results_df = rules.evaluate_rules(
                    schemas.with_schema_hash(drifted),
                    [rules.check_schema_contract(self.contract)],
                )
                self.store.write_results(txn, results_df, self._now())
        return txn.read(RUNS_TABLE)

    def load(
        self, runs_df: DataFrame, validated_df: DataFrame, sort_keys: list[Column]
    ) -> LoadSummary:
        """Load the validated rows of open runs and close the runs.

        ``validated_df`` must include ``batch_id`` and ``observed_at``. ``sort_keys`` determines row
        numbering within a batch. A failed error-severity rule fails only the affected run.
        """
        started_at, store = self.clock(), self.store
        is_sync_unhashed = self.contract.sync_column in self.contract.unhashed
        with store.begin(exclusive=[store.staging_table]) as txn:
            row_counts_by_day = self._land(txn, validated_df, sort_keys)
            metrics_df, observations_df = self._judge(txn, runs_df)
            warning_count, _ = run_concurrently(
                store.spark,
                lambda: self._score(txn, metrics_df),
                lambda: store.upsert_staging(
                    txn, observations_df, row_counts_by_day, is_sync_unhashed
                ),
            )
            closed_runs_df = self._close(metrics_df, col("blocking.rule_code"))
            txn.write(RUNS_TABLE, closed_runs_df)
            self.claim.confirm()
        summary = LoadSummary.of(closed_runs_df)
        self._report(
            summary, warning_count, (self.clock() - started_at).total_seconds()
        )
        return summary

    def _land(
        self, txn: Load, validated_df: DataFrame, sort_keys: list[Column]
    ) -> dict[str, int]:
        """Store the extract for replay and split it into raw and rejected rows.

        Returns:
            The raw row count for each sync day.
        """
        txn.write(self.store.extract_table, lineage.in_order(validated_df, sort_keys))
        numbered = lineage.number(txn.read(self.store.extract_table))
        extracted_count = sum(numbered.loaded_by_day.values()) + numbered.rejected_count
        self.log.info("extraction_completed", extracted_count=extracted_count)
        writes = [
            lambda: txn.write(
                self.store.raw_table, lineage.build_raw_rows(numbered.rows)
            )
        ]
        if numbered.rejected_count:
            writes.append(
                lambda: txn.write(
                    REJECTED_RECORDS_TABLE, lineage.build_rejected_rows(numbered.rows)
                )
            )
        run_concurrently(self.store.spark, *writes)
        return numbered.loaded_by_day

    def _judge(self, txn: Load, runs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each run's metrics and ``blocking`` result, and the raw rows of passing runs."""
        store = self.store
        id_col = self.contract.identifier_column
        staging_df = store.staging()
        extract_df = txn.read(store.extract_table)
        observations_df = txn.read(store.raw_table).withColumn(
            STARTED_AT, col("observed_at")
        )
        counts_df = rules.with_all_counts(
            runs_df,
            extract_df,
            observations_df,
            txn.read(REJECTED_RECORDS_TABLE),
            staging_df,
            id_col,
        ).withColumns(
            {
                "loaded_count": col("raw_count"),
                # Duplicate rows are still loaded; a separate rule reports them.
                "duplicate_count": lit(0),
                "rejected_count": col("reject_count"),
                # Deliveries have no planned window, so use their sync time range.
                WINDOW_START: coalesce(WINDOW_START, "oldest"),
                WINDOW_END: coalesce(WINDOW_END, "newest"),
            }
        )
        metrics_df = collect_to_local_df(counts_df)
        blocking_result = rules.blocking_result()
        if not metrics_df.filter(blocking_result.isNotNull()).isEmpty():
            # Rows from blocked runs never reach staging, so exclude them from collision counts.
            passed_runs_df = metrics_df.filter(blocking_result.isNull())
            raw_df = observations_df.drop(STARTED_AT)
            updated_counts_df = rules.with_collision_counts(
                metrics_df, passed_runs_df, raw_df, staging_df, id_col
            )
            metrics_df = collect_to_local_df(updated_counts_df)
            observations_df = staging.get_observations(raw_df, passed_runs_df)
        return metrics_df.withColumn("blocking", blocking_result), observations_df

    def _score(self, txn: Load, metrics_df: DataFrame) -> int:
        """Write quality results and return the number of failed warning-severity checks.

        Each passing run gets five results and each blocked run gets one.
        """
        rule_results = [
            when(isnull("blocking"), rule)
            for rule in rules.standard_rules(self.freshness_threshold_minutes)
        ]
        results_df = rules.evaluate_rules(metrics_df, [*rule_results, col("blocking")])
        self.store.write_results(txn, results_df, self._now())
        # In a passing run, only warning-severity rules can have failed.
        failed_warnings = F.filter(
            array(*rule_results), lambda result: result["status"] == rules.FAILED
        )
        return sum(
            count for (count,) in metrics_df.select(size(failed_warnings)).collect()
        )

    def _report(
        self, summary: LoadSummary, warning_count: int, elapsed_seconds: float
    ) -> None:
        self.log.info("records_processed", **vars(summary))
        self.log.info("quality_checks_completed", quality_warning_count=warning_count)
        if summary.failure is None:
            self.log.info(
                "run_succeeded",
                **vars(summary),
                duplicate_count=0,
                duration_seconds=elapsed_seconds,
            )
        else:
            self.log.error(
                "run_failed",
                error_type=QualityGateError.__name__,
                duration_seconds=elapsed_seconds,
            )

    def _close(self, runs_df: DataFrame, failure_reason: Column) -> DataFrame:
        return ledger.close_runs(runs_df, failure_reason).withColumn(
            ENDED_AT, self._end()
        )

    def _end(self) -> Column:
        """Return the later of now and the run's start, since a replayed run may be future-dated."""
        return greatest(self._now(), STARTED_AT)

    def _now(self) -> Column:
        return times.timestamp_literal(self.clock())
