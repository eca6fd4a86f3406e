"""Ingestion tables: run ledger, raw history, quarantine, staging, rule results and snapshots."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StringType

from tidegate.contract import Contract
from tidegate.operators import ledger, staging
from tidegate.operators.frames import typed_lit, union_all
from tidegate.operators.joins import disable_broadcast
from tidegate.operators.records import BROKEN_RULE_TYPE, RECORD
from tidegate.operators.schemas import DEFINITION_TYPE
from tidegate.operators.staging import HASH, SYNC_DAY
from tidegate.session import (
    estimate_sort_partitions,
    get_shuffle_partitions,
    repartition_if_small,
    write_scratch,
)
from tidegate.sources.warehouse import LOAD_COLUMN, Load, Table, Warehouse

RECORD_TYPE_FOLDER = "_record_type"

RUNS_TABLE = Table(
    "ingest_runs",
    "batch_id string, source_name string, status string, extraction_started_at timestamp,"
    " extraction_ended_at timestamp, overlap_start_synced_at timestamp,"
    " extraction_end_synced_at timestamp, committed_watermark timestamp, extracted_count bigint,"
    " loaded_count bigint, duplicate_count bigint, rejected_count bigint, error_summary string,"
    " created_at timestamp, hash_contract_version smallint",
)
REJECTED_RECORDS_TABLE = Table(
    "rejected_records",
    "rejection_id string, batch_id string, source_row_number bigint, source_row_hash string,"
    " rejected_at timestamp, rule_code string, reason string, defect string, origin_id string,"
    " source_record string",
)
RULE_RESULTS_TABLE = Table(
    "rule_results",
    "result_id string, batch_id string, rule_code string, severity string, status string,"
    " observed_value decimal(38,10), threshold_value decimal(38,10), affected_row_count bigint,"
    " details string, evaluated_at timestamp",
)
SCHEMA_SNAPSHOTS_TABLE = Table(
    "schema_snapshots",
    "snapshot_id string, batch_id string, source_schema string, source_table string,"
    f" schema_hash string, column_count int, schema_definition {DEFINITION_TYPE},"
    " captured_at timestamp",
)
# Hashes of imported staging rows whose partition may not match their record's sync date.
MISFILED_HASHES_TABLE = Table(
    "misfiled_hashes", f"source_row_hash string, {SYNC_DAY} date"
)


class Store(Warehouse):
    """The ingestion tables for one contract, shared by any number of sources.

    ``record_type`` is ``Contract.record_type()``; a store for JSON deliveries holds record values
    as strings. ``origin_id`` and ``received_at`` trace a row to its delivery or rejected record.
    """

    def __init__(self, spark: SparkSession, root: str, record_type: str) -> None:
        super().__init__(spark, root)
        observation_ddl = (
            "source_row_hash string, synced_at timestamp, observed_at timestamp, origin_id string,"
            f" received_at timestamp, source_record {record_type}"
        )
        self.extract_table = Table(
            "extracts",
            f"batch_id string, row_id bigint, defect string, broken_rule {BROKEN_RULE_TYPE},"
            f" rejected_text string, {observation_ddl}",
            is_wide=True,
        )
        self.raw_table = Table(
            "raw_observations",
            f"ingestion_id string, batch_id string, source_row_number bigint, {observation_ddl}",
            is_wide=True,
        )
        self.staging_table = Table(
            "staged_records",
            "source_row_hash string, first_seen_batch_id string, last_seen_batch_id string,"
            " first_seen_at timestamp, last_seen_at timestamp, synced_at timestamp,"
            f" standardized_record {record_type}, {SYNC_DAY} date",
            SYNC_DAY,
            is_wide=True,
        )

    @property
    def holds_text(self) -> bool:
        """Whether all record fields are strings, as needed to preserve numbers of any size."""
        record_schema = self.raw_table.schema[RECORD].dataType
        return all(isinstance(field.dataType, StringType) for field in record_schema)

    def create_tables(self) -> None:
        """Create any missing tables. Raise if the store has a different record schema."""
        schema_hash = hashlib.sha256(
            self.raw_table.schema[RECORD].simpleString().encode()
        ).hexdigest()
        stored_hashes = self.folder.names(RECORD_TYPE_FOLDER)
        if not stored_hashes:
            self.folder.touch(f"{RECORD_TYPE_FOLDER}/{schema_hash}")
        elif stored_hashes != [schema_hash]:
            raise ValueError(
                "the store holds records of another type; use a store of its own"
            )
        wide_tables = (self.extract_table, self.raw_table, self.staging_table)
        for table in (
            RUNS_TABLE,
            REJECTED_RECORDS_TABLE,
            RULE_RESULTS_TABLE,
            SCHEMA_SNAPSHOTS_TABLE,
            *wide_tables,
        ):
            self.folder.make(table.name)

    def runs(self) -> DataFrame:
        """Return the run ledger, with the latest state of each run."""
        return self.latest_by_key(RUNS_TABLE, ["batch_id"])

    def raw(self) -> DataFrame:
        """Return all valid ingested rows, including duplicates."""
        return self._without_withheld(self.raw_table)

    def rejects(self) -> DataFrame:
        """Return the quarantined records."""
        return self._without_withheld(REJECTED_RECORDS_TABLE)

    def staging(self) -> DataFrame:
        """Return the staged records, one per content hash."""
        return self.latest_by_day(self.staging_table)

    def results(self) -> DataFrame:
        """Return the stored data quality results."""
        return self.latest_by_key(RULE_RESULTS_TABLE, ["result_id"])

    def snapshots(self) -> DataFrame:
        """Return the source schema snapshot for each run."""
        return self.latest_by_key(SCHEMA_SNAPSHOTS_TABLE, ["snapshot_id"])

    def tables(self) -> dict[str, DataFrame]:
        """Return the six tables used by the audits, keyed by name."""
        return {
            RUNS_TABLE.name: self.runs(),
            self.raw_table.name: self.raw(),
            self.staging_table.name: self.staging(),
            REJECTED_RECORDS_TABLE.name: self.rejects(),
            RULE_RESULTS_TABLE.name: self.results(),
            SCHEMA_SNAPSHOTS_TABLE.name: self.snapshots(),
        }

    def write_results(
        self, load: Load, results_df: DataFrame, evaluated_at: Column
    ) -> None:
        """Write rule results with an ID built from the batch ID and rule code."""
        result_id = concat_ws("/", "batch_id", "rule_code")
        output_df = results_df.withColumns(
            {"result_id": result_id, "evaluated_at": evaluated_at}
        )
        load.write(RULE_RESULTS_TABLE, output_df)

    def upsert_staging(
        self,
        load: Load,
        raw_df: DataFrame,
        counts_by_day: Mapping[str, int],
        scan_all_days: bool = False,
    ) -> None:
        """Upsert new raw rows, which include their run's start time, into staging in time order.

        The hash includes the sync time, so only the partitions in ``counts_by_day`` are read and
        rewritten. If it does not, set ``scan_all_days`` to look up hashes in every partition.
        For large loads, only potential duplicates are shuffled.
        """
        affected_days = set(counts_by_day)
        if scan_all_days or self.loads(MISFILED_HASHES_TABLE):
            lookup_df = (
                self.staging() if scan_all_days else self.latest(MISFILED_HASHES_TABLE)
            )
            hashes_df = disable_broadcast(raw_df.select(HASH).distinct())
            affected_days.update(_count_rows_by_day(lookup_df.join(hashes_df, HASH)))
        existing_df = self.latest_by_day(self.staging_table, affected_days)
        output_dfs = []
        if estimate_sort_partitions(self.spark, sum(counts_by_day.values())) > 1:
            bitmap_df = write_scratch(
                staging.build_duplicate_bitmap(raw_df, existing_df)
            )
            unique_df, raw_df = staging.split_by_duplicate_bitmap(raw_df, bitmap_df)
            output_dfs.append(unique_df)
        if existing_df.inputFiles():
            upserts_df = write_scratch(
                staging.plan_upserts(raw_df, existing_df, by_time=True)
            )
            output_dfs.append(
                self._merged(upserts_df, raw_df, existing_df, counts_by_day)
            )
        else:
            output_dfs.append(
                self._merged(
                    staging.plan_upserts(raw_df, None), raw_df, None, counts_by_day
                )
            )
        load.write_days(self.staging_table, union_all(output_dfs), affected_days)

    def replace_staging(
        self,
        load: Load,
        raw_df: DataFrame,
        base_df: DataFrame | None,
        contract: Contract | None = None,
    ) -> DataFrame:
        """Replace staging with ``raw_df`` merged into ``base_df`` and return the planned upserts.

        Stored hashes are used as is, so later batches must look them up across all partitions. If
        ``contract`` is given, the hashes are verified and only mismatches need that lookup.
        """
        existing_counts = (
            _count_rows_by_day(self.staging()) if self.loads(self.staging_table) else {}
        )
        upserts_df = write_scratch(staging.plan_upserts(raw_df, base_df))
        counts_by_day = _count_rows_by_day(upserts_df.select(staging.sync_day()))
        partitioned_base_df = (
            None
            if base_df is None
            else repartition_if_small(base_df, staging.sync_day())
        )
        merged_df = self._merged(upserts_df, raw_df, partitioned_base_df, counts_by_day)
        load.write_days(self.staging_table, merged_df, existing_counts)
        staged_df = load.read(self.staging_table)
        load.write(
            MISFILED_HASHES_TABLE,
            (
                staged_df
                if contract is None
                else staging.find_mispartitioned_rows(staged_df, contract)
            ),
        )
        return upserts_df

    def _merged(
        self,
        upserts_df: DataFrame,
        raw_df: DataFrame,
        staged_df: DataFrame | None,
        counts_by_day: Mapping[str, int],
    ) -> DataFrame:
        row_count = sum(counts_by_day.values())
        default_partitions = get_shuffle_partitions(self.spark)
        required_partitions = estimate_sort_partitions(self.spark, row_count)
        num_partitions = (
            required_partitions if required_partitions > default_partitions else None
        )
        # Split each day across tasks in proportion to its row count.
        rows_per_split = row_count // (2 * (num_partitions or default_partitions)) + 1
        splits_by_day = {
            day: -(-count // rows_per_split)
            for day, count in counts_by_day.items()
            if count > rows_per_split
        }
        num_splits = typed_lit(splits_by_day, "map<string, int>")[
            staging.sync_day().cast("string")
        ]
        merged_df = staging.with_records(
            upserts_df, raw_df, coalesce(num_splits, lit(1)), num_partitions
        )
        if staged_df is not None:
            # Materialize the updates so Spark sees they are small and avoids shuffling other rows.
            updates_df = write_scratch(
                upserts_df.filter(col("action") == staging.UPDATED)
            )
            merged_df = merged_df.unionByName(
                staging.get_retained_rows(staged_df, updates_df)
            )
        return merged_df

    def _without_withheld(self, table: Table) -> DataFrame:
        """Exclude rows from failed attempts, which are stored even if the quality gate fails."""
        failed_runs_df = self.history(RUNS_TABLE).filter(col("status") == ledger.FAILED)
        join_keys = [LOAD_COLUMN, "batch_id"]
        visible_df = self.history(table).join(failed_runs_df, join_keys, "left_anti")
        return visible_df.select(*table.schema.names)


def _count_rows_by_day(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(col(SYNC_DAY).cast("string")).count().collect())
