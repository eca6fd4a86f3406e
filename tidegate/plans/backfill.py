"""Backfill a source by replaying its history as daily batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tidegate.contract import Contract
from tidegate.functions import times
from tidegate.logs import RunLog
from tidegate.operators import ledger, lineage, schemas, windows
from tidegate.operators.ledger import STARTED_AT
from tidegate.operators.records import RECORD, pack_records, validate_records
from tidegate.plans.ingest import check_ledger
from tidegate.plans.loader import Loader, LoadSummary
from tidegate.session import repartition_if_small, write_scratch
from tidegate.settings import OVERLAP_MINUTES, Clock, utc_now
from tidegate.sources.claims import Claim
from tidegate.sources.store import Store

# Each day's data is ingested at 02:00 UTC on the following day.
RUN_DELAY_MINUTES = 26 * 60


def backfill(
    store: Store,
    source_df: DataFrame,
    contract: Contract,
    source_name: str,
    *,
    overlap_minutes: int = OVERLAP_MINUTES,
    clock: Clock = utc_now,
) -> LoadSummary:
    """Backfill a store with one overlapping batch per sync day, reproducing daily ingestion.

    All days are loaded in a single pass over the source, but each is scored as of its own date.
    The batch ID includes the date and a checksum of that day's rows, so a rerun loads only the
    days that changed. For records that are already staged, later last-seen values are preserved
    and first-seen values are updated if the backfill's are earlier.

    Raises:
        ActiveRunError: Another run of the source is in progress.
    """
    schemas.validate_schema(source_df.schema, contract)
    started_at = times.add_minutes(
        times.utc_midnight(col("batch_date")), RUN_DELAY_MINUTES
    )
    batch_id = concat_ws(":", lit(f"backfill:{source_name}"), "batch_date", "checksum")
    planned_runs = windows.plan_daily_windows(
        source_df, contract, overlap_minutes
    ).withColumns(
        {
            "batch_id": batch_id,
            "source_name": lit(source_name),
            STARTED_AT: started_at,
            "schema_definition": schemas.contract_to_definition(contract),
            "error_summary": lit(None).cast("string"),
        }
    )
    with Claim(store.folder, source_name).held() as lock:
        check_ledger(store, source_name, None, clock())
        loader = Loader(store, lock, contract, RunLog(source_name=source_name), clock)
        succeeded_runs = ledger.filter_succeeded_runs(store.runs())
        pending_runs = write_scratch(
            planned_runs.join(succeeded_runs, "batch_id", "left_anti")
        )
        if pending_runs.isEmpty():
            return LoadSummary.of(succeeded_runs.limit(0))
        with loader.open(pending_runs) as active_runs:
            # Pack first so the join copies each record as one value instead of column by column.
            packed_df = pack_records(
                repartition_if_small(source_df), contract, contract.sync_column
            )
            extracted_df = windows.scan_daily_windows(packed_df, pending_runs, contract)
            validated_df = validate_records(
                extracted_df.select("batch_id", "observed_at", RECORD), contract
            )
            return loader.load(
                active_runs, validated_df, lineage.get_lineage_sort_keys(contract)
            )
