"""Standalone batch landing jobs, for loaders that run quality checks and merge later."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tidegate.contract import Contract
from tidegate.errors import ReconciliationError
from tidegate.functions import times
from tidegate.operators import lineage, schemas, windows
from tidegate.operators.records import (
    RECORD,
    pack_records,
    validate_rows,
    with_record_json,
)
from tidegate.session import repartition_if_small, write_scratch
from tidegate.sources.store import REJECTED_RECORDS_TABLE, Store
from tidegate.sources.warehouse import Table, Warehouse

WINDOW_EXTRACTS = Table("window_extracts", "synced_at timestamp, source_record string")


def archive_window(
    warehouse: Warehouse,
    source_df: DataFrame,
    contract: Contract,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Archive the source rows in an inclusive window as JSON records for replay and return them."""
    schemas.validate_schema(source_df.schema, contract)
    synced_at = times.parse_utc(col(contract.sync_column)).alias("synced_at")
    records_df = pack_records(
        repartition_if_small(windows.scan_window(source_df, contract, start, end)),
        contract,
        synced_at,
    )
    return warehouse.add(
        WINDOW_EXTRACTS, with_record_json(records_df, contract, RECORD)
    )


def append_raw(
    store: Store,
    source_df: DataFrame,
    contract: Contract,
    batch_id: str,
    observed_at: datetime,
) -> None:
    """Assign row numbers to a batch and idempotently append its valid rows to the raw table."""
    schemas.validate_schema(source_df.schema, contract)
    idempotency_key = f"{store.raw_table.name}:{batch_id}"
    if store.has_published(idempotency_key):
        return
    validated_df = validate_rows(repartition_if_small(source_df), contract).withColumns(
        lineage.stamp(batch_id, observed_at)
    )
    with store.begin(idempotency_key) as txn:
        txn.write(
            store.extract_table,
            lineage.in_order(validated_df, lineage.get_lineage_sort_keys(contract)),
        )
        numbered = lineage.number(txn.read(store.extract_table))
        txn.write(store.raw_table, lineage.build_raw_rows(numbered.rows))


def append_rejects(
    store: Store,
    source_df: DataFrame,
    contract: Contract,
    batch_id: str,
    rejected_at: datetime,
) -> None:
    """Idempotently append an extracted batch's invalid rows to the quarantine table.

    Rejected rows get exactly the row numbers that ``append_raw`` skips. Row hashes only affect the
    relative order of valid rows, so they are not computed here.
    """
    schemas.validate_schema(source_df.schema, contract)
    idempotency_key = f"{REJECTED_RECORDS_TABLE.name}:{batch_id}"
    if store.has_published(idempotency_key):
        return
    sort_keys = struct(
        *(col(RECORD)[name].alias(name) for name in contract.lineage_order)
    )
    column_overrides = {RECORD: sort_keys, "source_row_hash": lit(None).cast("string")}
    validated_df = validate_rows(source_df, contract).withColumns(
        lineage.stamp(batch_id, rejected_at) | column_overrides
    )
    extract_df = write_scratch(
        lineage.in_order(validated_df, lineage.get_lineage_sort_keys(contract))
    )
    numbered = lineage.number(extract_df)
    with store.begin(idempotency_key) as txn:
        txn.write(REJECTED_RECORDS_TABLE, lineage.build_rejected_rows(numbered.rows))
        rejected_count = txn.read(REJECTED_RECORDS_TABLE).count()
        row_count = extract_df.count()
        valid_count = sum(numbered.loaded_by_day.values())
        if valid_count + rejected_count != row_count:
            raise ReconciliationError(
                f"{valid_count} valid and {rejected_count} rejected rows are not all {row_count}"
            )
