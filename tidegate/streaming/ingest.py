"""Ingest a delivery stream with the same ledger, rules and quality gate as a batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidegate.contract import Contract
from tidegate.plans.feed import ingest_deliveries
from tidegate.sources.store import Store
from tidegate.streaming.runtime import for_each_micro_batch


def ingest_stream(
    deliveries_df: DataFrame, store: Store, contract: Contract, source_name: str
) -> DataStreamWriter:
    """Ingest each micro-batch with a deterministic batch ID so that replays are no-ops."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = f"{source_name}:{epoch_id:010d}"
        ingest_deliveries(store, batch_df, contract, source_name, batch_id=batch_id)

    return for_each_micro_batch(
        deliveries_df, store, f"ingest-{source_name}", process_batch
    )
