"""Shared streaming helpers for checkpointing, exactly-once commits and running jobs.

Each job is returned as a ``DataStreamWriter`` so the caller can choose the trigger. Checkpoints are
stored alongside the job's tables, since neither is usable without the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidegate.sources.warehouse import Load, Table, Warehouse


def for_each_micro_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass each micro-batch and its ID to ``process_batch``. A restart may replay the last one."""
    checkpoint_path = warehouse.folder / f"_progress/{job_name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def publish_exactly_once(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[Load, DataFrame], None],
) -> DataStreamWriter:
    """Commit each micro-batch's output and state in a single transaction, exactly once."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        idempotency_key = f"{job_name}:{epoch_id}"
        if not warehouse.has_published(idempotency_key):
            with warehouse.begin(idempotency_key) as load:
                write_batch(load, batch_df)

    return for_each_micro_batch(stream_df, warehouse, job_name, process_batch)


def publish_partial_aggregates(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    aggregate_batch: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Append each micro-batch's partial aggregates exactly once, for readers to merge by key.

    The query is stateless and needs no watermark, so late rows are never dropped.
    """
    return publish_exactly_once(
        stream_df,
        warehouse,
        table.name,
        lambda load, batch_df: load.write(table, aggregate_batch(batch_df)),
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a job from its checkpoint, process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
