"""Monitor the log stream for runs that fail or time out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tidegate.functions import times
from tidegate.operators import ledger, run_events
from tidegate.session import write_scratch
from tidegate.settings import RUN_LIMIT_MINUTES
from tidegate.sources.warehouse import Load, Table, Warehouse
from tidegate.streaming.runtime import publish_exactly_once

TIMED_OUT = "timed_out"

RUN_SIGNALS_TABLE = Table(
    "run_signals",
    "batch_id string, event_name string, logged_at timestamp, event_id bigint",
)
RUN_OUTCOMES_TABLE = Table(
    "run_outcomes",
    "batch_id string, started_at timestamp, closed_at timestamp, verdict string",
)


def monitor_runs(events_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update each run's outcome as log events arrive.

    Only the few lifecycle events are stored. Each run in a micro-batch is re-evaluated from all of
    its stored events, so late and out-of-order events are always included.
    """

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        load.write(RUN_SIGNALS_TABLE, run_events.filter_lifecycle_events(batch_df))
        new_events_df = load.read(RUN_SIGNALS_TABLE)
        affected_runs_df = write_scratch(new_events_df.select("batch_id").distinct())
        prior_events_df = warehouse.rows(RUN_SIGNALS_TABLE).join(
            affected_runs_df, "batch_id", "left_semi"
        )
        load.write(
            RUN_OUTCOMES_TABLE,
            run_events.get_run_outcomes(prior_events_df.unionByName(new_events_df)),
        )

    return publish_exactly_once(
        events_df, warehouse, RUN_OUTCOMES_TABLE.name, write_batch
    )


def run_verdicts(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Return each run's verdict, marking open runs past their deadline at ``as_of`` as timed out.

    Without ``as_of``, the log is assumed to be complete, so every open run is marked as timed out.
    """
    deadline = times.add_minutes(col("started_at"), RUN_LIMIT_MINUTES)
    is_overdue = (
        lit(True) if as_of is None else deadline < times.timestamp_literal(as_of)
    )
    verdict = col("verdict")
    return warehouse.latest_by_key(RUN_OUTCOMES_TABLE, ["batch_id"]).withColumn(
        "verdict",
        when((verdict == ledger.RUNNING) & is_overdue, TIMED_OUT).otherwise(verdict),
    )
