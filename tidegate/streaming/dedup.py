"""Deduplicate deliveries by content hash, accepting late data within the overlap window.

Spark's built-in watermark is unsuitable: it is global, so a fast source would make a slow source's
data late, and it advances only between micro-batches, so results would depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tidegate.contract import Contract
from tidegate.operators import arrivals
from tidegate.operators.payloads import PAYLOAD, filter_valid_payloads
from tidegate.session import materialize, run_concurrently
from tidegate.settings import OVERLAP_MINUTES
from tidegate.sources.warehouse import Load, Table, Warehouse
from tidegate.streaming.runtime import publish_exactly_once

RECENT_CONTENTS_TABLE = Table(
    "recent_contents",
    "delivery_id bigint, source_name string, source_row_hash string, synced_at timestamp,"
    " received_at timestamp",
)
ACCEPTED_DELIVERIES_TABLE = Table(
    "accepted_deliveries", f"{RECENT_CONTENTS_TABLE.ddl}, {PAYLOAD} string"
)


def deduplicate(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    contract: Contract,
    overlap_minutes: int = OVERLAP_MINUTES,
) -> DataStreamWriter:
    """Append the first valid, on-time delivery per source and hash to ``ACCEPTED_DELIVERIES_TABLE``.

    Micro-batches must be in arrival order. State holds only the hashes within the overlap window
    of each source's high watermark, since older records would be dropped as late anyway.
    """

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        new_df = RECENT_CONTENTS_TABLE.conform(
            filter_valid_payloads(batch_df, contract)
        ).withColumn("is_new", lit(True))
        state_df = warehouse.latest(RECENT_CONTENTS_TABLE).withColumn(
            "is_new", lit(False)
        )
        watermarked_df = arrivals.with_high_watermarks(
            state_df.unionByName(new_df), "is_new"
        )
        is_on_time = ~arrivals.is_too_late(overlap_minutes)
        on_time_df = materialize(watermarked_df.filter(is_on_time).drop("high_mark"))

        accepted_df = on_time_df.filter("is_new").join(
            batch_df.select("delivery_id", PAYLOAD), "delivery_id"
        )
        high_watermarks_df = on_time_df.groupBy("source_name").agg(
            F.max("synced_at").alias("high_mark")
        )
        next_state_df = on_time_df.join(high_watermarks_df, "source_name").filter(
            is_on_time
        )
        run_concurrently(
            warehouse.spark,
            lambda: load.write(ACCEPTED_DELIVERIES_TABLE, accepted_df),
            lambda: load.write(RECENT_CONTENTS_TABLE, next_state_df),
        )

    return publish_exactly_once(
        deliveries_df, warehouse, ACCEPTED_DELIVERIES_TABLE.name, write_batch
    )
