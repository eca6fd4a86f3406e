"""Row lineage: gapless row numbers within each batch, for both loaded and rejected rows."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from tidegate.contract import Contract
from tidegate.functions import times
from tidegate.operators.frames import typed_lit
from tidegate.operators.records import RECORD
from tidegate.operators.staging import sync_day
from tidegate.session import materialize, estimate_sort_partitions

REJECT_RULE = "source_record_contract_validation"
REJECT_REASON = "Source record failed canonical validation"

# Number of low bits ``monotonically_increasing_id`` uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class NumberedExtract:
    """An extract with ``source_row_number`` assigned, plus its loaded and rejected row counts."""

    rows: DataFrame
    loaded_by_day: dict[str, int]
    rejected_count: int


def stamp(batch_id: str, observed_at: datetime) -> dict[str, Column]:
    """Return the batch metadata columns to add to validated rows."""
    return {
        "batch_id": lit(batch_id),
        "observed_at": times.timestamp_literal(observed_at),
    }


def get_lineage_sort_keys(contract: Contract) -> list[Column]:
    """Return keys that sort by lineage columns, then valid rows by hash and the rest by defect.

    Rows that still tie are interchangeable, so numbering is independent of the input layout.
    """
    keys = [col(RECORD)[name] for name in contract.lineage_order]
    return [*keys, col("defect"), col("source_row_hash")]


def in_order(screened: DataFrame, order: list[Column]) -> DataFrame:
    """Sort each batch and assign a ``row_id`` that is consecutive within each partition.

    The source may change between reads, so it is read once and checkpointed. Tied rows are also
    spread across partitions, and the partition count grows with the input to bound partition
    size. Persist the result before relying on its IDs.
    """
    observation = Observation()
    df_with_ids = screened.withColumn("row_id", monotonically_increasing_id())
    checkpointed_df = materialize(
        df_with_ids.observe(observation, F.count("*").alias("row_count"))
    )
    num_partitions = estimate_sort_partitions(
        checkpointed_df.sparkSession, observation.get["row_count"]
    )
    sort_keys = ["batch_id", *order, "row_id"]
    partitioned_df = checkpointed_df.repartitionByRange(
        *([num_partitions, *sort_keys] if num_partitions > 1 else sort_keys)
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "row_id", monotonically_increasing_id()
    )


def number(extract: DataFrame) -> NumberedExtract:
    """Assign row numbers to the persisted output of ``in_order`` without shuffling its rows.

    Offsets are derived from row counts per batch, partition and day.
    """
    batch_id = col("batch_id")
    partition_id = shiftright("row_id", _ROW_OFFSET_BITS).cast("int")
    loaded_sync_day = when(_is_loaded(), sync_day().cast("string"))
    partition_stats = extract.groupBy(batch_id, partition_id, loaded_sync_day).agg(
        F.count("*"), F.min("row_id")
    )
    offsets: list[dict[str, int]] = []
    counts_by_batch = Counter()
    counts_by_day = Counter()
    for batch, partition, day, count, first_id in sorted(
        partition_stats.collect(), key=lambda row: row[-1]
    ):
        offsets += [{} for _ in range(len(offsets), partition + 1)]
        offsets[partition].setdefault(batch, counts_by_batch[batch] + 1 - first_id)
        counts_by_batch[batch] += count
        counts_by_day[day] += count
    offset = typed_lit(offsets, "array<map<string, bigint>>")[partition_id][batch_id]
    rejected_count = counts_by_day.pop(None, 0)
    numbered_df = extract.withColumn("source_row_number", col("row_id") + offset)
    return NumberedExtract(numbered_df, dict(counts_by_day), rejected_count)


def build_raw_rows(numbered_df: DataFrame) -> DataFrame:
    """Return the loaded rows as raw observations in lineage order, including duplicates."""
    loaded_df = numbered_df.filter(_is_loaded()).sortWithinPartitions("row_id")
    return loaded_df.withColumn("ingestion_id", _lineage_id())


def build_rejected_rows(numbered_df: DataFrame) -> DataFrame:
    """Return the rejected rows, with a reason that does not expose source values."""
    return numbered_df.filter(~_is_loaded()).withColumns(
        {
            "rejection_id": _lineage_id(),
            "rejected_at": col("observed_at"),
            "rule_code": coalesce("broken_rule.code", lit(REJECT_RULE)),
            "reason": coalesce("broken_rule.reason", lit(REJECT_REASON)),
            RECORD: col("rejected_text"),
        }
    )


def _is_loaded() -> Column:
    return isnull("defect") & isnull("broken_rule.code")


def _lineage_id() -> Column:
    """Build a deterministic ID from the row's key, so a retried batch produces the same IDs."""
    return concat_ws("/", "batch_id", "source_row_number")
