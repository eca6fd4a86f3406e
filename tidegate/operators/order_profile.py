"""Seven-section profile of the order source, used to plan extraction and assess data quality.

Anomalies are counted rather than rejected, and monetary amounts are never summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tidegate.functions import times
from tidegate.operators import profiling
from tidegate.operators.frames import (
    typed_lit,
    alias_columns,
    unpivot_columns,
    union_all,
)
from tidegate.operators.ledger import STARTED_AT
from tidegate.operators.marts import NULL_LABEL
from tidegate.operators.records import RECORD

# Increment when a metric's definition changes, so that stored profiles stay comparable.
QUERY_VERSION = 1

# Output label -> source column, for the masked identifiers and the required fields.
IDENTIFIERS = {"pkId": "pkid", "order_sn": "order_sn"}
REQUIRED_FIELDS = {
    "pk_id": "pkid",
    "order_sn": "order_sn",
    "order_status": "order_status",
    "create_time": "create_time",
    "quantity": "quantity",
    "item_sku": "item_sku",
    "synced_at": "synced_at",
}
# Profiled numeric column -> name of its anomaly count metric.
RANGE_ANOMALIES = {
    "quantity": "nonpositive_quantity_count",
    "original_price": "negative_original_price_count",
    "buyer_total_amount": "negative_buyer_total_count",
    "commission_fee": "negative_commission_fee_count",
    "escrow_amount": "negative_escrow_amount_count",
}
# Timestamp column pairs in which the first should not precede the second.
LIFECYCLE_CHECKS = {
    "pay_before_create_count": ("pay_time", "create_time"),
    "shipped_before_pay_count": ("shipped_time", "pay_time"),
    "completed_before_shipped_count": ("completed_time", "shipped_time"),
    "update_before_create_count": ("update_time", "create_time"),
}
# Column -> name of its distinct count metric. Malformed timestamps are not counted.
DISTINCT_COUNTS = {
    "pkid": "distinct_pk_id_count",
    "order_sn": "distinct_order_sn_count",
    "update_time": "distinct_update_time_count",
    "synced_at": "distinct_synced_at_count",
}


def volume(rows: DataFrame) -> DataFrame:
    """Profile row count, identifier cardinality and time coverage to help choose a watermark."""
    distinct_columns = {
        metric: _grouping_value(name) for name, metric in DISTINCT_COUNTS.items()
    }
    return profiling.compute_metrics(
        rows, _volume_counts() | _time_coverage_metrics(), distinct_columns
    ).select(
        "total_rows",
        "distinct_pk_id_count",
        "distinct_order_sn_count",
        "null_update_time_count",
        "distinct_update_time_count",
        "null_synced_at_count",
        "distinct_synced_at_count",
        "min_create_time",
        "max_create_time",
        "min_synced_at",
        "max_synced_at",
        "synced_before_create_count",
    )


def completeness(rows: DataFrame) -> DataFrame:
    """Count nulls in each required field. Empty and malformed strings do not count as null."""
    return rows.agg(*alias_columns(_completeness_counts()))


def ranges(rows: DataFrame) -> DataFrame:
    """Compute the min, max and anomaly count (quantity <= 0, amount < 0) per numeric column."""
    return rows.agg(*alias_columns(_range_metrics()))


def status(rows: DataFrame) -> DataFrame:
    """Count rows per order status, most frequent first.

    Nulls are counted separately from literal strings equal to ``NULL_LABEL``.
    """
    counts = rows.groupBy("order_status").agg(count("*").alias("row_count"))
    return counts.fillna(NULL_LABEL).orderBy(desc("row_count"), "order_status")


def lifecycle(rows: DataFrame) -> DataFrame:
    """Count rows with out-of-order lifecycle timestamps, ignoring null or malformed values."""
    return rows.agg(*alias_columns(_lifecycle_counts()))


def collisions(rows: DataFrame) -> DataFrame:
    """Profile duplicate values of each masked identifier. Identical rows count separately."""
    return union_all(
        profiling.profile_duplicates(rows, col(name)).select(
            lit(label).alias("identifier_name"), *alias_columns(_collision_metrics())
        )
        for label, name in IDENTIFIERS.items()
    )


def watermark_density(rows: DataFrame) -> DataFrame:
    """Profile rows per sync timestamp, which determines how much an overlap window re-reads."""
    duplicate_stats = profiling.profile_duplicates(rows, _grouping_value("synced_at"))
    return duplicate_stats.select(*alias_columns(_density_metrics()))


def build_full_profile(rows: DataFrame) -> DataFrame:
    """Return all seven sections in long format: section, subject, metric and numeric or text value.

    Scans the input twice: once for global aggregates and once for grouped aggregates.
    """
    global_entries = array(
        *_build_metric_entries("volume", _volume_counts()),
        *_build_metric_entries("volume", _time_coverage_metrics(), as_text=True),
        *_build_metric_entries("completeness", _completeness_counts()),
        *_build_metric_entries("ranges", _range_metrics()),
        *_build_metric_entries("lifecycle", _lifecycle_counts()),
    )
    entries_df = rows.agg(global_entries.alias("entries")).union(
        _build_grouped_entries(rows)
    )
    return entries_df.select(inline("entries"))


def build_batch_profiles(runs: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Build a summary profile of the rows each run loaded, including runs that loaded none."""
    record = col(RECORD)
    counts = {
        "total_rows": count("*"),
        "distinct_pk_id_count": count_distinct(record["pkid"]),
        "distinct_status_count": count_distinct(record["order_status"]),
        "null_update_time_count": count_if(record["update_time"].isNull()),
        "negative_escrow_amount_count": count_if(
            record["escrow_amount"].try_cast("double") < 0
        ),
        "shipped_before_pay_count": count_if(
            times.is_before(record["shipped_time"], record["pay_time"])
        ),
    }
    max_synced_at = F.max(times.parse_utc(record["synced_at"])).alias("max_synced_at")
    return (
        runs.select(
            "batch_id",
            col(STARTED_AT).alias("profiled_at"),
            lit(QUERY_VERSION).alias("query_version"),
        )
        .join(
            raw_df.groupBy("batch_id").agg(*alias_columns(counts), max_synced_at),
            "batch_id",
            "left",
        )
        .fillna(0, subset=list(counts))
    )


def _volume_counts() -> dict[str, Column]:
    synced_before_create = times.is_before(col("synced_at"), col("create_time"))
    return {
        "total_rows": count("*"),
        "null_update_time_count": count_if(isnull("update_time")),
        "null_synced_at_count": count_if(isnull("synced_at")),
        "synced_before_create_count": count_if(synced_before_create),
    }


def _time_coverage_metrics() -> dict[str, Column]:
    return {
        f"{label}_{name}": agg_func(times.null_if_malformed(col(name)))
        for name in ("create_time", "synced_at")
        for label, agg_func in (("min", F.min), ("max", F.max))
    }


def _completeness_counts() -> dict[str, Column]:
    return {"total_rows": count("*")} | {
        f"null_{label}_count": count_if(isnull(name))
        for label, name in REQUIRED_FIELDS.items()
    }


def _range_metrics() -> dict[str, Column]:
    metrics = {}
    for name, anomaly_metric in RANGE_ANOMALIES.items():
        value = col(name)
        metrics[f"min_{name}"] = F.min(value)
        metrics[f"max_{name}"] = F.max(value)
        metrics[anomaly_metric] = count_if(
            value <= 0 if name == "quantity" else value < 0
        )
    return metrics


def _lifecycle_counts() -> dict[str, Column]:
    return {
        name: count_if(times.is_before(col(later), col(earlier)))
        for name, (later, earlier) in LIFECYCLE_CHECKS.items()
    }


def _collision_metrics() -> dict[str, Column]:
    return {
        "duplicated_value_count": col("repeated_group_count"),
        "rows_in_duplicated_groups": col("rows_in_repeated_groups"),
        "largest_group_size": zeroifnull("max_group_size"),
    }


def _density_metrics() -> dict[str, Column]:
    return {
        "distinct_synced_at_count": col("group_count"),
        "min_rows_per_synced_at": col("min_group_size"),
        "max_rows_per_synced_at": col("max_group_size"),
        "avg_rows_per_synced_at": col("mean_group_size"),
    }


def _grouping_value(name: str) -> Column:
    return (
        col(name)
        if name in IDENTIFIERS.values()
        else times.null_if_malformed(col(name))
    )


def _build_grouped_entries(rows: DataFrame) -> DataFrame:
    """Build the metric ``entries`` for each ``DISTINCT_COUNTS`` column and each order status."""
    cleaned_df = rows.withColumns(
        {name: _grouping_value(name) for name in DISTINCT_COUNTS}
    )
    unpivoted_df = unpivot_columns(
        cleaned_df, [], [*DISTINCT_COUNTS, "order_status"], "of"
    )
    is_status = col("of") == "order_status"
    value_counts = (
        unpivoted_df.groupBy("of", "value")
        .count()
        .filter(is_status | isnotnull("value"))
    )
    # Add a placeholder row per column so that columns with no values still get metrics.
    placeholders = rows.sparkSession.tvf.explode(
        typed_lit([*DISTINCT_COUNTS], "array<string>")
    ).toDF("of")
    group_stats = (
        union_all([value_counts, placeholders])
        .groupBy("of", when(is_status, col("value")).alias("status"))
        .agg(*profiling.group_size_metrics(col("count")))
    )

    entries = {
        name: _build_metric_entries("volume", {metric: col("group_count")})
        for name, metric in DISTINCT_COUNTS.items()
    }
    for label, name in IDENTIFIERS.items():
        entries[name] += _build_metric_entries(
            "collisions", _collision_metrics(), label
        )
    entries["synced_at"] += _build_metric_entries(
        "watermark_density", _density_metrics()
    )
    entries["order_status"] = _build_metric_entries(
        "status",
        {"row_count": col("max_group_size")},
        coalesce("status", lit(NULL_LABEL)),
    )
    cases = (
        when(col("of") == name, array(*column_entries))
        for name, column_entries in entries.items()
    )
    return group_stats.select(coalesce(*cases).alias("entries"))


def _build_metric_entries(
    section: str,
    metrics: dict[str, Column],
    subject: Column | str = "",
    as_text: bool = False,
) -> list[Column]:
    return [
        struct(
            lit(section).alias("section"),
            lit(subject).alias("subject"),
            lit(metric).alias("metric"),
            lit(None if as_text else value).cast("double").alias("number_value"),
            lit(value if as_text else None).cast("string").alias("text_value"),
        )
        for metric, value in metrics.items()
    ]
