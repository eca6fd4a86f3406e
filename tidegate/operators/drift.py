"""Detect category, metric and distribution drift in a source over time.

Input rows need a ``metric_date``, as added by ``marts.with_metric_date``. They are aggregated by
day first, so window partitions hold one row per date regardless of the size of the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    unix_micros,
    weekday,
    when,
)

from tidegate.functions import times
from tidegate.operators.frames import alias_columns, unpivot_columns, unpivot_non_null
from tidegate.operators.marts import DATE
from tidegate.operators.ordering import with_running_totals
from tidegate.session import materialize

STALENESS_METRIC = "staleness_minutes"


def detect_category_drift(
    df: DataFrame, source_col: str, category_col: str
) -> DataFrame:
    """Find categories that appeared, returned or disappeared since a source's last day with rows."""
    counts_df = materialize(
        df.groupBy(source_col, DATE, category_col).agg(count("*").alias("row_count"))
    )
    source_window = Window.partitionBy(source_col).orderBy(DATE)
    days_df = (
        counts_df.select(source_col, DATE)
        .distinct()
        .withColumns(
            {
                "day_before": lag(DATE).over(source_window),
                "day_after": lead(DATE).over(source_window),
            }
        )
    )
    category_window = Window.partitionBy(source_col, category_col).orderBy(DATE)
    occurrences_df = (
        counts_df.dropna(subset=category_col)
        .join(days_df, [source_col, DATE])
        .withColumns(
            {
                "seen_before": lag(DATE).over(category_window),
                "seen_after": lead(DATE).over(category_window),
            }
        )
    )

    def build_change_event(
        direction: str, date_col: str, change_type: Column
    ) -> Column:
        adjacent_day = col(f"day_{direction}")
        is_absent = adjacent_day.isNotNull() & ~adjacent_day.eqNullSafe(
            col(f"seen_{direction}")
        )
        return when(
            is_absent, struct(col(date_col).alias(DATE), change_type.alias("change"))
        )

    appearance = build_change_event(
        "before", DATE, when(isnull("seen_before"), "new").otherwise("returned")
    )
    disappearance = build_change_event("after", "day_after", lit("disappeared"))
    changes = inline(array_compact(array(appearance, disappearance)))
    return occurrences_df.select(source_col, category_col, "row_count", changes).select(
        source_col, DATE, category_col, "change", "row_count"
    )


def compute_daily_metrics(
    df: DataFrame, sync_col: str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute row count, staleness and the given aggregates for every date in the input's range.

    Staleness is the number of minutes from the latest sync time so far to the end of the UTC day.
    """
    latest_sync = F.max(times.parse_utc(col(sync_col))).alias("newest")
    daily_df = materialize(
        df.groupBy(DATE).agg(
            latest_sync, count("*").alias("row_count"), *alias_columns(metrics)
        )
    )
    calendar_df = daily_df.agg(
        times.dates_between(F.min(DATE), F.max(DATE)).alias("dates")
    ).select(explode("dates").alias(DATE))
    filled_df = (
        calendar_df.join(daily_df, DATE, "left")
        .fillna(0, "row_count")
        .withColumn(STALENESS_METRIC, lit(None))
    )
    metrics_df = unpivot_columns(
        filled_df,
        [DATE, "newest"],
        ["row_count", STALENESS_METRIC, *metrics],
        "metric",
        "double",
    )
    running_max_sync = F.max("newest").over(Window.partitionBy("metric").orderBy(DATE))
    day_end = times.utc_midnight(date_add(DATE, 1))
    staleness = (
        unix_micros(day_end) - unix_micros(running_max_sync)
    ) / times.MICROS_PER_MINUTE
    value = when(col("metric") == STALENESS_METRIC, staleness).otherwise(col("value"))
    return metrics_df.select(DATE, "metric", value.alias("metric_value"))


def detect_metric_drift(
    metrics_df: DataFrame, baseline_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Flag ``compute_daily_metrics`` values beyond a given factor of the preceding days' median."""
    baseline_window = (
        Window.partitionBy("metric").orderBy(DATE).rowsBetween(-baseline_days, -1)
    )
    value = col("metric_value")
    baseline = col("baseline")
    lower_median_index = shiftright(size("recent") - 1, 1)
    return (
        metrics_df.withColumn(
            "recent", sort_array(collect_list(value).over(baseline_window))
        )
        .withColumn("baseline", get("recent", lower_median_index))
        .withColumn(
            "is_sudden",
            ((value > baseline * factor) | (value < baseline / factor)).eqNullSafe(
                True
            ),
        )
        .drop("recent")
    )


def compute_weekly_distribution_drift(
    df: DataFrame, measure_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact week-over-week Kolmogorov-Smirnov distance for each measure."""
    weekly_df = df.withColumn("week", date_sub(DATE, weekday(DATE)))
    histogram_df = (
        unpivot_non_null(weekly_df, ["week"], measure_cols, "measure")
        .groupBy("measure", "week", "value")
        .count()
    )
    group_keys = ["measure", "week_start"]
    is_current_week = col("week_start") == col("week")
    # Each week is used twice: as the current sample and as the next week's baseline.
    frequencies_df = (
        histogram_df.withColumn(
            "week_start", explode(array("week", date_add("week", 7)))
        )
        .groupBy(*group_keys, "value")
        .agg(
            F.sum(when(is_current_week, col("count")).otherwise(0)).alias("now"),
            F.sum(when(is_current_week, 0).otherwise(col("count"))).alias("before"),
        )
    )
    frequencies_df = materialize(frequencies_df)
    sample_sizes_df = (
        frequencies_df.groupBy(*group_keys)
        .agg(F.sum("now").alias("value_count"), F.sum("before").alias("previous_count"))
        .filter((col("value_count") > 0) & (col("previous_count") > 0))
    )
    cumulative_df = with_running_totals(
        frequencies_df,
        group_keys,
        ["value"],
        {"now_so_far": "now", "before_so_far": "before"},
    )
    cdf_difference = col("now_so_far") / col("value_count") - col(
        "before_so_far"
    ) / col("previous_count")
    return (
        cumulative_df.join(sample_sizes_df, group_keys)
        .groupBy(*sample_sizes_df.columns)
        .agg(F.max(F.abs(cdf_difference)).alias("distance"))
    )
