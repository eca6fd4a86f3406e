"""Lightweight statistical models that separate expected variation from actionable anomalies.

Each model is fitted from aggregates, so it needs one scan of the source and no iterative passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    log2,
    signum,
    sqrt,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from tidegate.contract import Contract
from tidegate.functions import times
from tidegate.operators.frames import typed_lit, count_column_values, alias_columns
from tidegate.operators.marts import DATE, NULL_LABEL
from tidegate.operators.ordering import assign_row_numbers
from tidegate.operators.records import pack_records, with_fingerprint
from tidegate.session import materialize, repartition_if_small

ZERO_TOLERANCE = 1e-6
ROUNDING_TOLERANCE = 1e-9
PRIOR_ROWS = 50
BINS_PER_DOUBLING = 2


def fit_volume_baseline(
    dated_df: DataFrame, source_column: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Fit a linear trend with weekday effects to each source's daily row count and flag outliers.

    The least-squares fit has a closed form: centering dates and counts on their weekday means
    gives the slope by simple regression. The windows contain one row per source and date.
    """
    counts = materialize(
        dated_df.groupBy(source_column, DATE).agg(F.count("*").alias("row_count"))
    )
    date_range = counts.agg(
        struct(F.min(DATE).alias("first"), F.max(DATE).alias("last"))
    ).scalar()
    dates = times.dates_between(col("span.first"), col("span.last"))
    filled_counts = (
        counts.select(source_column)
        .distinct()
        .withColumn("span", date_range)
        .select(source_column, explode(dates).alias(DATE))
        .join(counts, [source_column, DATE], "left")
        .fillna(0)
        .repartition(source_column)
    )
    source_window = Window.partitionBy(source_column)
    weekday_window = Window.partitionBy(source_column, weekday(DATE))
    row_count = col("row_count")
    day_offset = col("offset")
    weekday_mean = col("level")
    slope = try_divide(
        F.sum(day_offset * (row_count - weekday_mean)).over(source_window),
        F.sum(day_offset**2).over(source_window),
    )
    fitted = col("fitted")
    abs_error = F.abs(row_count - fitted)
    threshold = greatest(
        lit(1), num_stddevs * sqrt(avg(abs_error**2).over(source_window))
    )
    return (
        filled_counts.withColumn("level", avg(row_count).over(weekday_window))
        .withColumn(
            "offset", unix_date(DATE) - avg(unix_date(DATE)).over(weekday_window)
        )
        .withColumn("fitted", weekday_mean + zeroifnull(slope) * day_offset)
        .select(
            source_column,
            DATE,
            row_count,
            when(F.abs(fitted) > ZERO_TOLERANCE, fitted)
            .otherwise(0.0)
            .alias("expected_count"),
            (abs_error > threshold + ROUNDING_TOLERANCE).alias("is_unusual"),
        )
    )


def predict_anomaly_rates(
    df: DataFrame, features: Sequence[str], is_anomaly: Column, is_training: Column
) -> DataFrame:
    """Estimate the anomaly probability per feature combination and score the non-training rows.

    The prior is the training rate for the first feature's value, or the overall rate if that value
    is unseen. The estimate approaches the combination's own rate as its training row count grows
    beyond ``PRIOR_ROWS``.
    """
    feature_columns = [coalesce(name, lit(NULL_LABEL)).alias(name) for name in features]
    training_flag = col("trains")
    anomaly_flag = col("hit")
    group_counts = materialize(
        df.select(
            *feature_columns, is_training.alias("trains"), is_anomaly.alias("hit")
        )
        .groupBy(*features)
        .agg(
            count_if(training_flag).alias("training_rows"),
            count_if(training_flag & anomaly_flag).alias("training_hits"),
            count_if(~training_flag).alias("row_count"),
            count_if(~training_flag & anomaly_flag).alias("anomaly_count"),
        )
    )
    training_rate = try_divide(F.sum("training_hits"), F.sum("training_rows"))
    parent_rates = group_counts.groupBy(features[0]).agg(
        training_rate.alias("parent_rate")
    )
    prior = coalesce("parent_rate", group_counts.agg(training_rate).scalar(), lit(0.5))
    probability = (col("training_hits") + PRIOR_ROWS * prior) / (
        col("training_rows") + PRIOR_ROWS
    )
    return (
        group_counts.filter(col("row_count") > 0)
        .join(parent_rates, features[0])
        .select(
            *features, "row_count", "anomaly_count", probability.alias("probability")
        )
    )


def compute_outlier_scores(
    df: DataFrame, contract: Contract, features: Mapping[str, Column]
) -> DataFrame:
    """Compute an outlier score and rank for each distinct valid record from its numeric features.

    Uses the histogram-based outlier score (Goldstein and Dengel, 2012) with logarithmic bins. Each
    feature contributes log(largest bin count / record's bin count), and missing values get their
    own bin. ``main_reason`` names the top contributing feature. No source values are returned.
    """
    bins = {name: _log_bin(value.cast("double")) for name, value in features.items()}
    binned_df = materialize(
        with_fingerprint(
            pack_records(repartition_if_small(df), contract, *alias_columns(bins)),
            contract,
        )
        .select(col("fingerprint").alias("source_row_hash"), *features)
        .dropna(subset="source_row_hash")
        .distinct()
    )
    histograms = defaultdict(dict)
    # Safe to collect: log2 of a double is at most about 1,000, which bounds the number of bins.
    for name, bin_id, count in count_column_values(binned_df, list(features)).collect():
        histograms[name][bin_id] = count
    feature_scores = array(
        *(
            typed_lit(_compute_bin_scores(histograms[name]), "map<string,double>")[
                col(name)
            ]
            for name in features
        )
    )
    score = aggregate("surprises", lit(0.0), lambda acc, x: acc + x)
    top_feature_index = array_position("surprises", array_max("surprises")).cast("int")
    scored_df = binned_df.withColumn("surprises", feature_scores).select(
        "source_row_hash",
        score.alias("anomaly_score"),
        element_at(typed_lit(list(features), "array<string>"), top_feature_index).alias(
            "main_reason"
        ),
    )
    order_by = [desc("anomaly_score"), "source_row_hash"]
    return assign_row_numbers(
        scored_df, [], order_by, "anomaly_rank", scored_df.columns
    )


def _log_bin(value: Column) -> Column:
    bin_id = signum(value) * ceil(log2(1 + F.abs(value)) * BINS_PER_DOUBLING)
    return coalesce(bin_id.try_cast("int").cast("string"), lit(NULL_LABEL))


def _compute_bin_scores(histogram: dict[str, int]) -> dict[str, float]:
    max_count = max(histogram.values(), default=0)
    return {bin_id: math.log(max_count / count) for bin_id, count in histogram.items()}
