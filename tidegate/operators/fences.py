"""Compute outlier bounds for numeric columns using iterative sigma clipping."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_element_at

from tidegate.operators.frames import typed_lit, unpivot_non_null
from tidegate.session import materialize

# Values are split into two nine-digit halves so that sums of squares do not overflow a decimal.
SPLIT_BASE = 10**9


@dataclass(frozen=True)
class Moments:
    """Exact count, sum, sum of squares, minimum and maximum of values scaled to integers."""

    count: int
    total: int
    squares: int
    lowest: int
    highest: int

    @property
    def dispersion(self) -> int:
        """The population variance times the square of the count."""
        return self.count * self.squares - self.total**2

    def kept_range(self, num_stddevs: int) -> tuple[int, int]:
        """Return the value range, clipped to ``num_stddevs`` standard deviations from the mean."""
        scaled_margin = math.isqrt(num_stddevs**2 * self.dispersion)
        lower = -((scaled_margin - self.total) // self.count)
        upper = (self.total + scaled_margin) // self.count
        return max(lower, self.lowest), min(upper, self.highest)


def compute_outlier_bounds(
    df: DataFrame, measure_cols: Sequence[str], num_stddevs: int = 3
) -> DataFrame:
    """Return each measure's bounds and summary statistics after iteratively removing outliers.

    With a single pass, an extreme outlier could mask smaller ones. The source is scanned once into
    a histogram; each iteration aggregates the remaining bins and collects one row per measure.
    Integer arithmetic avoids rounding errors for values that lie exactly on a bound.
    """
    scale = max(getattr(df.schema[name].dataType, "scale", 0) for name in measure_cols)
    value_type = f"decimal(18,{scale})"
    histogram_df = materialize(
        unpivot_non_null(df, [], measure_cols, "measure", value_type)
        .groupBy("measure", (col("value") * 10**scale).cast("bigint").alias("units"))
        .count()
    )
    initial_moments = _compute_moments(histogram_df)
    inlier_moments, iterations = dict(initial_moments), dict.fromkeys(
        initial_moments, 0
    )
    while narrowed_bounds := {
        name: bounds
        for name, moments in inlier_moments.items()
        if (bounds := moments.kept_range(num_stddevs))
        != (moments.lowest, moments.highest)
    }:
        limits = try_element_at(
            typed_lit(narrowed_bounds, "map<string,array<bigint>>"), "measure"
        )
        inlier_moments |= _compute_moments(
            histogram_df.filter(col("units").between(limits[0], limits[1]))
        )
        iterations |= {name: iterations[name] + 1 for name in narrowed_bounds}

    result_rows = [
        {
            "measure": name,
            "round_count": iterations[name],
            "kept_count": moments.count,
            "outlier_count": initial_moments[name].count - moments.count,
            "lowest_kept": str(Decimal(moments.lowest).scaleb(-scale)),
            "highest_kept": str(Decimal(moments.highest).scaleb(-scale)),
            "kept_mean": moments.total / (moments.count * 10**scale),
            "kept_stddev": math.sqrt(moments.dispersion) / (moments.count * 10**scale),
        }
        for name, moments in inlier_moments.items()
    ]
    row_schema = (
        "measure: string, round_count: int, kept_count: bigint, outlier_count: bigint,"
        f" lowest_kept: {value_type}, highest_kept: {value_type},"
        " kept_mean: double, kept_stddev: double"
    )
    return df.sparkSession.tvf.inline(
        typed_lit(result_rows, f"array<struct<{row_schema}>>")
    )


def _compute_moments(histogram_df: DataFrame) -> dict[str, Moments]:
    upper = f"(units div {SPLIT_BASE})"
    lower = f"(units % {SPLIT_BASE})"
    terms = [
        "1",
        "units",
        f"{upper} * {upper}",
        f"{upper} * {lower}",
        f"{lower} * {lower}",
    ]
    sum_exprs = [
        expr(f"sum(cast(count AS decimal(18,0)) * ({term}))") for term in terms
    ]
    summary_df = histogram_df.groupBy("measure").agg(
        F.min("units"), F.max("units"), *sum_exprs
    )
    moments = {}
    for name, min_value, max_value, *totals in summary_df.collect():
        count, total, upper_squares, cross_products, lower_squares = map(int, totals)
        sum_of_squares = (
            upper_squares * SPLIT_BASE**2
            + 2 * cross_products * SPLIT_BASE
            + lower_squares
        )
        moments[name] = Moments(count, total, sum_of_squares, min_value, max_value)
    return moments
