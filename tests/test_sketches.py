"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, sha2, when

from tests.samples import make_df, collect_rows
from tidegate.operators import sketches


def close_to(expected: int):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark):
    id_col = col("id")
    df = spark.range(200_000).select(
        (id_col % 70_000).cast("decimal(18,2)").alias("amount"),
        when(id_col % 2 == 0, "").alias("blank"),
        lit(None).cast("int").alias("never"),
    )
    assert collect_rows(sketches.estimate_column_cardinality(df)) == [
        ("amount", 200_000, close_to(70_000)),
        ("blank", 100_000, 1),
        ("never", 0, 0),
    ]


def test_quantiles_are_input_values_within_rank_error(spark):
    rng = random.Random(1)
    groups = {
        "large": sorted(
            Decimal(int(rng.lognormvariate(9, 2)) - 500) / 100 for _ in range(40_000)
        ),
        "precise": [Decimal("9999999999999999.99")],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("none", None)
    ]
    df = make_df(spark, "source string, amount decimal(18,2)", rows).repartition(7)
    estimates = collect_rows(
        sketches.estimate_quantiles(df, "source", ["amount"], [1, 25, 50, 75, 99])
    )
    assert len(estimates) == 10
    for source, _, percentile, count, estimate in estimates:
        values = groups[source]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_frequent_values_in_long_tail_distribution(spark):
    counts = Counter(
        {"hot": 40_000, "": 1_300, "near miss": 550}
        | {f"rare {n}": 1 for n in range(80_000)}
    )
    df = make_df(
        spark, "sku string", [(sku,) for sku in (*counts.elements(), None)]
    ).repartition(5)
    total = counts.total()
    assert collect_rows(sketches.estimate_frequent_values(df, "sku", 0.0075)) == [
        (sku, pytest.approx(counts[sku], abs=0.005 * total), total)
        for sku in ("", "hot")
    ]
    assert sketches.estimate_frequent_values(
        df.filter("sku IS NULL"), "sku", 0.0075
    ).isEmpty()


def test_rolling_distinct_counts_use_calendar_days(spark):
    keys_by_day = {
        day: set(range(700 * day, 700 * day + 3000)) for day in (0, 1, 6, 7, 20)
    }
    rows = [
        (date(2026, 3, 1) + timedelta(day), str(key))
        for day, keys in keys_by_day.items()
        for key in keys
    ]
    df = make_df(
        spark, "metric_date date, pkid string", [*rows, (date(2026, 3, 3), None)]
    )

    def expected_distinct(first_day: int, last_day: int):
        return close_to(
            len(
                set().union(
                    *(
                        keys
                        for day, keys in keys_by_day.items()
                        if first_day <= day <= last_day
                    )
                )
            )
        )

    estimates = collect_rows(
        sketches.estimate_rolling_distinct(sketches.build_daily_sketches(df, "pkid"))
    )
    assert [row[1:] for row in estimates] == [
        (
            3000,
            expected_distinct(day, day),
            expected_distinct(day - 6, day),
            expected_distinct(0, day),
        )
        for day in keys_by_day
    ]


@pytest.mark.parametrize("known_count", [0, 20_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, known_count
):
    keys_df = spark.range(40_000).select(
        "id", sha2(col("id").cast("string"), 256).alias("hash")
    )
    bloom_filter_df = sketches.build_bloom_filter(
        keys_df.filter(col("id") < known_count), "hash"
    )
    matches = [
        found
        for _, found in collect_rows(
            sketches.probe_bloom_filter(keys_df, "hash", bloom_filter_df, "found"),
            "id",
            "found",
        )
    ]
    assert all(matches[:known_count])
    assert sum(matches[known_count:]) <= 0.02 * (40_000 - known_count)
    assert bloom_filter_df.count() <= known_count / 4
