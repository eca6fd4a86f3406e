"""Check that the built-in approximate jobs stay within their documented bounds on a full export."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import connect_duckdb
from tests.samples import collect_rows
from tidegate.queries import monitors, profiles
from tidegate.queries.sql import expand_includes


@pytest.fixture(scope="module")
def exact(export_folder):
    with connect_duckdb(export_folder) as connection:
        yield lambda query: connection.sql(expand_includes(query)).fetchall()


def test_column_cardinality(spark, export_folder, exact):
    exact_counts = exact(
        "SELECT column_name, count(value), count(DISTINCT value) FROM ({{order_cells}}) GROUP BY 1"
    )
    assert collect_rows(profiles.approx_column_cardinality(spark, export_folder)) == [
        (name, value_count, pytest.approx(distinct_count, rel=0.05, abs=2))
        for name, value_count, distinct_count in sorted(exact_counts)
    ]


def test_amount_quantiles(spark, export_folder, exact):
    groups = exact("""
        SELECT connection_id, measure, list(amount ORDER BY amount)
        FROM market_orders UNPIVOT (amount FOR measure IN (
            original_price, buyer_total_amount, commission_fee, escrow_amount
        ))
        GROUP BY 1, 2
    """)
    amounts_by_group = {
        (connection_id, measure): amounts for connection_id, measure, amounts in groups
    }
    estimates = collect_rows(profiles.approx_amount_quantiles(spark, export_folder))
    assert len(estimates) == 5 * len(amounts_by_group)
    for connection_id, measure, percentile, count, estimate in estimates:
        amounts, tolerance = amounts_by_group[connection_id, measure], 0.005 * count + 1
        min_rank = bisect_left(amounts, estimate) + 1
        max_rank = bisect_right(amounts, estimate)
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_skus(spark, export_folder, exact):
    exact_counts = dict(
        exact("SELECT item_sku, count(item_sku) FROM market_orders GROUP BY 1")
    )
    total = sum(exact_counts.values())
    estimates = collect_rows(profiles.approx_frequent_skus(spark, export_folder))
    assert {sku for sku, count in exact_counts.items() if count >= 0.01 * total} <= {
        sku for sku, *_ in estimates
    }
    for sku, estimate, total_rows in estimates:
        assert total_rows == total
        assert abs(estimate - exact_counts[sku]) <= 0.005 * total <= exact_counts[sku]


def test_rolling_distinct(spark, export_folder, exact):
    daily_counts = exact("""
        WITH seen AS (SELECT sync_day, pkid FROM ({{timed_orders}}) WHERE pkid IS NOT NULL)
        SELECT today, count(*) FILTER (sync_day = today),
            count(DISTINCT pkid) FILTER (sync_day = today),
            count(DISTINCT pkid) FILTER (sync_day > today - 7),
            count(DISTINCT pkid)
        FROM (SELECT DISTINCT sync_day AS today FROM seen) JOIN seen ON sync_day <= today
        GROUP BY 1 ORDER BY 1
    """)
    assert collect_rows(profiles.approx_rolling_distinct(spark, export_folder)) == [
        (
            day,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for day, row_count, *distinct_counts in daily_counts
    ]


def test_seen_before(spark, export_folder, exact):
    exact_rows = exact("""
        SELECT source_row_hash, count(*),
            source_row_hash IN (SELECT source_row_hash FROM staged_records)
        FROM raw_observations GROUP BY 1 ORDER BY 1
    """)
    approx_rows = collect_rows(profiles.approx_seen_before(spark, export_folder))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    outcomes = [
        (expected[2], predicted[2])
        for expected, predicted in zip(exact_rows, approx_rows, strict=True)
    ]
    assert (True, False) not in outcomes
    assert outcomes.count((False, True)) <= 0.02 * outcomes.count((False, False))


def test_shipping_model_is_no_worse_than_payment_method_baseline(
    spark, export_folder, exact
):
    [(test_row_count, baseline_error)] = exact("""
        WITH used AS (
            SELECT payment_method, sync_day < DATE '2026-04-10' AS trains,
                (shipped_time < pay_time)::INT AS hit
            FROM ({{timed_orders}})
            WHERE {{well_formed pay_time}} AND {{well_formed shipped_time}}
        ),
        guessed AS (
            SELECT *, coalesce(
                avg(hit) FILTER (trains) OVER (PARTITION BY payment_method),
                avg(hit) FILTER (trains) OVER ()
            ) AS rate
            FROM used
        )
        SELECT count(*), avg((hit - rate) ** 2) FROM guessed WHERE NOT trains
    """)
    predictions_df = monitors.ship_before_pay_model(spark, export_folder)
    groups = collect_rows(predictions_df, "row_count", "anomaly_count", "probability")
    squared_error = sum(
        positives * (1 - prob) ** 2 + (count - positives) * prob**2
        for count, positives, prob in groups
    )
    assert sum(count for count, *_ in groups) == test_row_count
    assert squared_error / test_row_count <= baseline_error + 0.02


def test_each_row_hash_gets_one_anomaly_rank(spark, export_folder, exact):
    scores_df = monitors.record_anomaly_scores(spark, export_folder)
    ranks, scores, hashes = zip(
        *collect_rows(scores_df, "anomaly_rank", "anomaly_score", "source_row_hash"),
        strict=True,
    )
    assert sorted(hashes) == sorted(
        row_hash for row_hash, *_ in exact("{{row_fingerprint}}")
    )
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert list(scores) == sorted(scores, reverse=True)
