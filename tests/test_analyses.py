"""Tests iterative analyses and models against brute force, least squares and held-out data."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.samples import (
    CONTRACT,
    fingerprint,
    make_df,
    order,
    orders,
    collect_rows,
    timestamp_string_at,
    collect_values,
)
from tidegate.operators import (
    clusters,
    drift,
    expectations,
    fences,
    keys,
    marts,
    models,
    order_profile,
    profiling,
)
from tidegate.sources.export import Export


@pytest.mark.usefixtures("at_scale")
def test_clustering_is_transitive_and_does_not_match_across_columns(spark):
    nodes = [f"h{index:03d}" for index in range(100)]
    random.Random(3).shuffle(nodes)
    chain_nodes = nodes[:40]
    hub_nodes = nodes[40:98]
    isolated_nodes = nodes[98:]
    rows = [
        (node, f"p{index // 2}", f"q{(index + 1) // 2}")
        for index, node in enumerate(chain_nodes)
    ]
    rows += [(node, "hub", None) for node in hub_nodes] * 2 + [
        (isolated_nodes[0], None, "hub"),
        (isolated_nodes[1], None, None),
    ]
    result = clusters.cluster_by_identifiers(
        make_df(spark, "node string, p string, q string", rows), "node", ["p", "q"]
    )
    components = (chain_nodes, hub_nodes, isolated_nodes[:1], isolated_nodes[1:])
    assert collect_rows(result) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_key_search_matches_brute_force(spark, seed):
    rng, columns = random.Random(seed), "abcdef"
    cardinalities = [rng.choice([2, 5, 12, 60]) for _ in columns]
    rows = [
        tuple(rng.randrange(cardinality) or None for cardinality in cardinalities)
        for _ in range(100)
    ]
    distinct_counts = {
        indices: len({tuple(row[index] for index in indices) for row in rows})
        for size in range(1, 7)
        for indices in combinations(range(6), size)
    }
    near_keys = {
        indices: count for indices, count in distinct_counts.items() if count >= 95
    }
    expected = [
        (",".join(columns[index] for index in indices), len(indices), count, 100)
        for indices, count in near_keys.items()
        if not any(set(other) < set(indices) for other in near_keys)
    ]
    df = make_df(spark, ", ".join(f"{name} int" for name in columns), rows)
    assert expected
    assert collect_rows(
        keys.find_minimal_near_keys(df, list(columns), Fraction(95, 100))
    ) == sorted(expected)


@pytest.fixture
def digits(spark):
    return spark.range(100).selectExpr(
        "id % 10 a", "id div 10 b", "id % 2 c", "id % 5 d", "0 e"
    )


def test_key_search_runs_exact_counts_only_for_boundary_candidates(digits, monkeypatch):
    counted_sets = []
    original_candidate_keys = keys.candidate_keys
    monkeypatch.setattr(
        keys,
        "candidate_keys",
        lambda df, column_sets: counted_sets.extend(column_sets)
        or original_candidate_keys(df, column_sets),
    )
    result = keys.find_minimal_near_keys(digits, digits.columns, Fraction(95, 100))
    assert collect_rows(result) == [("a,b", 2, 100, 100), ("b,c,d", 3, 100, 100)]
    assert sorted(map("".join, counted_sets)) == ["ab", "acde", "bcd", "bce", "bde"]


@pytest.mark.parametrize("estimate", [0, 100])
def test_key_search_is_unaffected_by_hll_estimation_error(
    digits, monkeypatch, estimate
):
    monkeypatch.setattr(F, "hll_sketch_estimate", lambda _: lit(estimate))
    result = keys.find_minimal_near_keys(digits, digits.columns, Fraction(95, 100))
    assert collect_rows(result) == [("a,b", 2, 100, 100), ("b,c,d", 3, 100, 100)]


@pytest.mark.parametrize(
    "values",
    [
        [0] * 9 + [10],
        [*range(40), 300, 10**4, -(10**6), Decimal("9999999999999999.99")],
        [Decimal("-0.01")] * 3,
    ],
    ids=["exactly on the fence", "hidden outliers", "constant"],
)
def test_outlier_bounds_match_exact_sigma_clipping(spark, values):
    retained, iterations = [Fraction(value) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1

    df = make_df(
        spark,
        "x decimal(18,2), unused int",
        [(value, None) for value in (*values, None)],
    )
    [result] = collect_rows(fences.compute_outlier_bounds(df, ["x", "unused"]))
    assert result[:6] == (
        "x",
        iterations,
        len(retained),
        len(values) - len(retained),
        min(retained),
        max(retained),
    )
    assert result[6:] == pytest.approx((float(mean), float(variance) ** 0.5))


@pytest.mark.parametrize("day_count", [3, 45])
def test_volume_baseline_matches_least_squares_fit(spark, day_count):
    counts = [
        2 + day // 4 + 3 * (day % 7 == 2) + 40 * (day == 30) for day in range(day_count)
    ]
    counts[1] = 0
    days = [
        date(2026, 3, 1) + timedelta(day)
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    df = make_df(
        spark, "source string, metric_date date", [("shop", day) for day in days]
    )
    _, _, observed, fitted, anomaly_flags = zip(
        *collect_rows(models.fit_volume_baseline(df, "source")), strict=True
    )

    design_matrix = np.array(
        [
            [day, *(day % 7 == weekday for weekday in range(7))]
            for day in range(day_count)
        ],
        float,
    )
    assert list(observed) == counts
    assert fitted == pytest.approx(
        design_matrix @ np.linalg.lstsq(design_matrix, counts)[0], abs=1e-6
    )
    assert [day for day, is_anomaly in enumerate(anomaly_flags) if is_anomaly] == [
        30
    ] * (day_count > 30)


def test_anomaly_rates_outperform_single_feature_baseline_on_held_out_rows(spark):
    rng = random.Random(5)
    probabilities = {
        ("cash", "slow"): 0.9,
        ("cash", "fast"): 0.4,
        (None, "slow"): 0.05,
        (None, "fast"): 0.05,
    }
    rows = [
        (*features, rng.random() < probability, n < 400)
        for features, probability in probabilities.items()
        for n in range(600)
    ]
    rows += [("unseen", "fast", True, False)]

    def fit_predict(input_rows: list[tuple]) -> list[tuple]:
        df = make_df(
            spark,
            "method string, carrier string, hit boolean, trains boolean",
            input_rows,
        )
        return collect_rows(
            models.predict_anomaly_rates(
                df, ["method", "carrier"], col("hit"), col("trains")
            )
        )

    def compute_training_rate(method: str) -> float:
        method_labels = [
            label
            for row_method, _, label, is_train in rows
            if is_train and (row_method or "<NULL>") == method
        ]
        return np.mean(
            method_labels or [label for *_, label, is_train in rows if is_train]
        )

    def compute_squared_error(
        row_count: int, positives: int, probability: float
    ) -> float:
        return (
            positives * (1 - probability) ** 2
            + (row_count - positives) * probability**2
        )

    predictions = fit_predict(rows)
    assert sum(compute_squared_error(*row[2:]) for row in predictions) < sum(
        compute_squared_error(*row[2:4], compute_training_rate(row[0]))
        for row in predictions
    )
    assert predictions[-1] == (
        "unseen",
        "fast",
        1,
        1,
        pytest.approx(compute_training_rate("unseen")),
    )
    flipped_label_predictions = fit_predict(
        [
            (*features, label == is_train, is_train)
            for *features, label, is_train in rows
        ]
    )
    assert [row[-1] for row in flipped_label_predictions] == [
        row[-1] for row in predictions
    ]


def test_injected_outliers_rank_first_with_correct_reason(spark):
    rng = random.Random(8)
    inliers = [
        order(f"k{n}", quantity=rng.randint(1, 2), price=Decimal(rng.randint(70, 120)))
        for n in range(400)
    ]
    outliers = {
        "price": order("odd", price=Decimal(-(10**9))),
        "quantity": order("odd", quantity=None),
    }
    df = orders(
        spark,
        *inliers,
        *outliers.values(),
        *[outliers["price"]] * 300,
        order(pay_time=""),
    )
    scores = models.compute_outlier_scores(
        df, CONTRACT, {name: col(name) for name in outliers}
    )
    ranked_rows = collect_rows(scores, "anomaly_rank", "main_reason", "source_row_hash")
    assert [rank for rank, *_ in ranked_rows] == list(range(1, 403))
    assert {row[1:] for row in ranked_rows[:2]} == {
        (name, fingerprint(row)) for name, row in outliers.items()
    }


def test_expectations_are_learned_and_checked(spark):
    train_df = orders(
        spark,
        *(order(f"k{n}", quantity=n, note=f"note {n}", price=None) for n in range(21)),
    )
    test_df = orders(
        spark,
        order(None, quantity=20),
        order(quantity=21, connection_id="new"),
        order(quantity=None, connection_id=None),
    )
    result = expectations.check_expectations(
        test_df, expectations.learn_expectations(train_df, CONTRACT)
    )
    assert collect_rows(result, "column_name", "kind", "violation_count") == [
        ("connection_id", "allowed_values", 1),
        ("connection_id", "not_null", 1),
        ("note", "not_null", 3),
        ("pkid", "not_null", 1),
        ("quantity", "not_null", 1),
        ("quantity", "range", 1),
        ("synced_at", "not_null", 0),
    ]
    assert expectations.check_expectations(
        test_df, expectations.learn_expectations(orders(spark), CONTRACT)
    ).isEmpty()


@pytest.mark.usefixtures("at_scale")
def test_weekly_distribution_drift_matches_ks_statistic(spark):
    rng = random.Random(2)
    values_by_week = {
        week: [rng.randint(-50, 200 + 40 * week) for _ in range(200 + week)]
        for week in (0, 1, 3)
    }
    rows = [
        (date(2026, 3, 8) + timedelta(weeks=week), x)
        for week, values in values_by_week.items()
        for x in (*values, None)
    ]
    drift_df = drift.compute_weekly_distribution_drift(
        make_df(spark, "metric_date date, x int", rows), ["x"]
    )
    previous = np.array(values_by_week[0])
    current = np.array(values_by_week[1])
    ks_statistic = max(
        abs((current <= x).mean() - (previous <= x).mean()) for x in range(-50, 241)
    )
    assert collect_rows(drift_df) == [
        ("x", date(2026, 3, 9), 201, 200, pytest.approx(ks_statistic))
    ]


def test_day_without_rows_triggers_row_count_and_staleness_drift(spark):
    df = orders(
        spark,
        *(order(synced_at=timestamp_string_at(1440 * day + 1430)) for day in (0, 1, 3)),
    )
    drift_df = drift.detect_metric_drift(
        drift.compute_daily_metrics(
            marts.with_metric_date(df, "synced_at"), "synced_at", {}
        )
    )
    assert collect_rows(drift_df.filter("is_sudden")) == [
        (date(2026, 3, 10), "row_count", 0.0, 1.0, True),
        (date(2026, 3, 10), "staleness_minutes", 1450.0, 10.0, True),
    ]


def test_profiles_return_metric_rows_for_empty_source(spark, export_folder):
    empty_df = Export(spark, export_folder).orders.filter("pkid = 'no such value'")
    profile = order_profile.build_full_profile(empty_df)
    assert (
        set(collect_values(profile, "number_value")) == {None, 0.0}
        and profile.count() == 49
    )
    assert {row[1:] for row in collect_rows(profiling.profile_columns(empty_df))} == {
        (0, 0, 0, 0, 0)
    }
    assert collect_rows(keys.candidate_keys(empty_df, [["pkid"]])) == [
        ("pkid", 0, 0, 0, 0, True)
    ]
    assert keys.find_minimal_near_keys(
        empty_df, ["pkid", "order_sn"], Fraction(1)
    ).isEmpty()
