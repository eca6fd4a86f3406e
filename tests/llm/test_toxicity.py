"""Tests maximal segments against a brute-force reference and model accuracy on held-out labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    in_order,
    collect_retained_rows,
    edge_case_rows,
    generate_words,
    text,
)
from tests.samples import make_df, collect_rows
from tidegate.llm import queries, toxicity
from tidegate.llm.lexicon import find_maximal_segments

# Synthetic placeholders for toxic terms.
INSULTS = ["grolk", "snarf", "blorgish", "blorgoid", "blorgful"]


def make_toxic_text(seed: int, length: int) -> str:
    rng = random.Random(seed)
    words = generate_words(seed, length)
    for index in rng.sample(range(length), 4):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n, 80) if n % 5 == 0 else text(n, 80)) for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (5, 0),
        (6, None),
        (None, 1),
        (901, 1),
    ]
    return toxicity.fit_toxicity(
        documents(spark, [*rows, *edge_case_rows()]), make_labels_df(spark, labels)
    )


def test_maximal_segments_match_recursive_reference():
    def find_expected_segments(
        scores: list[float], start: int, end: int
    ) -> list[tuple]:
        spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        score, a, b = max(
            [(sum(scores[a:b]), a, b) for a, b in spans], default=(0, 0, 0)
        )
        if score <= 0:
            return []
        best_segment = (a, b, pytest.approx(score))
        return [
            *find_expected_segments(scores, start, a),
            best_segment,
            *find_expected_segments(scores, b, end),
        ]

    rng = random.Random(10)
    for _ in range(300):
        gains = {
            index: 1 + 3 * rng.random() for index in range(25) if rng.random() < 0.35
        }
        scores = [gains.get(index, 0) - 1 for index in range(25)]
        assert find_maximal_segments(gains.items(), 1) == find_expected_segments(
            scores, 0, 25
        )


def test_detects_short_toxic_passages_in_long_document(spark, model):
    toxic_passage = "Grolk, SNARF blorgness!"
    long_text = (
        f"{text('a', 20_000)} {toxic_passage} {text('b', 20_000)} {toxic_passage}"
    )
    docs = documents(spark, [(1, long_text), (2, text("c", 40_000))])
    toxic, clean = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert (toxic.predicted, clean.predicted, clean.passages) == (1, 0, [])
    assert [(passage.start, passage.end) for passage in toxic.passages] == [
        (20_000, 20_003),
        (40_003, 40_006),
    ]


def test_scores_and_filters_edge_case_rows(spark, model):
    toxic_rows = [
        (905, make_toxic_text(1001, 50)),
        (None, make_toxic_text(1002, 50)),
        (7, "grolk " * 100_000),
    ]
    docs = documents(spark, [*edge_case_rows(), *toxic_rows])
    scored_rows = collect_rows(
        toxicity.score_toxicity(docs, model), "doc_id", "predicted", "score"
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, predicted, score in scored_rows
    )
    assert [doc_id for doc_id, predicted, _ in scored_rows if predicted] == [
        None,
        7,
        905,
    ]
    filtered_df = toxicity.drop_toxic(docs, model)
    assert collect_retained_rows(filtered_df, docs) == in_order(
        row[:2] for row in edge_case_rows()
    )
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_predicts_non_toxic_when_training_class_is_missing(spark, marks):
    docs = documents(spark, [(1, make_toxic_text(1, 9)), (2, text(2, 9))])
    model = toxicity.fit_toxicity(docs, make_labels_df(spark, marks))
    assert collect_rows(toxicity.score_toxicity(docs, model)) == [
        (1, 0, 0, []),
        (2, 0, 0, []),
    ]


@pytest.mark.parametrize(("toxic", "expected"), [(4, 0.1), (30, 0.25)])
def test_class_prior_alone_scores_below_threshold(spark, toxic, expected):
    docs = documents(spark, [(doc_id, f"word {doc_id}") for doc_id in range(40)])
    model = toxicity.fit_toxicity(
        docs, make_labels_df(spark, [(n, int(n < toxic)) for n in range(40)])
    )
    [(score,)] = set(collect_rows(toxicity.score_toxicity(docs, model), "score"))
    assert score == pytest.approx(expected, abs=0.02)


def test_precision_and_recall_on_held_out_labels(spark, data_folder):
    data_dir = f"{data_folder}/sf0.1"
    held_out_df = queries.compute_toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labeled_df.agg(
        F.sum(col("predicted") * col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )
