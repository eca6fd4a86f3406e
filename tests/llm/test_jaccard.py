"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    in_order,
    collect_retained_rows,
    edge_case_rows,
    get_query_plan,
    generate_words,
    replace_words,
    text,
)
from tests.samples import collect_rows
from tidegate.llm import jaccard
from tidegate.llm.shingles import Similarity, build_bitmap


def make_near_duplicate_rows() -> list[tuple]:
    """Build groups of documents with similarities above and below the threshold.

    Includes a large cluster, a transitive chain spanning size bands, and short texts.
    """
    rng, texts = random.Random(3), []
    for group_id, (length, group_size) in enumerate(
        [(12, 6), (40, 8), (150, 60), (700, 8)]
    ):
        for i in range(group_size):
            positions = rng.sample(range(length), rng.randint(0, 1 + length // 60))
            words = replace_words(generate_words(group_id, length), positions, i % 5)
            texts.append(" ".join(words[: length - rng.randint(0, length // 10)]))
    texts += [
        " ".join(generate_words("chain", round(30 * 1.09**step))) for step in range(25)
    ]
    texts += [f"{text('shared', 80)} {text(seed, 30)}" for seed in range(100, 110)]
    texts += [
        "one",
        "ONE",
        "one two",
        "One\n two",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a a",
    ]
    doc_ids = rng.sample(range(-50, 800), len(texts))
    return [*zip(doc_ids, texts, strict=True), *edge_case_rows()]


def brute_force_components(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple[int, int, set]]:
    """Return each row's shingle count, degree and the row indices of its connected component."""
    shingle_sets = []
    for row in rows:
        tokens = (row[1] or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else []
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    adjacency = [
        {
            i
            for i, right in enumerate(shingle_sets)
            if right is not left and len(left) <= 2 * len(right) <= 4 * len(left)
            if left and len(left & right) >= Fraction(threshold) * len(left | right)
        }
        for left in shingle_sets
    ]
    components = [{i} for i in range(len(rows))]
    for i, neighbors in enumerate(adjacency):
        merged = components[i].union(*(components[neighbor] for neighbor in neighbors))
        for member in merged:
            components[member] = merged
    return list(
        zip(map(len, shingle_sets), map(len, adjacency), components, strict=True)
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("words", "threshold"), [(3, "0.9"), (1, "0.6")])
def test_edge_counts_and_components_match_brute_force(
    spark, monkeypatch, words, threshold
):
    monkeypatch.setattr(jaccard, "BITMAPS_PER_CHUNK", 16)
    monkeypatch.setattr(jaccard, "SETS_PER_CHUNK", 7)
    rows = make_near_duplicate_rows()
    expected = []
    for row, (num_shingles, degree, members) in zip(
        rows, brute_force_components(rows, words, threshold), strict=True
    ):
        doc_ids = {rows[member][0] for member in members} - {None}
        expected.append(
            (row[0], num_shingles, min(doc_ids, default=None), len(members), degree)
        )
    result_df = jaccard.find_near_duplicates(
        documents(spark, rows), Similarity(words, float(threshold))
    )
    assert collect_rows(result_df) == in_order(expected)


def test_keeps_lowest_id_per_component(spark):
    rows = [*make_near_duplicate_rows(), (None, "one two")]
    components = {
        frozenset(members) for _, _, members in brute_force_components(rows, 5, "0.8")
    }
    canonical_indices = (
        min(component, key=lambda i: (rows[i][0] is None, rows[i][0]))
        for component in components
    )
    docs = documents(spark, rows)
    retained_rows = collect_retained_rows(jaccard.drop_near_duplicates(docs), docs)
    assert retained_rows == in_order(rows[i][:2] for i in canonical_indices)


def test_deduplicates_before_shuffle_and_keeps_blank_rows(spark, capsys):
    hot_row = (None, text("hot", 30))
    blank_row = (None, " ")
    docs = documents(spark, [hot_row] * 300 + [blank_row] * 3)
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert "row_number(), 1, Partial" in get_query_plan(deduped_df, capsys)
    assert collect_retained_rows(deduped_df, docs) == [blank_row] * 3 + [hot_row]


def test_large_near_duplicate_cluster_is_fully_connected(spark):
    cluster_rows = [
        (doc_id, f"{text('crowd', 60)} x{doc_id}") for doc_id in range(2500)
    ]
    result_df = jaccard.find_near_duplicates(documents(spark, cluster_rows))
    assert set(
        collect_rows(result_df, "component_id", "component_size", "n_links")
    ) == {(0, 2500, 2499)}


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1])
def test_sets_at_similarity_threshold_share_a_blocking_key(threshold):
    similarity = Similarity(3, threshold)
    rng = np.random.default_rng(4)
    for union_size in [*range(1, 400), *rng.integers(400, 5000, 100).tolist()]:
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        diff_size = (
            union_size + -union_size * similarity.numerator // similarity.denominator
        )
        for num_left_only in {0, diff_size // 2}:
            left = shingles[: union_size - diff_size + num_left_only]
            right = shingles[num_left_only:]
            assert np.intersect1d(
                similarity.block_keys(left), similarity.block_keys(right)
            ).size


def test_bitmap_distance_never_exceeds_set_difference():
    shingles = np.random.default_rng(5).integers(0, 2**64, 1000, np.uint64)
    full_bitmap = np.frombuffer(build_bitmap(shingles), np.uint8)
    for num_removed in (0, 1, 50, 400):
        differing_bits = np.bitwise_count(
            full_bitmap ^ np.frombuffer(build_bitmap(shingles[num_removed:]), np.uint8)
        )
        assert 0.7 * num_removed <= differing_bits.sum() <= num_removed


def test_empty_input_has_no_components(spark):
    assert jaccard.find_near_duplicates(documents(spark, [])).isEmpty()
