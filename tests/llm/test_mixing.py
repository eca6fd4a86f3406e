"""Tests for source mixing: target allocation, schedule balance and per-document sampling."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    documents,
    collect_retained_rows,
    edge_case_rows,
    get_query_plan,
)
from tests.samples import collect_rows
from tidegate.llm import mixing
from tidegate.session import write_scratch

# Source "a" has 6000 words, "b" 2400, "c" 100 and the null source 500.
SOURCE_SPECS = [("a", 100, 60), ("b", 30, 80), ("c", 4, 25), (None, 1, 500)]
ROWS = [
    (
        1000 * source_idx + doc_idx,
        " ".join(f"{source_idx}-{doc_idx}-{pos}" for pos in range(num_words)),
        source,
    )
    for source_idx, (source, num_docs, num_words) in enumerate(SOURCE_SPECS)
    for doc_idx in range(num_docs)
]
WEIGHTS = {"a": 1, "b": 2, "c": 3, None: 1}
TARGETS = {"a": 2400, "b": 4800, "c": 300, None: 1500}


def test_redistributes_excess_budget_within_caps():
    assert mixing.allocate_capped_budget(
        Fraction(100), [1, 2, 3, 0], [99, 33, 12, 9]
    ) == [55, 33, 12, 0]
    assert mixing.allocate_capped_budget(Fraction(100), [1, 1], [0, 30]) == [0, 30]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("counts", [[700, 0, 200, 99, 1], [1], [1, 1], [4, 2]])
def test_every_schedule_prefix_approximates_source_weights(spark, counts):
    schedule = collect_rows(mixing.build_source_schedule(spark, counts))
    running_counts = Counter()
    for pos, (slot, source, block) in enumerate(schedule):
        assert (slot, block) == (pos, running_counts[source])
        running_counts[source] += 1
        expected_counts = [count * (pos + 1) / sum(counts) for count in counts]
        assert all(
            abs(running_counts[i] - expected) < 4
            for i, expected in enumerate(expected_counts)
        )
    assert [running_counts[i] for i in range(len(counts))] == counts


@pytest.mark.usefixtures("at_scale")
def test_meets_source_targets_with_fixed_size_blocks(spark):
    docs = documents(spark, ROWS)
    mix = mixing.mix_sources(docs, WEIGHTS, block_words=64)
    words_by_source = Counter()
    words_by_doc = Counter()
    report = collect_rows(mix.taken(), "doc_id", "source", "size", "target", "taken")
    for _, source, size, target, sampled_words in report:
        assert target == TARGETS[source] and sampled_words <= 3 * size
        words_by_source[source] += sampled_words
    assert words_by_source == TARGETS

    blocks = collect_rows(mix.blocks())
    assert [slot for slot, _, _ in blocks] == list(range(len(blocks)))
    partial_block_sources = [
        source for _, source, texts in blocks if len(" ".join(texts).split()) != 64
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    for _, _, texts in blocks:
        for word in " ".join(texts).split():
            source_idx, doc_idx, _ = map(int, word.split("-"))
            words_by_doc[1000 * source_idx + doc_idx] += 1
    assert [words_by_doc[row[0]] for row in report] == [row[-1] for row in report]

    copies_by_doc = Counter(
        doc_id for doc_id, _ in collect_retained_rows(mix.documents(), docs)
    )
    assert [copies_by_doc[row[0]] * row[2] for row in report] == [
        row[-1] for row in report
    ]


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_pieces(docs, seed: int) -> list[tuple]:
        mix = mixing.mix_sources(docs, WEIGHTS, block_words=64, seed=seed)
        return collect_rows(mix.pieces, "slot", "offset", "doc_id", "first_word")

    docs = documents(spark, ROWS)
    assert (
        collect_pieces(docs.repartition(7), 0)
        == collect_pieces(docs.coalesce(1), 0)
        != collect_pieces(docs, 1)
    )


def test_whole_documents_are_mixed_without_a_shuffle(spark, capsys):
    docs = write_scratch(documents(spark, ROWS))
    plan = get_query_plan(mixing.mix_sources(docs, WEIGHTS).documents(), capsys)
    assert "Exchange" not in plan.split() and "Python" not in plan


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("words", "expected"), [(3614, 361), (13_505, 1351)])
def test_handles_target_cutoff_within_duplicate_rows(spark, words, expected):
    docs = documents(spark, [(None, "a b c d e f g h i j", None)] * 900)
    mix = mixing.mix_sources(docs, {None: 1}, words / 9000, block_words=64)
    partition_counts = collect_rows(
        mix.documents().groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in partition_counts) == expected and max(
        partition_counts
    ) < (expected / 2,)
    assert (
        sum(
            len(" ".join(texts).split())
            for (texts,) in collect_rows(mix.blocks(), "texts")
        )
        == words
    )


def test_counts_words_and_samples_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    mix = mixing.mix_sources(docs, lambda sources: [1] * len(sources), budget_share=5)
    assert collect_rows(mix.taken(), "doc_id", "size", "taken") == [
        (None, 60, 180),
        *((doc_id, 0, 0) for doc_id in (901, 902, 903)),
        (904, 150_000, 450_000),
        *[(905, 60, 180)] * 3,
    ]
    non_blank_rows = [row[:2] for row in edge_case_rows()[3:]]
    assert Counter(collect_retained_rows(mix.documents(), docs)) == Counter(
        non_blank_rows * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = mixing.mix_sources(docs, {"web": 1})
    assert collect_rows(mix.taken(), "target", "taken") == [(0, 0)] * len(rows)
    assert collect_retained_rows(mix.documents(), docs) == []
