"""Tests that content-defined chunking finds all long duplicate spans and removes nothing else."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    in_order,
    collect_retained_rows,
    edge_case_rows,
    generate_words,
    text,
)
from tests.samples import collect_rows
from tidegate.llm import substring_dedup
from tidegate.llm.substring_dedup import DEFAULT_CHUNKING, remove_duplicate_spans
from tidegate.llm.words import TokenizedTexts


def test_gear_hashes_match_rolling_recurrence():
    data = np.random.default_rng(8).integers(0, 256, 500, np.uint8)
    rolling_hash, expected = 0, []
    for offset in range(len(data)):
        [gear] = substring_dedup.compute_gear_hashes(data[offset : offset + 1]).tolist()
        rolling_hash = (2 * rolling_hash + gear) % 2**16
        expected.append(rolling_hash)
    assert substring_dedup.compute_gear_hashes(data).tolist() == expected


def test_chunk_boundaries_depend_only_on_nearby_words():
    def get_boundaries(*texts: str) -> list[int]:
        words = TokenizedTexts([content.encode() for content in texts])
        starts = substring_dedup.find_chunk_boundaries(words, 8)
        return (starts[starts >= words.bounds[-2]] - words.bounds[-2]).tolist()

    original = get_boundaries(text("a", 500))
    assert max(np.diff(original)) <= 8 and 3.5 < np.mean(np.diff(original)) < 5.5
    assert all(
        get_boundaries(text(seed, 30), text("a", 500)) == original for seed in range(20)
    )
    shifted = [
        start - 3 for start in get_boundaries("three new words " + text("a", 500))
    ]
    assert [start for start in shifted if start > 16] == [
        start for start in original if start > 16
    ]


@pytest.mark.usefixtures("at_scale")
def test_detects_all_long_duplicates_and_removes_only_exact_matches(spark):
    rng, texts = random.Random(9), {}
    for pair_id in range(200):
        length = (
            DEFAULT_CHUNKING.certain_words
            if pair_id % 2
            else DEFAULT_CHUNKING.min_words - 1
        )
        words = (
            rng.choices("abcdefgh", k=length)
            if pair_id % 3
            else generate_words(pair_id, length)
        )
        for doc_id in (pair_id, 1000 + pair_id):
            prefix, suffix = (
                generate_words((doc_id, side), rng.choice([0, 3, 40])) for side in "ab"
            )
            texts[doc_id] = " ".join(
                [*prefix, f"a{doc_id}", *words, f"z{doc_id}", *suffix]
            )
    result = remove_duplicate_spans(documents(spark, texts.items()))

    for doc_id, deduped_text, *added_values in collect_rows(
        result, "doc_id", "text", *substring_dedup.ADDED_COLUMNS
    ):
        has_repeats, removed_bytes, spans = added_values
        assert has_repeats == (doc_id >= 1000 and doc_id % 2 == 1) == bool(spans)
        data = texts[doc_id].encode()
        assert removed_bytes == len(data) - len(deduped_text.encode())
        for span in reversed(spans):
            removed_text = data[span["start"] : span["end"]].decode()
            assert len(removed_text.split()) >= DEFAULT_CHUNKING.min_words
            assert f" {removed_text} " in texts[doc_id - 1000]
            data = data[: span["start"]] + data[span["end"] :]
        assert data.decode() == deduped_text


def test_empties_duplicate_documents_and_preserves_edge_case_rows(spark):
    duplicate_text = text("copied", 90)
    duplicate_rows = [(doc_id, duplicate_text) for doc_id in range(1, 60)] + [
        (None, duplicate_text),
        (905, duplicate_text),
    ]
    docs = documents(
        spark,
        [*edge_case_rows(), (0, duplicate_text), *duplicate_rows, (70, "w" * 300_000)],
    )
    result = remove_duplicate_spans(docs.withColumn("removed_bytes", docs.text))
    assert collect_retained_rows(result, docs) == in_order(
        [
            *(row[:2] for row in edge_case_rows()),
            (0, duplicate_text),
            (70, "w" * 300_000),
        ]
        + [(doc_id, "") for doc_id, _ in duplicate_rows]
    )


def test_keeps_first_occurrence_within_document(spark):
    repeated_span = text("refrain", 60)
    docs = documents(
        spark,
        [
            (1, f"{repeated_span} {text('verse', 50)} {repeated_span}"),
            (2, "la " * 50_000),
        ],
    )
    [(_, span_result), (_, word_result)] = collect_rows(
        remove_duplicate_spans(docs), "doc_id", "text"
    )
    assert (
        span_result.startswith(f"{repeated_span} {text('verse', 50)}")
        and span_result.count(repeated_span) == 1
    )
    assert 0 < len(word_result.split()) < DEFAULT_CHUNKING.certain_words


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert collect_retained_rows(remove_duplicate_spans(docs), docs) == []
