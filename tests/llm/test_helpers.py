"""Tests for shared operator helpers: word hashing, packed shuffles and Bloom filters."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.samples import make_df, collect_rows
from tidegate.llm import bloom, packed
from tidegate.llm.ranges import merge_ranges
from tidegate.llm.words import TokenizedTexts, normalize_text

RECORD_DTYPE = np.dtype([("key", np.int64), ("value", np.int32)])


@settings(max_examples=200)
@given(st.lists(st.text("ab\x00é \t\n\x0b\x0c\r\x1c", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    encoded = [text.encode() for text in texts]
    tokenized = TokenizedTexts(encoded)
    expected = [word for text in encoded for word in text.split()]
    assert tokenized.counts().tolist() == [len(text.split()) for text in encoded]
    for prefix_len in (None, 3):
        prefixes = [word[:prefix_len] for word in expected]
        hashes = tokenized.hashes(prefix_len).tolist()
        assert (
            len(set(prefixes))
            == len(set(hashes))
            == len(set(zip(prefixes, hashes, strict=True)))
        )


def test_long_word_hash_depends_on_chunk_order():
    first = b"a" * 8
    second = b"b" * 8
    third = b"c" * 8
    hashes = TokenizedTexts([first + second + third, first + third + second]).hashes()
    assert hashes[0] != hashes[1]


def test_normalize_text_lowercases_and_strips_punctuation():
    raw_text = "\N{LEFT DOUBLE QUOTATION MARK}Ça, VA\N{EM DASH}b2!\N{NO-BREAK SPACE}x"
    assert normalize_text(raw_text).decode().split() == ["ça", "va", "b2", "x"]


@pytest.mark.parametrize("with_first", [False, True])
def test_finds_duplicates_across_batches_and_buckets(spark, monkeypatch, with_first):
    monkeypatch.setattr(packed, "BUCKET_RECORDS", 100)
    rng = random.Random(0)
    rows = [
        (rng.choice([7, rng.randint(-600, 600)]), rng.randrange(300))
        for _ in range(2000)
    ]

    def pack_batch(batch):
        return [
            np.array(list(zip(*batch.to_pydict().values(), strict=True)), RECORD_DTYPE)
        ]

    input_df = make_df(spark, "key long, value int", rows).repartition(5)
    duplicates_df = packed.find_duplicate_records(
        input_df, pack_batch, RECORD_DTYPE, ["key"], len(rows), with_first
    )
    values_by_key = defaultdict(set)
    for key, value in rows:
        values_by_key[key].add(value)
    assert set(collect_rows(duplicates_df)) == {
        (key, value)
        for key, values in values_by_key.items()
        for value in values
        if len(values) > 1 and (with_first or value != min(values))
    }


@pytest.mark.parametrize("max_bytes", [bloom.MAX_BYTES, bloom.SEGMENT_BYTES])
def test_bloom_filter_has_no_false_negatives_even_when_folded(spark, max_bytes):
    keys_df = spark.range(20_000).union(spark.range(0, 20_000, 100))
    bloom_filter = bloom.build_filter(
        keys_df, xxhash64("id"), 2, bits_per_key=1024, max_bytes=max_bytes
    )
    assert bloom_filter.bits.value.nbytes == min(max_bytes, 4 * bloom.SEGMENT_BYTES)
    candidate_keys = {
        key
        for (key,) in collect_rows(
            keys_df.filter(bloom_filter.might_contain(xxhash64("id")))
        )
    }
    assert candidate_keys >= set(range(0, 20_000, 100)) and len(candidate_keys) < 220


def test_merges_overlapping_and_adjacent_ranges(spark):
    rows = [
        ("a", 0, 9),
        ("a", 2, 3),
        ("a", 9, 10),
        ("a", 11, 12),
        ("a", 11, 12),
        (None, 1, 2),
    ]
    merged_df = merge_ranges(
        make_df(spark, "name string, start int, end int", rows), ["name"]
    )
    assert collect_rows(merged_df) == [(None, 1, 2), ("a", 0, 10), ("a", 11, 12)]
