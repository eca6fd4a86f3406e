"""Tests token counts against reference tokenizers and length statistics against plain Python."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql.functions import col, lit, repeat, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import documents, in_order, edge_case_rows
from tests.samples import make_df, collect_rows, collect_values
from tidegate.llm import token_counts

ROWS = [
    *edge_case_rows(),
    (1, "It's <|endoftext|> </s>  twice \n\n 12"),
    (2, "a" + " " * 9000 + "b"),
]


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_counts_match_tokenizer_for_both_vocabulary_formats(spark, name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    counts = token_counts.count_tokens(
        documents(spark, ROWS), get_vocabulary_path(name)
    )
    assert collect_rows(counts) == in_order(
        (row[0], len(tokenizer.encode(row[1] or "", add_special_tokens=False)))
        for row in ROWS
    )


def test_counts_match_sentencepiece(spark):
    path = get_vocabulary_path("piece_bpe_32k.model")
    encode = SentencePieceProcessor(model_file=path).encode
    counts = token_counts.count_tokens(documents(spark, ROWS[4:]), path)
    assert collect_rows(counts) == in_order(
        (row[0], len(encode(row[1]))) for row in ROWS[4:]
    )


def test_handles_long_whitespace_runs_and_invalid_utf8(spark):
    # The second document is deliberately invalid UTF-8.
    text = when(col("id") == 0, repeat(lit(" "), 1_100_000)).otherwise(
        lit(b"\xff").cast("string")
    )
    docs = spark.range(2).select(col("id").alias("doc_id"), text.alias("text"))
    counts = token_counts.count_tokens(
        docs, get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    assert collect_rows(counts) == [(0, 1_100_000), (1, 1)]


@pytest.mark.usefixtures("at_scale")
def test_histogram_truncation_totals_and_quantiles_match_reference(spark):
    rng = random.Random(2)
    lengths = sorted(rng.choice([0, 17, rng.randrange(400)]) for _ in range(1000))
    histogram = token_counts.length_histogram(
        make_df(spark, "n_tokens long", zip(lengths))
    )

    def count_retained(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    assert collect_rows(
        histogram, "n_tokens", "documents", "truncated_tokens", "total_tokens"
    ) == [
        (length, lengths.count(length), count_retained(length), sum(lengths))
        for length in sorted({*lengths})
    ]
    limits = [0, 16, 17, 18, 200, 10**10]
    assert collect_rows(token_counts.truncation_totals(histogram, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    quantiles = [0.001, 0.5, 0.9, 0.9995, 1]
    assert collect_rows(token_counts.length_quantiles(histogram, quantiles)) == [
        (quantile, lengths[math.ceil(quantile * 1000) - 1]) for quantile in quantiles
    ]


def test_length_statistics_handle_empty_input(spark):
    counts = token_counts.count_tokens(
        documents(spark, []), get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    histogram = token_counts.length_histogram(counts)
    assert histogram.isEmpty()
    assert collect_rows(token_counts.truncation_totals(histogram, [8])) == [
        (8, 0, 0, 0)
    ]
    assert collect_values(
        token_counts.length_quantiles(histogram, [0.5]), "n_tokens"
    ) == [None]
