"""Tests for the built-in jobs on the test tables, using reference SQL or output invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tests.comparison import assert_matches_sql
from tests.samples import collect_rows
from tidegate.llm import queries
from tidegate.llm.chat_format import DEFAULT_TEMPLATE
from tidegate.llm.sql import get_statement


@pytest.mark.parametrize(
    "job", [queries.url_verdicts, queries.exact_copies, queries.similarity_components]
)
def test_job_matches_reference_sql(spark, export_folder, job):
    assert_matches_sql(
        job(spark, export_folder), get_statement(job.__name__), export_folder
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.document_shards,
        queries.benchmark_contamination,
        queries.texts_without_repeats,
    ],
)
def test_job_returns_one_row_per_document(spark, export_folder, job):
    docs = queries.read_table(spark, export_folder, "documents")
    assert collect_rows(job(spark, export_folder), "doc_id") == collect_rows(
        docs, "doc_id"
    )


def test_histogram_counts_every_document(spark, export_folder):
    counts = collect_rows(
        queries.token_length_histogram(spark, export_folder), "documents"
    )
    docs = queries.read_table(spark, export_folder, "documents")
    assert sum(count for (count,) in counts) == docs.count()


def test_formatted_conversations_round_trip(spark, export_folder):
    formatted_df = queries.build_formatted_conversations(spark, export_folder)
    turns_df = formatted_df.select(
        "conv_id", posexplode(DEFAULT_TEMPLATE.read_turns(col("formatted")))
    )
    input_df = queries.read_table(spark, export_folder, "conversations")
    assert collect_rows(turns_df, "conv_id", "pos", "col.*") == collect_rows(input_df)


def test_mix_matches_corpus_size_and_source_targets(spark, export_folder):
    mix_df = queries.build_source_mix(spark, export_folder)
    source_totals = collect_rows(
        mix_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    texts = collect_rows(queries.read_table(spark, export_folder, "documents"), "text")
    total_words = sum(len((text or "").encode().split()) for (text,) in texts)
    assert sum(size for _, size, _, _ in source_totals) == total_words
    assert sum(target for _, _, target, _ in source_totals) == pytest.approx(
        total_words
    )
    assert all(
        abs(sampled_words - target) <= 0.5
        for _, _, target, sampled_words in source_totals
    )
