"""End-to-end pipeline tests on synthetic documents, with one targeted case per stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    in_order,
    collect_retained_rows,
    edge_case_rows,
    generate_words,
    replace_words,
    text,
)
from tests.llm.test_toxicity import make_toxic_text
from tests.samples import make_df
from tidegate.llm.sharding import SHARD_COLUMNS

CLEAN_ROWS = [
    (doc_id, text(doc_id, 200), f"source {doc_id % 3}") for doc_id in range(100)
]
TOXIC_ROWS = [(doc_id, make_toxic_text(doc_id, 100)) for doc_id in range(100, 130)]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1] + "\n"),
    (201, " ".join(replace_words(generate_words(1, 200), [50, 150]))),
]
CONTAMINATED_ROWS = [
    (300, f"{text('before', 80)} {text('item', 20)} {text('after', 80)}")
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 125)]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(1, text("item", 20))])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(spark, folder):
    rows = [
        *CLEAN_ROWS,
        *TOXIC_ROWS,
        *DUPLICATE_ROWS,
        *CONTAMINATED_ROWS,
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    snapshots = [Counter(row[:2] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_df = docs
        docs = spark.read.parquet(f"{folder}/{name}")
        snapshots.append(Counter(collect_retained_rows(docs, input_df)))
        assert docs.columns[len(input_df.columns) :] == (
            SHARD_COLUMNS if name == "sharding" else []
        )

    removed_by_stage = [
        in_order((snapshots[i] - snapshots[i + 1]).elements()) for i in range(3)
    ]
    assert removed_by_stage == [
        TOXIC_ROWS,
        [*DUPLICATE_ROWS, edge_case_rows()[4][:2]],
        CONTAMINATED_ROWS,
    ]
    clean, mixed, sharded = snapshots[3:]
    assert set(mixed) < set(clean) and max(mixed.values()) == 3
    assert sharded == mixed


def test_empty_corpus_produces_no_shards(spark, folder):
    docs = documents(spark, [])
    docs.write.parquet(f"{folder}/documents.parquet")
    assert (
        collect_retained_rows(corpus_pipeline.run_pipeline(spark, folder), docs) == []
    )
