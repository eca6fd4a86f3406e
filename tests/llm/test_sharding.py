"""Tests that sharding preserves every row, respects the size limit and only splits when needed."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    in_order,
    collect_retained_rows,
    edge_case_rows,
    text,
)
from tests.samples import collect_rows
from tidegate.llm import sharding

MAX_SHARD_BYTES = 3000
REGULAR_ROWS = [(doc_id, text(doc_id, 5 + doc_id % 40)) for doc_id in range(300)]


def test_write_shards_preserves_rows_and_respects_size_limit(spark, tmp_path):
    rows = [*REGULAR_ROWS, *edge_case_rows(), *[(700, "é" * 200)] * 30]
    docs = documents(spark, rows)
    written_df = sharding.write_shards(
        docs.withColumn("shard_id", docs.text), f"{tmp_path}/s", MAX_SHARD_BYTES
    )
    assert collect_retained_rows(written_df, docs) == in_order(row[:2] for row in rows)

    shards = defaultdict(list)
    for shard_id, content, size in collect_rows(
        written_df, "shard_id", "text", "n_bytes"
    ):
        assert size == len((content or "").encode())
        shards[shard_id].append(size)
    assert list(shards) == list(range(len(shards)))
    assert all(
        sum(sizes) <= MAX_SHARD_BYTES or len(sizes) == 1 for sizes in shards.values()
    )
    assert len(list(tmp_path.glob("s/shard_id=*/*.parquet"))) == len(shards)
    directory = collect_rows(
        spark.read.parquet(f"{tmp_path}/s/_directory"), "shards", "documents"
    )
    assert [sum(column) for column in zip(*directory, strict=True)] == [
        len(shards),
        len(rows),
    ]


def test_only_oversized_buckets_split(spark):
    buckets = sharding.build_bucket_directory(
        documents(spark, REGULAR_ROWS), MAX_SHARD_BYTES
    )
    sizes = Counter()
    for bucket in buckets:
        for shift in range(bucket.hash_depth + 1):
            sizes[
                bucket.hash_prefix >> shift, bucket.hash_depth - shift
            ] += bucket.bytes
    leaves = {(bucket.hash_prefix, bucket.hash_depth) for bucket in buckets}
    assert {
        prefix for prefix, size in sizes.items() if size <= MAX_SHARD_BYTES
    } == leaves
    assert len({depth for _, depth in leaves}) > 1


def test_adding_rows_only_moves_documents_to_descendant_buckets(spark):
    before, after = (
        collect_rows(
            sharding.assign_shards(documents(spark, rows), MAX_SHARD_BYTES),
            *("doc_id", "hash_prefix", "hash_depth"),
        )
        for rows in (REGULAR_ROWS[:250], REGULAR_ROWS)
    )
    depth_deltas = [new[2] - old[2] for old, new in zip(before, after, strict=False)]
    assert all(
        new[1] >> delta == old[1]
        for old, new, delta in zip(before, after, depth_deltas)
    )
    assert min(depth_deltas) == 0 < max(depth_deltas)


def test_empty_input_produces_no_shards(spark, tmp_path):
    docs = documents(spark, [])
    assert (
        collect_retained_rows(sharding.write_shards(docs, f"{tmp_path}/s"), docs) == []
    )


def test_bucket_directory_raises_when_max_buckets_exceeded(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_BUCKETS", 8)
    with pytest.raises(ValueError, match="raise the byte limit"):
        sharding.build_bucket_directory(documents(spark, REGULAR_ROWS), MAX_SHARD_BYTES)
