"""Split documents into size-limited shards using extendible hashing.

Documents are bucketed by the leading bits of their hash. A bucket is split on one more bit only when
it exceeds the limit, so the other shards keep their documents as the corpus grows. The directory is
computed from byte counts per hash prefix, and the texts are shuffled once.

A document's size is the UTF-8 byte length of its text, 0 for null. Its hash covers id and text,
including nulls. Duplicate rows share a hash and cannot be split, so if they exceed the limit they go
to overflow shards of the same bucket. Only a single-document shard can exceed the limit.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tidegate.llm.documents import ROW_COLUMN
from tidegate.llm.ranges import build_range_lookup
from tidegate.operators.ordering import assign_row_numbers
from tidegate.session import get_shuffle_partitions, temporary_table, write_scratch

MAX_SHARD_BYTES = 64 << 20
HASH_BITS = 63
MAX_BUCKETS = 1 << 22
SHARD_COLUMNS = ["shard_id", "hash_prefix", "hash_depth", "n_bytes"]


@dataclass(frozen=True)
class HashBucket:
    """A bucket of documents whose hashes start with the ``hash_depth`` bits of ``hash_prefix``."""

    hash_prefix: int
    hash_depth: int
    documents: int
    bytes: int
    per_shard: int

    @property
    def start(self) -> int:
        return self.hash_prefix << (HASH_BITS - self.hash_depth)

    @property
    def shards(self) -> int:
        return -(-self.documents // self.per_shard)


def build_bucket_directory(
    docs_df: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> list[HashBucket]:
    """Return the non-empty buckets in hash order. Raise if over ``MAX_BUCKETS`` are needed."""
    if max_bytes < 1:
        raise ValueError("the byte limit must be positive")
    buckets: list[HashBucket] = []
    oversized, depth = [0], 0
    with temporary_table(docs_df.select(*_hash_and_size_columns(seed))) as sizes_df:
        while oversized:
            # With few oversized buckets, collect stats many bits deeper to reduce the number of passes.
            next_depth = min(
                HASH_BITS, depth + max(2, 13 - len(oversized).bit_length())
            )
            prefix_stats = _collect_prefix_stats(sizes_df, oversized, depth, next_depth)
            finalized, oversized = _split_buckets(
                oversized, depth, prefix_stats, next_depth, max_bytes
            )
            buckets, depth = buckets + finalized, next_depth
            if len(buckets) + 2 * len(oversized) > MAX_BUCKETS:
                raise ValueError(
                    f"over {MAX_BUCKETS} buckets are needed; raise the byte limit"
                )
    return sorted(buckets, key=attrgetter("start"))


def assign_shards(
    docs_df: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add ``SHARD_COLUMNS`` to every row, replacing any existing columns with those names.

    Shards are numbered consecutively from 0, in hash prefix order.
    """
    return _flatten_rows(
        _assign_shards_from_buckets(
            docs_df, build_bucket_directory(docs_df, max_bytes, seed), seed
        )
    )


def write_shards(
    docs_df: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Write one Parquet file per shard, sorted by hash, and return the written rows.

    ``path`` must not exist. Each shard gets a ``shard_id=<n>`` partition directory; an empty input
    produces none. The ``_directory`` table of buckets is written last.
    """
    spark = docs_df.sparkSession
    buckets = build_bucket_directory(docs_df, max_bytes, seed)
    num_partitions = max(
        1, min(sum(bucket.shards for bucket in buckets), get_shuffle_partitions(spark))
    )
    sharded_df = _flatten_rows(
        _assign_shards_from_buckets(docs_df, buckets, seed)
        .repartitionById(num_partitions, (col("shard_id") % num_partitions).cast("int"))
        .sortWithinPartitions("shard_id", "hash")
    )
    sharded_df.write.partitionBy("shard_id").parquet(path)
    _create_directory_df(spark, buckets).write.parquet(f"{path}/_directory")
    return (
        spark.read.schema(sharded_df.schema)
        .parquet(path)
        .to(sharded_df.schema.toNullable())
    )


def _hash_and_size_columns(seed: int) -> list[Column]:
    return [
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1).alias("hash"),
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
    ]


def _collect_prefix_stats(
    sizes_df: DataFrame, prefixes: list[int], depth: int, stats_depth: int
) -> list[Row]:
    """Collect document and byte counts per ``stats_depth``-bit prefix under ``prefixes``, in hash order."""
    prefixes_df = sizes_df.sparkSession.createDataFrame(pa.table({"prefix": prefixes}))
    matched_df = sizes_df.join(
        broadcast(prefixes_df), shiftright("hash", HASH_BITS - depth) == col("prefix")
    )
    stats_df = matched_df.groupBy(shiftright("hash", HASH_BITS - stats_depth)).agg(
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
        count("*").alias("documents"),
        F.sum("n_bytes").alias("bytes"),
        F.max("n_bytes").alias("longest"),
    )
    return sorted(stats_df.collect(), key=attrgetter("least"))


def _split_buckets(
    prefixes: list[int],
    depth: int,
    prefix_stats: list[Row],
    stats_depth: int,
    max_bytes: int,
) -> tuple[list[HashBucket], list[int]]:
    """Split buckets bit by bit up to ``stats_depth``; return final buckets and oversized prefixes."""
    min_hashes = [row.least for row in prefix_stats]
    cumulative_docs = [0, *accumulate(row.documents for row in prefix_stats)]
    cumulative_bytes = [0, *accumulate(row.bytes for row in prefix_stats)]
    finalized = []
    oversized = []
    pending = [(prefix, depth) for prefix in prefixes]
    while pending:
        prefix, bits = pending.pop()
        start = bisect_left(min_hashes, prefix << (HASH_BITS - bits))
        end = bisect_left(min_hashes, (prefix + 1) << (HASH_BITS - bits))
        num_docs = cumulative_docs[end] - cumulative_docs[start]
        num_bytes = cumulative_bytes[end] - cumulative_bytes[start]
        if num_docs == 0:
            continue
        if num_bytes <= max_bytes:
            finalized.append(
                HashBucket(prefix, bits, num_docs, num_bytes, per_shard=num_docs)
            )
        elif prefix_stats[start].least == prefix_stats[end - 1].greatest:
            docs_per_shard = max(1, max_bytes // prefix_stats[start].longest)
            finalized.append(
                HashBucket(prefix, bits, num_docs, num_bytes, docs_per_shard)
            )
        elif bits == stats_depth:
            oversized.append(prefix)
        else:
            pending += [(2 * prefix, bits + 1), (2 * prefix + 1, bits + 1)]
    return finalized, oversized


def _create_directory_df(spark: SparkSession, buckets: list[HashBucket]) -> DataFrame:
    columns = {
        name: [getattr(bucket, name) for bucket in buckets]
        for name in (
            "hash_prefix",
            "hash_depth",
            "documents",
            "bytes",
            "shards",
            "per_shard",
        )
    }
    columns["bucket"] = range(len(buckets))
    columns["first_shard"] = [0, *accumulate(columns["shards"])][:-1]
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )


def _assign_shards_from_buckets(
    docs_df: DataFrame, buckets: list[HashBucket], seed: int
) -> DataFrame:
    # All directory entries under a bucket's prefix map to it, so the lookup needs only the first.
    lookup_bucket = build_range_lookup(
        docs_df.sparkSession, [bucket.start for bucket in buckets]
    )
    bucketed_df = (
        docs_df.drop(*SHARD_COLUMNS)
        .select(struct("*").alias(ROW_COLUMN), *_hash_and_size_columns(seed))
        .withColumn("bucket", lookup_bucket("hash"))
        .join(broadcast(_create_directory_df(docs_df.sparkSession, buckets)), "bucket")
        .withColumnRenamed("first_shard", "shard_id")
    )
    if all(bucket.shards == 1 for bucket in buckets):
        return bucketed_df
    has_overflow = col("shards") > 1
    duplicates_df = bucketed_df.filter(has_overflow).withColumn(
        "copy", monotonically_increasing_id()
    )
    numbered_df = assign_row_numbers(
        write_scratch(duplicates_df),
        ["bucket"],
        ["copy"],
        "nth",
        bucketed_df.columns[1:],
    )
    overflow_df = numbered_df.withColumn(
        "shard_id", expr("shard_id + (nth - 1) div per_shard")
    )
    return bucketed_df.filter(~has_overflow).unionByName(overflow_df.drop("nth"))


def _flatten_rows(df: DataFrame) -> DataFrame:
    return df.select(f"{ROW_COLUMN}.*", *SHARD_COLUMNS)
