"""Exact Jaccard similarity self-join on word shingles, computed in size-banded tiles.

1. Documents with identical shingles are deduplicated into one *set*, so duplicates add no cost.
2. Sets in the same size band that share a block key form a group. Its tiles hold only bitmaps, whose
   bit counts give an upper bound on each overlap. The connected components of the remaining
   candidate pairs are the *blocks*.
3. Text is reread only for sets in a block. The tiles of each block and band apply the same bound
   and then intersect the sorted shingles of the pairs that pass.

No step misses a link (a similar pair), barring 64-bit shingle hash collisions. Counting the links in
a group of near duplicates takes a quadratic number of comparisons, distributed across the cluster.
When only dropping duplicates, a tile skips members it has already connected. Block keys stop being
selective below a threshold of about 0.7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from tidegate.llm import documents, tiles
from tidegate.llm.documents import DOC_KEY_COLUMN, DOC_KEY_TYPE, ROW_COLUMN
from tidegate.llm.packed import find_duplicate_records
from tidegate.llm.shingles import BAND_BITS, Similarity, build_bitmap
from tidegate.operators.joins import salted_join, with_group_aggregates
from tidegate.session import (
    run_concurrently,
    get_shuffle_partitions,
    temporary_table,
    write_scratch,
)

DEFAULT_SIMILARITY = Similarity(words=5, threshold=0.8)
# Number of group members that justifies a separate chunk.
BITMAPS_PER_CHUNK = 2048
SETS_PER_CHUNK = 128

_POSTING_DTYPE = np.dtype([("block_key", np.int64), ("holder", np.int64)])


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, component_size and n_links for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, or null if all its ids are
    null. ``n_links`` is the number of other rows similar to this one, including exact duplicates and
    repeated rows. A text that is null or has no words is never linked.
    """
    rows, clusters = _cluster_documents(docs, similarity, every_link=True)
    cluster_stats = clusters.select(
        "digest", "component_id", "component_size", "n_links"
    )
    return salted_join(
        rows.drop(DOC_KEY_COLUMN), cluster_stats, ["digest"], "left", ["row_id"]
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, preserving all columns.

    Rows without words are singleton components and are always kept.
    """
    rows, clusters = _cluster_documents(docs, similarity, every_link=False)
    members = salted_join(
        rows, clusters.select("digest", "first_key"), ["digest"], row_key=["row_id"]
    )
    keep_flags = write_scratch(
        members.select(
            DOC_KEY_COLUMN, (col(DOC_KEY_COLUMN) == col("first_key")).alias("is_first")
        ).distinct()
    )
    candidates, passthrough = documents.split_by_keys(
        docs, keep_flags, only=documents.has_words()
    )
    deduplicated = documents.deduplicate_by_key(candidates).join(
        keep_flags.filter("NOT is_first"), DOC_KEY_COLUMN, "left_anti"
    )
    return passthrough.union(deduplicated).select(f"{ROW_COLUMN}.*")


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their shingle set digests, and the sets in multi-row components."""
    with temporary_table(_build_sketches(docs, similarity)) as sketches:
        rows_with_ids = sketches.select(
            "doc_id",
            DOC_KEY_COLUMN,
            "size",
            "digest",
            monotonically_increasing_id().alias("row_id"),
        )
        rows, shingle_sets, postings = run_concurrently(
            docs.sparkSession,
            lambda: write_scratch(rows_with_ids),
            lambda: write_scratch(_deduplicate_shingle_sets(sketches)),
            lambda: write_scratch(_find_shared_block_keys(sketches)),
        )
    blocks = tiles.find_components(_find_candidates(shingle_sets, postings, similarity))
    candidates = write_scratch(
        shingle_sets.join(blocks.withColumnRenamed("component", "block"), "node")
    )
    links = write_scratch(_verify_candidates(docs, candidates, similarity, every_link))

    neighbor_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    sets_with_components = shingle_sets.join(
        tiles.find_components(links).join(neighbor_counts, "node"), "node", "left"
    )
    clustered_sets = sets_with_components.filter(
        col("component").isNotNull() | (col("copies") > 1)
    ).select(
        *("digest", "doc_id", DOC_KEY_COLUMN, "copies"),
        coalesce("component", "node").alias("component"),
        (zeroifnull("partners") + col("copies") - 1).alias("n_links"),
    )
    return rows, with_group_aggregates(
        write_scratch(clustered_sets),
        ["component"],
        ["digest"],
        component_id=(F.min, "doc_id"),
        first_key=(F.min, DOC_KEY_COLUMN),
        component_size=(F.sum, "copies"),
    )


def _build_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def build_sketch(shingles: np.ndarray) -> tuple:
        keys = similarity.block_keys(shingles)
        digest = xxhash.xxh3_128_digest(shingles)
        return len(shingles), digest, build_bitmap(shingles), len(keys), keys.tobytes()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = similarity.shingle_sets(
                text.as_py() for text in batch["text"]
            )
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch[DOC_KEY_COLUMN],
                    *map(pa.array, zip(*map(build_sketch, shingle_sets))),
                ],
                names=[
                    "doc_id",
                    DOC_KEY_COLUMN,
                    "size",
                    "digest",
                    "bitmap",
                    "key_count",
                    "block_keys",
                ],
            )

    texts = docs.select(
        col("doc_id").cast("long"), documents.doc_key(), documents.text_bytes()
    )
    return texts.mapInArrow(
        sketch_batches,
        f"doc_id long, {DOC_KEY_COLUMN} {DOC_KEY_TYPE}, size long, digest binary, bitmap binary,"
        " key_count long, block_keys binary",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with a ``node`` id, its first document and its row count."""
    min_exprs = (
        F.min(name).alias(name) for name in ("doc_id", DOC_KEY_COLUMN, "size", "bitmap")
    )
    return (
        sketches.filter(col("size") > 0)
        .groupBy("digest")
        .agg(*min_exprs, count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_shared_block_keys(sketches: DataFrame) -> DataFrame:
    """Return postings for block keys shared by multiple sets. ``holder`` is the set's hashed digest."""

    def iter_postings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for set_hash, packed_keys in zip(
            batch["holder"].to_pylist(), batch["block_keys"], strict=True
        ):
            keys = np.frombuffer(packed_keys.as_buffer(), np.int64)
            records = np.empty(len(keys), _POSTING_DTYPE)
            records["block_key"], records["holder"] = keys, set_hash
            yield records

    [posting_count] = sketches.agg(zeroifnull(F.sum("key_count"))).first()
    keys_by_set = sketches.select(xxhash64("digest").alias("holder"), "block_keys")
    return find_duplicate_records(
        keys_by_set,
        iter_postings,
        _POSTING_DTYPE,
        ["block_key"],
        posting_count,
        with_first=True,
    )


def _find_candidates(
    shingle_sets: DataFrame, postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find candidate links between sets that share a block key, comparing only their bitmaps."""
    # Two long near duplicates share hundreds of keys, so keep one key per distinct group of sets.
    group_signature = struct(
        count("*").alias("count"),
        F.min("holder"),
        F.sum(col("holder").cast("decimal(20,0)")),
    )
    bitmap_bytes = similarity.band_end(col("block_key").bitwiseAND(BAND_BITS)) / 2
    num_partitions = get_shuffle_partitions(shingle_sets.sparkSession)
    num_chunks = tiles.chunk_count(
        col("holders.count"), bitmap_bytes, BITMAPS_PER_CHUNK, num_partitions
    )
    groups = (
        postings.groupBy("block_key")
        .agg(group_signature.alias("holders"))
        .groupBy("holders")
        .agg(F.min("block_key").alias("block_key"))
        .select("block_key", num_chunks)
    )
    # Both sides are shuffled only for this join, which lets Spark split skewed partitions.
    members = postings.join(groups, "block_key").repartition("holder").distinct()
    member_bitmaps = members.join(
        shingle_sets, col("holder") == xxhash64("digest")
    ).withColumns(
        {
            "group": col("block_key"),
            "visits": lit(False),
            "shingles": lit(None).cast("binary"),
        }
    )
    return tiles.compare_in_tiles(member_bitmaps, similarity, every_link=False)


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    """Link the sets in each block by exact Jaccard similarity. Each pair is compared in only one tile."""

    @arrow_udf("binary")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingle_sets(text.as_py() for text in texts)
        return pa.array((shingles.tobytes() for shingles in shingle_sets), pa.binary())

    band_members = candidates.select(
        DOC_KEY_COLUMN,
        "block",
        posexplode(similarity.bands(col("size"))).alias("visit", "band"),
    )
    with_counts = with_group_aggregates(
        band_members, ["block", "band"], [DOC_KEY_COLUMN], members=(F.sum, lit(1))
    )
    set_bytes = 8 * similarity.band_end(col("band"))
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    group_assignments = with_counts.select(
        DOC_KEY_COLUMN,
        concat_ws("/", "block", "band").alias("group"),
        (col("visit") > 0).alias("visits"),
        tiles.chunk_count(col("members"), set_bytes, SETS_PER_CHUNK, num_partitions),
    )
    texts = documents.join_documents(docs.select("doc_id", "text"), candidates)
    shingle_sets = texts.withColumn(
        "shingles", compute_shingles(col(f"{ROW_COLUMN}.text").cast("binary"))
    ).drop(ROW_COLUMN)
    return tiles.compare_in_tiles(
        shingle_sets.join(group_assignments, DOC_KEY_COLUMN), similarity, every_link
    )
