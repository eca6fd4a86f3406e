"""Pairwise comparison within arbitrarily large groups, using bounded-size tiles.

Each group is hash-partitioned into chunks, and each pair of chunks forms a tile that any task can
process. A tile emits one row per matched member rather than one row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    xxhash64,
)

from tidegate.llm.packed import rebatch_records
from tidegate.llm.shingles import Similarity
from tidegate.operators.clusters import connected_components

MAX_CHUNK_BYTES = 8 << 20
MAX_CHUNK_MEMBERS = 4096


def chunk_count(
    num_members: Column, member_bytes: Column, target_chunk_size: int, num_tasks: int
) -> Column:
    """Return the number of chunks for a group. Each chunk replicates all of the group's members.

    Uses at least enough chunks to satisfy the size limits. Beyond that, uses one chunk per
    ``target_chunk_size`` members, capped once there are enough tiles to occupy ``num_tasks`` tasks.
    """
    max_chunk_size = greatest(
        least(MAX_CHUNK_BYTES / member_bytes, lit(MAX_CHUNK_MEMBERS)), lit(1)
    )
    target_chunks = least(
        num_members / target_chunk_size, lit(2 * math.sqrt(num_tasks))
    )
    return ceil(greatest(num_members / max_chunk_size, target_chunks)).alias("chunks")


def compare_in_tiles(
    members_df: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    """Link members of each group whose bitmaps, and shingles if present, meet the similarity threshold.

    Expects the columns ``group``, ``chunks``, ``node``, ``visits``, ``copies``, ``size``, ``bitmap``
    and ``shingles``. Pairs where both members have ``visits`` set are skipped. Returns one row per
    tile and matched ``node``, with its minimum connected node in that tile (``least``) and the total
    copies of its matches (``partners``). If ``every_link`` is false, pairs that are already
    connected are neither compared nor counted.
    """
    chunk = col("chunk")
    other_chunk = col("other_chunk")
    replicated_df = members_df.select(
        "*",
        pmod(xxhash64("node"), "chunks").alias("chunk"),
        explode(sequence(lit(0), col("chunks") - 1)).alias("other_chunk"),
    ).select(
        "group",
        (
            least(chunk, other_chunk) * col("chunks") + greatest(chunk, other_chunk)
        ).alias("tile"),
        sign(chunk - other_chunk).cast("int").alias("side"),
        *("node", "visits", "copies", "size", "bitmap", "shingles"),
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        tiles = (list(tile) for _, tile in groupby(rows, itemgetter("group", "tile")))
        tile_links = (
            _link_tile(tile, similarity, every_link) for tile in tiles if len(tile) > 1
        )
        for links in rebatch_records(tile_links):
            yield pa.record_batch(list(links.T), names=["node", "least", "partners"])

    tiles_df = replicated_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "side"
    )
    return tiles_df.mapInArrow(
        compare_partition, "node long, least long, partners long"
    )


def find_components(links_df: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its connected ``component``, identified by its minimum node."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in rebatch_records(
            np.column_stack(batch.columns) for batch in batches
        ):
            nodes, roots = _local_connected_components(edges)
            yield pa.record_batch(
                {"high": nodes[nodes > roots], "low": roots[nodes > roots]}
            )

    edges_df = links_df.filter(col("node") > col("least")).select("node", "least")
    # Merging components within each task first avoids most of the distributed iterations.
    stars_df = connected_components(
        edges_df.repartition("node").mapInArrow(contract_edges, "high long, low long")
    )
    roots_df = stars_df.select("low").distinct().select("low", "low")
    return stars_df.union(roots_df).toDF("node", "component")


def _link_tile(
    tile: list[dict], similarity: Similarity, every_link: bool
) -> np.ndarray:
    sides, nodes, is_probe_only, copies, sizes = (
        np.array([member[name] for member in tile])
        for name in ("side", "node", "visits", "copies", "size")
    )
    width = min(len(member["bitmap"]) for member in tile) // 8
    bitmap_blocks = (
        np.frombuffer(member["bitmap"], np.uint64).reshape(-1, width) for member in tile
    )
    bitmaps = np.array([np.bitwise_xor.reduce(blocks) for blocks in bitmap_blocks])
    right_start = np.searchsorted(sides, 0)

    # Label each member with the rank of the minimum node in its component.
    labels = nodes.argsort().argsort()
    match_counts = np.zeros_like(copies)
    for left in np.flatnonzero(sides[:-1] <= 0):
        start = max(left + 1, right_start)
        should_compare = every_link | (labels[start:] != labels[left])
        candidates = start + np.flatnonzero(
            should_compare & ~(is_probe_only[left] & is_probe_only[start:])
        )
        size_sums = sizes[left] + sizes[candidates]
        hamming_distances = np.bitwise_count(bitmaps[left] ^ bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        max_overlaps = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[left], sizes[candidates]),
        )
        matches = candidates[similarity.links(max_overlaps, size_sums)]
        if len(matches) and tile[left]["shingles"] is not None:
            overlaps = _intersection_sizes(
                tile[left]["shingles"], [tile[i]["shingles"] for i in matches]
            )
            matches = matches[similarity.links(overlaps, sizes[left] + sizes[matches])]
        if len(matches):
            match_counts[left] += copies[matches].sum()
            match_counts[matches] += copies[left]
            is_merged = np.zeros(len(tile), bool)
            is_merged[labels[matches]] = is_merged[labels[left]] = True
            labels[is_merged[labels]] = is_merged.argmax()
    return np.column_stack([nodes, np.sort(nodes)[labels], match_counts])[
        match_counts > 0
    ]


def _intersection_sizes(shingles: bytes, candidates: list[bytes]) -> np.ndarray:
    """Count the shingles shared between one sorted array and each candidate array."""
    query_hashes = np.frombuffer(shingles, np.uint64)
    candidate_hashes = np.frombuffer(b"".join(candidates), np.uint64)
    is_shared = (
        query_hashes.take(np.searchsorted(query_hashes, candidate_hashes), mode="clip")
        == candidate_hashes
    )
    offsets = np.cumsum([0, *(len(candidate) // 8 for candidate in candidates[:-1])])
    return np.add.reduceat(is_shared, offsets, dtype=np.int64)


def _local_connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in ``edges`` and the minimum node of each one's component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, np.maximum(*endpoints.T), np.minimum(*endpoints.T))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return nodes, nodes[roots]
