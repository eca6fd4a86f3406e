"""Bloom filters that are built across the cluster and broadcast within a fixed size.

A filter has ``bits_per_key`` bits for each row, however many rows there are, and is built in
segments of a megabyte. If it exceeds ``max_bytes``, its segments are folded onto each other before
they are collected. That makes false positives more common; there is never a false negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tidegate.llm.packed import shuffle_records
from tidegate.llm.words import mix64

NUM_PROBES = 3
SEGMENT_BYTES = 1 << 20
SEGMENT_BITS = 8 * SEGMENT_BYTES
MAX_BYTES = 128 << 20

_SEGMENTS_SCHEMA = "segment long, bits binary"


@dataclass(frozen=True)
class BloomFilter:
    """A set of 64-bit keys that may also claim some keys which it was not given."""

    bits: Broadcast[np.ndarray]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Inside a task: the places of the keys that may be in the set."""
        bits = self.bits.value
        places = np.arange(len(keys))
        for probe in range(NUM_PROBES):
            positions = _bit_positions(keys, probe, 8 * len(bits))
            is_set = np.flatnonzero(
                bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1
            )
            keys, places = keys[is_set], places[is_set]
        return places

    def might_contain(self, key: Column) -> Column:
        """Whether a key, which must not be null, may be in the set."""

        @arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            found = np.zeros(len(keys), bool)
            found[self.find(keys.to_numpy())] = True
            return pa.array(found)

        return might_contain(key)


def build_filter(
    rows: DataFrame,
    key: Column,
    times: int = 1,
    bits_per_key: int = 32,
    max_bytes: int = MAX_BYTES,
) -> BloomFilter:
    """A filter of the keys that occur at least ``times`` times: of the bits set that often.

    ``rows`` is read twice, first to count it. Only bit positions are shuffled, and from one batch
    each at most ``times`` times, so a hot key costs no more than any other.
    """
    segments = 1 << (rows.count() * bits_per_key // SEGMENT_BITS).bit_length()
    folded = min(segments, 1 << (max(max_bytes // SEGMENT_BYTES, 1).bit_length() - 1))

    def positions_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys = batch.column(0).to_numpy()
        return [
            _bit_positions(keys, probe, segments * SEGMENT_BITS)
            for probe in range(NUM_PROBES)
        ]

    def by_segment(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, counts = np.unique(positions, return_counts=True)
        segment, offsets = np.divmod(
            distinct.repeat(np.minimum(counts, times)), SEGMENT_BITS
        )
        return segment, offsets.astype(np.int32)

    def set_bits(segment: int, offsets: bytes) -> dict:
        distinct, counts = np.unique(
            np.frombuffer(offsets, np.int32), return_counts=True
        )
        is_set = np.zeros(SEGMENT_BITS, bool)
        is_set[distinct[counts >= times]] = True
        packed = np.packbits(is_set, bitorder="little")
        return {"segment": [segment % folded], "bits": [packed.tobytes()]}

    parts = shuffle_records(
        rows.select(key.alias("key")),
        positions_of,
        by_segment,
        set_bits,
        _SEGMENTS_SCHEMA,
    )
    if folded < segments:
        parts = parts.groupBy("segment").applyInArrow(_merge_segments, _SEGMENTS_SCHEMA)
    bits = np.zeros((folded, SEGMENT_BYTES), np.uint8)
    for segment, part in parts.collect():
        bits[segment] = np.frombuffer(part, np.uint8)
    return BloomFilter(rows.sparkSession.sparkContext.broadcast(bits.ravel()))


def _bit_positions(keys: np.ndarray, probe: int, bit_count: int) -> np.ndarray:
    """``bit_count`` is a power of two, so a key keeps its bits when the filter is folded."""
    return (mix64(keys.view(np.uint64) + probe) & (bit_count - 1)).view(np.int64)


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(SEGMENT_BYTES, np.uint8)
    for batch in batches:
        segment = batch["segment"][:1]
        for part in batch["bits"]:
            bits |= np.frombuffer(part.as_buffer(), np.uint8)
    yield pa.record_batch({"segment": segment, "bits": [bits.tobytes()]})
