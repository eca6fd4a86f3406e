"""Generate spaced seeds (hashes of selected words in a window) and verify the windows around hits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, substring

from tidegate.llm.bloom import BloomFilter
from tidegate.llm.documents import DOC_KEY_COLUMN
from tidegate.llm.words import TokenizedTexts, hash_at_offsets, mix64, normalize_text

_PADDING_HASH = 0
_HASH_BYTES = 8
_HITS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SeedScheme:
    """Defines an overlap as ``window`` words of an item with at most ``substitutions`` replaced.

    Shorter items must match exactly and in full, and items under ``min_words`` are too short to
    count as overlaps. Masks that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self) -> None:
        if any(mask.strip("01") or mask != mask.strip("0") for mask in self.masks):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        if (
            not self.substitutions
            < min(map(len, self.masks))
            <= self.min_words
            <= self.window
        ):
            raise ValueError(
                "the shortest mask must fit in min_words, and those in the window"
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets()
            for start in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(f"no mask avoids substitutions at {replaced}")

    def offsets(self) -> list[list[int]]:
        """Return the positions of the 1 bits in each mask."""
        return [
            [position for position, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def agreements(self) -> list[tuple[int, tuple[int, ...]]]:
        """Return the length and matching positions of every possible overlap at a window's start."""
        short_patterns = [
            (length, tuple(range(length)))
            for length in range(self.min_words, self.window)
        ]
        match_positions = combinations(
            range(self.window), self.window - self.substitutions
        )
        return short_patterns + [
            (self.window, positions) for positions in match_positions
        ]

    @property
    def margin(self) -> int:
        """The maximum number of words by which a window can start before a seed it contains."""
        return self.window - min(map(len, self.masks))


def find_seeds(
    texts_df: DataFrame, scheme: SeedScheme, bloom_filter: BloomFilter | None = None
) -> DataFrame:
    """Extract seeds with their surrounding word hashes, optionally prefiltered by ``bloom_filter``."""
    id_column = texts_df.columns[0]
    context_offsets = np.arange(-scheme.margin, scheme.window)

    def extract_seeds(chunk: TokenizedTexts, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        # Add one window of padding before and after each text.
        text_starts = chunk.bounds + scheme.window * np.arange(1, len(chunk.bounds) + 1)
        hashes = np.full(text_starts[-1], _PADDING_HASH, np.uint64)
        hashes[np.arange(len(chunk.starts)) + scheme.window * (chunk.owners() + 1)] = (
            chunk.hashes()
        )
        for mask_index, offsets in enumerate(scheme.offsets()):
            seeds = hash_at_offsets(hashes, offsets) ^ (mask_index << 32)
            hits = bloom_filter.find(seeds) if bloom_filter else np.arange(len(seeds))
            hits = hits[
                (hashes[hits] != _PADDING_HASH)
                & (hashes[hits + offsets[-1]] != _PADDING_HASH)
            ]
            for batch_start in range(0, len(hits), _HITS_PER_BATCH):
                positions = hits[batch_start : batch_start + _HITS_PER_BATCH]
                text_indices = np.searchsorted(text_starts, positions, "right") - 1
                yield pa.record_batch(
                    {
                        id_column: ids.take(text_indices),
                        "n_words": chunk.counts()[text_indices],
                        "seed": seeds[positions].view(np.int64),
                        "context_start": positions
                        - scheme.margin
                        - text_starts[text_indices],
                        "context": [
                            row.tobytes()
                            for row in hashes[positions[:, None] + context_offsets]
                        ],
                    }
                )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in TokenizedTexts.in_pieces(
                normalize_text(text.as_py()) for text in batch["text"]
            ):
                yield from extract_seeds(chunk, batch[id_column][row_offset:])
                row_offset += len(chunk.counts())

    id_schema = texts_df.select(id_column).schema.toNullable().toDDL()
    return texts_df.mapInArrow(
        scan_batches,
        f"{id_schema}, n_words long, seed long, context_start long, context binary",
    )


def verify_hits(hits_df: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Return the word span covered by each hit's matching windows, dropping hits that have none."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_hashes, item_hashes = (
                np.frombuffer(b"".join(batch[column].to_pylist()), np.uint64).reshape(
                    len(batch), -1
                )
                for column in ("context", "item_context")
            )
            length = np.minimum(batch["n_words"].to_numpy(), scheme.window)[:, None]
            max_cost = np.where(length == scheme.window, scheme.substitutions, 0)
            is_padding = (doc_hashes == _PADDING_HASH) | (item_hashes == _PADDING_HASH)
            costs = np.where(is_padding, scheme.window, doc_hashes != item_hashes)
            prefix_sums = np.pad(costs.cumsum(axis=1), [(0, 0), (1, 0)])
            starts = np.arange(scheme.margin + 1)
            is_match = (
                np.take_along_axis(prefix_sums, starts + length, 1)
                - prefix_sums[:, starts]
                <= max_cost
            )
            context_start = batch["context_start"].to_numpy()
            last_match = scheme.margin - is_match[:, ::-1].argmax(axis=1)
            yield (
                batch.select([DOC_KEY_COLUMN, "item_id"])
                .append_column(
                    "start", pa.array(context_start + is_match.argmax(axis=1))
                )
                .append_column(
                    "end", pa.array(context_start + last_match + length[:, 0])
                )
                .filter(pa.array(is_match.any(axis=1)))
            )

    id_schema = hits_df.select(DOC_KEY_COLUMN, "item_id").schema.toNullable().toDDL()
    return hits_df.mapInArrow(verify_batches, f"{id_schema}, start long, end long")


def explode_seed_windows(seeds_df: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Explode each seed into the windows that may contain it, with ``start`` and hashed ``words``."""
    shift = col("shift")
    shifted_df = seeds_df.withColumn(
        "shift", explode(sequence(lit(0), lit(scheme.margin)))
    )
    word_hashes = substring(
        "context", shift * _HASH_BYTES + 1, scheme.window * _HASH_BYTES
    )
    return shifted_df.withColumns(
        {"start": col("context_start") + shift, "words": word_hashes}
    )


def add_agreement_hashes(
    windows_df: DataFrame, scheme: SeedScheme, bloom_filter: BloomFilter | None = None
) -> DataFrame:
    """Expand each window to one row per match pattern, with its ``length`` and ``agreement`` hash.

    If ``bloom_filter`` is given, only hashes that it may contain are kept. Two windows overlap if
    and only if they share an agreement hash, barring 64-bit hash collisions.
    """

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_hashes = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint64)
            word_hashes = word_hashes.reshape(-1, scheme.window)
            positional_hashes = mix64(
                word_hashes + np.arange(scheme.window, dtype=np.uint64)
            )
            for length, positions in scheme.agreements():
                hashes = positional_hashes[:, positions].sum(axis=1) + length
                row_indices = (
                    bloom_filter.find(hashes)
                    if bloom_filter
                    else np.arange(len(hashes))
                )
                row_indices = row_indices[
                    (word_hashes[row_indices, :length] != _PADDING_HASH).all(axis=1)
                ]
                yield (
                    batch.take(row_indices)
                    .append_column(
                        "length", pa.array(np.full(len(row_indices), length))
                    )
                    .append_column(
                        "agreement", pa.array(hashes[row_indices].view(np.int64))
                    )
                )

    input_schema = windows_df.schema.toNullable().toDDL()
    return windows_df.mapInArrow(
        expand_batches, f"{input_schema}, length long, agreement long"
    )
