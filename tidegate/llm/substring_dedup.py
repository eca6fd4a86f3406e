"""Substring deduplication using content-defined chunking.

A rolling Gear hash is computed over the bytes of each text. In every window of ``max_words`` words,
the word with the minimum hash at its start offset begins a chunk. Boundaries therefore depend only
on local content: they resynchronize after an insertion, and a duplicate passage is chunked the same
way wherever it appears.

Short chunks recur by chance in a large corpus, so each chunk is hashed together with enough of the
following chunks to cover ``min_words``. The whole span is removed if its digest occurs earlier,
either in a document with a smaller id (nulls last) or at an earlier offset in the same text. Every
removed span is therefore an exact duplicate of at least ``min_words`` words.

Null texts and texts that are too short are left unchanged. Rows with the same id and text are
treated as one document and are not deduplicated against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    length,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tidegate.llm import documents
from tidegate.llm.documents import DOC_KEY_COLUMN, ROW_COLUMN
from tidegate.llm.packed import find_duplicate_records
from tidegate.llm.ranges import merge_ranges
from tidegate.llm.words import TokenizedTexts, mix64
from tidegate.session import write_scratch

GEAR_BYTES = 16
SPANS_TYPE = "array<struct<start: int, end: int>>"
ADDED_COLUMNS = ["has_repeats", "removed_bytes", "removed_spans"]

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_DIGEST_FIELDS = [("digest", np.int64), ("digest_rest", np.int32), ("length", np.int32)]
_CHUNK_DTYPE = np.dtype(
    [*_DIGEST_FIELDS, ("id", np.int64), ("tag", np.int32), ("start", np.int32)]
)
_AVG_WORD_BYTES = 6


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunking parameters. Chunks contain at most ``max_words`` words and average about half that."""

    max_words: int = 8
    min_words: int = 28

    def __post_init__(self) -> None:
        if self.max_words < 1 or self.min_words < 1:
            raise ValueError("a chunk and a repeat need at least one word")

    @property
    def certain_words(self) -> int:
        """Word count at which a duplicate passage is always detected, though its edges may remain."""
        return self.min_words + 2 * self.max_words + GEAR_BYTES // 2 - 1


DEFAULT_CHUNKING = ChunkingSettings()


def find_duplicate_spans(
    docs_df: DataFrame, settings: ChunkingSettings = DEFAULT_CHUNKING
) -> DataFrame:
    """Return maximal spans that duplicate earlier text, as doc_key and UTF-8 byte range [start, end)."""

    def build_chunk_records(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids, tags = (
            batch[DOC_KEY_COLUMN].field(name).to_numpy() for name in ("id", "tag")
        )
        row_offset = 0
        for words in TokenizedTexts.in_pieces(text.as_py() for text in batch["text"]):
            text_indices, starts, ends = _get_ranges_to_hash(words, settings)
            data = words.data.tobytes()
            ranges = zip(starts.tolist(), ends.tolist(), strict=True)
            digests = b"".join(
                [xxhash.xxh3_128_digest(data[start:end]) for start, end in ranges]
            )
            records = np.empty(len(text_indices), _CHUNK_DTYPE)
            records["digest"] = np.frombuffer(digests, np.int64)[::2]
            records["digest_rest"] = np.frombuffer(digests, np.int32)[2::4]
            records["start"], records["length"] = (
                starts - words.origins[text_indices],
                ends - starts,
            )
            records["id"], records["tag"] = (
                ids[row_offset + text_indices],
                tags[row_offset + text_indices],
            )
            yield records
            row_offset += len(words.counts())

    [total_bytes] = docs_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
    estimated_chunks = 2 * total_bytes // (_AVG_WORD_BYTES * (settings.max_words + 1))
    texts_df = docs_df.select(documents.doc_key(), documents.text_bytes())
    duplicates_df = find_duplicate_records(
        texts_df,
        build_chunk_records,
        _CHUNK_DTYPE,
        [name for name, _ in _DIGEST_FIELDS],
        estimated_chunks,
    )
    end = col("start") + col("length")
    return merge_ranges(duplicates_df.withColumn("end", end), ["id", "tag"]).select(
        struct("id", "tag").alias(DOC_KEY_COLUMN), "start", "end"
    )


def remove_duplicate_spans(
    docs_df: DataFrame, settings: ChunkingSettings = DEFAULT_CHUNKING
) -> DataFrame:
    """Return every row of ``docs_df`` with duplicate spans removed from ``text``.

    Adds ``ADDED_COLUMNS``, replacing any existing columns with those names. Words are never split.
    Only documents with a duplicate span, plus a few false positives, are shuffled.
    """
    spans = col("removed_spans")
    removals_df = write_scratch(
        find_duplicate_spans(docs_df, settings)
        .groupBy(DOC_KEY_COLUMN)
        .agg(
            F.sum(col("end") - col("start")).alias("removed_bytes"),
            sort_array(collect_list(struct("start", "end"))).alias("removed_spans"),
        )
    )
    candidates_df, unmatched_df = documents.split_by_keys(
        docs_df.drop(*ADDED_COLUMNS), removals_df
    )
    combined_df = candidates_df.join(removals_df, DOC_KEY_COLUMN, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    text = col(ROW_COLUMN)["text"]
    deduped_text = when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    return combined_df.withColumn(
        ROW_COLUMN, col(ROW_COLUMN).withField("text", deduped_text)
    ).select(
        f"{ROW_COLUMN}.*",
        spans.isNotNull().alias("has_repeats"),
        zeroifnull("removed_bytes").alias("removed_bytes"),
        coalesce(spans, array().cast(SPANS_TYPE)).alias("removed_spans"),
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = (hash << 1) + GEAR[byte]`` after each byte.

    Older bytes shift out of the hash. Each iteration doubles the window, avoiding a per-byte loop.
    """
    hashes = _GEAR_TABLE[data]
    window_size = 1
    while window_size < GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_boundaries(words: TokenizedTexts, max_words: int) -> np.ndarray:
    """Return the index of each chunk's first word, followed by the total word count.

    The first word of every text starts a chunk.
    """
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    text_indices = words.owners()
    is_boundary[words.bounds] = True
    # Ignore hashes and word windows that overlap the previous text.
    is_valid_hash = words.starts - words.origins[text_indices] >= GEAR_BYTES
    hashes = np.where(
        is_valid_hash, compute_gear_hashes(words.data)[words.starts - 1], 0xFFFF
    ).astype(np.int64)
    # Pack the word index into the low bits, so ties go to the earlier word and the index can be
    # recovered from the minimum.
    window_min = (hashes << 32) + np.arange(len(hashes))
    for _ in range(max_words - 1):
        window_min = np.minimum(window_min[:-1], window_min[1:])
    is_boundary[
        window_min[text_indices[: len(window_min)] == text_indices[max_words - 1 :]]
        & 0xFFFFFFFF
    ] = True
    return np.flatnonzero(is_boundary)


def _get_ranges_to_hash(
    words: TokenizedTexts, settings: ChunkingSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and byte range of each run of chunks covering ``min_words`` in one text."""
    boundaries = find_chunk_boundaries(words, settings.max_words)
    starts = boundaries[:-1]
    text_indices = words.owners()[starts]
    text_ends = words.bounds[text_indices + 1]
    ends = boundaries.take(
        np.searchsorted(boundaries, starts + settings.min_words), mode="clip"
    )
    has_min_words = starts + settings.min_words <= text_ends
    # Also hash from the last eligible chunk to the end, or a duplicate text would keep its tail.
    is_last = (
        has_min_words
        & (boundaries[1:] + settings.min_words > text_ends)
        & (ends < text_ends)
    )
    text_indices, starts, ends = (
        np.concatenate([regular[has_min_words], tail[is_last]])
        for regular, tail in (
            (text_indices, text_indices),
            (starts, starts),
            (ends, text_ends),
        )
    )
    return text_indices, words.starts[starts], words.ends[ends - 1]


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_between_spans(data: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    # Wrap in a single-element array so the binary cast is evaluated once rather than per span.
    return array_join(transform(array(text.cast("binary")), slice_between_spans)[0], "")
