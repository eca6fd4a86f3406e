"""Vectorized word tokenization and hashing for batches of texts within a task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

BATCH_BYTES = 1 << 20

_ASCII_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ALNUM_TO_SPACES = bytes.maketrans(_ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM))
# Unicode Latin-1, general and CJK punctuation ranges.
_UNICODE_PUNCTUATION = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u303f]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_at_offsets(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Combine the word hashes at the given ascending offsets for each complete sliding window."""
    num_windows = len(hashes) - offsets[-1]
    combined = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        combined *= 0x9E3779B97F4A7C15
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def normalize_text(text: str) -> bytes:
    """Lowercase the text, replace punctuation with spaces and encode it as UTF-8."""
    lowered = text.lower()
    if not lowered.isascii():
        lowered = _UNICODE_PUNCTUATION.sub(" ", lowered)
    return lowered.encode().translate(_NON_ALNUM_TO_SPACES)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace (space, and tab through carriage return).

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[origins[t]]`` and contains
    the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: list[bytes]) -> None:
        # Pad with trailing spaces so an 8-byte read from any offset in a word stays in bounds.
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_space = (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)

    @classmethod
    def in_pieces(cls, texts: Iterable[bytes]) -> Iterator[TokenizedTexts]:
        """Tokenize texts in batches of about ``BATCH_BYTES``, never splitting a text across batches."""
        batch, batch_bytes = [], 0
        for text in texts:
            batch.append(text)
            batch_bytes += len(text) + 1
            if batch_bytes >= BATCH_BYTES:
                yield cls(batch)
                batch, batch_bytes = [], 0
        if batch:
            yield cls(batch)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``max_bytes`` bytes if given."""
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        hashes = self._eight_bytes(self.starts, lengths) + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_blocks)
        offsets = 8 * (
            np.arange(len(word_indices))
            - np.repeat(np.cumsum(extra_blocks) - extra_blocks - 1, extra_blocks)
        )
        block_hashes = self._eight_bytes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, mix64(block_hashes + offsets.view(np.uint64)))
        return mix64(hashes)

    def _eight_bytes(
        self, offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return mix64(windows[offsets] << excess_bits)
