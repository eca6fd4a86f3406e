"""Word shingles, with blocking keys and bitmap signatures for finding similar shingle sets."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, sequence

from tidegate.llm.words import TokenizedTexts, hash_at_offsets, mix64

BAND_BITS = 0xFF
MAX_SHINGLES = 1 << 31


class Similarity:
    """Jaccard similarity of at least ``threshold`` between sets of ``words``-word shingles.

    Set sizes are grouped into *bands* that grow geometrically. A set is assigned to the band for its
    size, and also to the next if a match could be that large. Each pair is compared in the band of
    its larger set.
    """

    def __init__(self, words: int = 5, threshold: float = 0.8) -> None:
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )
        self.words = words
        self.numerator, self.denominator = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.band_starts = [1]
        while self.band_starts[-1] <= MAX_SHINGLES / threshold:
            self.band_starts.append(math.ceil(self.band_starts[-1] * 1.5 / threshold))

    def shingle_sets(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than the shingle size produces one shingle; a text with no words produces none.
        """
        for chunk in TokenizedTexts.in_pieces(text.lower() for text in texts):
            hashes = chunk.hashes()
            for start, end in pairwise(chunk.bounds.tolist()):
                if start == end:
                    yield hashes[:0]
                    continue
                offsets = list(range(min(self.words, end - start)))
                shingles = np.sort(hash_at_offsets(hashes[start:end], offsets))
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def links(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check which pairs meet the threshold, given their intersection size and summed set sizes."""
        return self.denominator * overlap >= self.numerator * (size_sum - overlap)

    def block_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return blocking keys such that similar sets share at least one. The low byte is the band.

        Two similar sets differ in at most ``d`` shingles. If shingles are hashed into more than
        ``d`` partitions, at least one partition is identical in both sets. With partitions ranked by
        size, the first identical one is among the ``d + 1`` largest of both. Each key hashes all the
        shingles in one of those partitions, so unrelated texts rarely share a key.
        """
        size = len(shingles)
        if size == 0:
            return shingles
        keys = []
        for band in range(
            self._band(size), self._band(size + self._may_differ(size)) + 1
        ):
            num_partitions = (self._may_differ(self.band_starts[band + 1]) + 1) * 5 // 4
            partition_ids = ((shingles >> 32) * num_partitions >> 32).view(np.int64)
            partition_sums = np.arange(num_partitions, dtype=np.uint64)
            np.add.at(partition_sums, partition_ids, shingles)
            largest_first = np.argsort(
                -np.bincount(partition_ids, minlength=num_partitions), kind="stable"
            )
            keys.append(
                mix64(partition_sums[largest_first[: self._may_differ(size) + 1]]) << 8
                | band
            )
        return np.concatenate(keys)

    def bands(self, size: Column) -> Column:
        """Return the band for a set of this size, followed by the next if it could hold a match."""
        max_match_size = call_function(
            "div", size * self.denominator, lit(self.numerator)
        )
        return sequence(self._band_column(size), self._band_column(max_match_size))

    def band_end(self, band: Column) -> Column:
        """Return the exclusive upper bound on set sizes in the band."""
        return lit(self.band_starts)[band.cast("int") + 1]

    def _may_differ(self, size: int) -> int:
        return size * (self.denominator - self.numerator) // self.numerator

    def _band(self, size: int) -> int:
        return bisect_right(self.band_starts, size) - 1

    def _band_column(self, size: Column) -> Column:
        return F.size(F.filter(lit(self.band_starts), lambda start: start <= size)) - 1


def build_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle toggles one bit.

    The Hamming distance between two signatures is a lower bound on the number of differing shingles.
    Signatures use two to four bits per shingle, with a minimum of 256 in total. Widths are powers of
    two, so a wider signature can be folded to the width of a narrower one.
    """
    num_bits = max(256, 2 << len(shingles).bit_length())
    toggle_counts = np.bincount(
        (shingles & (num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(toggle_counts.astype(np.uint8) & 1).tobytes()
