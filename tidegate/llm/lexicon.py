"""Fit a lexicon of token log-odds with a Dirichlet prior, and scan text for high-scoring segments."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from tidegate.llm.packed import rebatch_records
from tidegate.llm.words import TokenizedTexts, mix64, normalize_text
from tidegate.session import temporary_table

Counts = TypeVar("Counts", np.ndarray, Column)

# Each word is counted whole and as stems of these byte lengths, so inflected forms share evidence.
STEM_BYTES = (None, 6, 4)
UNLABELLED = -1
MIN_DRIFT = 0.02

_SCAN_RESULT_TYPE = "struct<n_words: long, segments: array<struct<start: long, end: long, score: double>>>"
_SEGMENT_ARROW_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
_SCAN_RESULT_ARROW_TYPE = pa.struct(
    [("n_words", pa.int64()), ("segments", pa.list_(_SEGMENT_ARROW_TYPE))]
)
_PREFILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class LexiconSettings:
    """Smoothing and token selection settings for a lexicon.

    Attributes:
        prior: Dirichlet pseudo-counts per token, split between classes by their share of all tokens.
        min_log_odds: Minimum log-odds of a token in toxic versus clean text.
        min_log_likelihood: Minimum log-likelihood ratio of a token's counts (half the G statistic).
        max_tokens: Size limit for the broadcast model. The most significant tokens are kept.
    """

    prior: float = 2.0
    min_log_odds: float = 2.0
    min_log_likelihood: float = 6.0
    max_tokens: int = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """A fitted lexicon. The rows of ``table`` are sorted token hashes, toxic counts and clean counts.

    A word's score is the highest log-odds among its tokens minus ``drift``, a per-word penalty large
    enough that the cumulative score of clean text trends downward.
    """

    table: Broadcast[np.ndarray]
    toxic_share: float
    drift: float
    settings: LexiconSettings

    def scan(self, text: Column, own_label: Column | None = None) -> Column:
        """Return a text's ``n_words`` and maximal scoring ``segments``, as word ranges [start, end).

        Pass ``own_label`` for leave-one-out scoring of texts from the training set.
        """

        @arrow_udf(_SCAN_RESULT_TYPE)
        def scan_segments(texts: pa.Array, labels: pa.Array) -> pa.Array:
            prefilter = np.zeros(_PREFILTER_SLOTS, bool)
            prefilter[self.table.value[0] & (_PREFILTER_SLOTS - 1)] = True
            results = []
            for words in TokenizedTexts.in_pieces(
                normalize_text(text.as_py()) for text in texts
            ):
                scores = self._log_odds_of(
                    words, labels[len(results) :].to_numpy(), prefilter
                )
                positions = np.flatnonzero(scores > self.drift)
                positions_by_text = np.split(
                    positions, np.searchsorted(positions, words.bounds[1:-1])
                )
                for (start, end), text_positions in zip(
                    pairwise(words.bounds.tolist()), positions_by_text, strict=True
                ):
                    word_scores = zip(
                        (text_positions - start).tolist(),
                        scores[text_positions].tolist(),
                        strict=True,
                    )
                    results.append(
                        (end - start, find_maximal_segments(word_scores, self.drift))
                    )
            return pa.array(results, _SCAN_RESULT_ARROW_TYPE)

        return scan_segments(text, lit(UNLABELLED) if own_label is None else own_label)

    def _log_odds_of(
        self, words: TokenizedTexts, labels: np.ndarray, prefilter: np.ndarray
    ) -> np.ndarray:
        vocab, toxic, clean = self.table.value
        tokens_by_kind = _hash_tokens(words)
        text_ids = words.owners()
        max_log_odds = np.zeros(len(text_ids))
        for tokens in tokens_by_kind:
            positions = np.flatnonzero(prefilter[tokens & (_PREFILTER_SLOTS - 1)])
            vocab_indices = np.searchsorted(vocab, tokens[positions])
            in_vocab = vocab.take(vocab_indices, mode="clip") == tokens[positions]
            positions = positions[in_vocab]
            vocab_indices = vocab_indices[in_vocab]
            # Leave-one-out: subtract the text's own contribution (its distinct words with that token).
            _, inverse = np.unique(
                tokens[positions] + text_ids[positions], return_inverse=True
            )
            own_counts = np.bincount(
                inverse[
                    _first_occurrence_indices(
                        tokens_by_kind[0][positions], text_ids[positions]
                    )
                ]
            )[inverse]
            label = labels[text_ids[positions]]
            counts = toxic[vocab_indices] - own_counts * (label == 1), clean[
                vocab_indices
            ] - own_counts * (label == 0)
            max_log_odds[positions] = np.maximum(
                max_log_odds[positions],
                _significant_log_odds(*counts, self.toxic_share, self.settings),
            )
        return max_log_odds


def fit_lexicon(labelled_docs: DataFrame, settings: LexiconSettings) -> Lexicon | None:
    """Fit a lexicon on ``text`` and its ``toxic`` label. Return None if either class has no words."""
    toxic, clean = col("toxic"), col("clean")
    with temporary_table(_count_tokens_by_class(labelled_docs)) as counts:
        toxic_total, clean_total = counts.agg(F.sum(toxic), F.sum(clean)).first()
        if not toxic_total or not clean_total:
            return None
        toxic_share = toxic_total / (toxic_total + clean_total)
        # Keep tokens that qualify with one fewer clean occurrence; leave-one-out scoring needs them.
        adjusted_clean = greatest(clean - 1, lit(0))
        log_odds, log_likelihood = _compute_token_statistics(
            toxic, adjusted_clean, toxic_share, settings.prior, F.log
        )
        candidates = counts.filter(toxic > 0).filter(
            (log_odds >= settings.min_log_odds)
            & (log_likelihood >= settings.min_log_likelihood)
        )
        top_tokens = (
            candidates.orderBy(log_likelihood.desc(), "token")
            .limit(settings.max_tokens)
            .toArrow()
        )
    table = np.array(
        [column.to_numpy() for column in top_tokens.sort_by("token").columns], np.int64
    )
    clean_word_count = clean_total / len(STEM_BYTES)
    expected_clean_score = (
        _significant_log_odds(table[1], table[2], toxic_share, settings)
        @ table[2]
        / clean_word_count
    )
    broadcast_table = labelled_docs.sparkSession.sparkContext.broadcast(table)
    return Lexicon(
        broadcast_table,
        toxic_share,
        max(MIN_DRIFT, 2 * float(expected_clean_score)),
        settings,
    )


def find_maximal_segments(
    word_scores: Iterable[tuple[int, float]], drift: float
) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments as (start, end, score) in linear time (Ruzzo and Tompa, 1999).

    Every word has a base score of ``-drift``. ``word_scores`` holds the (position, score) pairs to
    add to it, in ascending order of position.
    """
    # Entries: (start, end, cumulative score before, after, index of the last entry that starts lower).
    stack: list[tuple[int, int, float, float, int]] = []
    running_total = 0.0
    for position, score in word_scores:
        start, low = position, running_total - drift * position
        running_total += score
        high, prev_index = running_total - drift * (position + 1), len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= low:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= high:
                break
            del stack[prev_index + 1 :]
            start, _, low, _, prev_index = stack.pop()
        stack.append((start, position + 1, low, high, prev_index))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _hash_tokens(words: TokenizedTexts) -> list[np.ndarray]:
    """Return an array of per-word token hashes for each entry of ``STEM_BYTES``, whole words first."""
    return [
        mix64(words.hashes(size) + kind).view(np.int64)
        for kind, size in enumerate(STEM_BYTES)
    ]


def _first_occurrence_indices(
    word_hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    return np.unique(word_hashes + text_ids, return_index=True)[1]


def _count_tokens_by_class(labelled_docs: DataFrame) -> DataFrame:
    """Count each token's occurrences per class, counting each distinct word once per text."""

    def iter_token_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for words in TokenizedTexts.in_pieces(
                normalize_text(text.as_py()) for text in batch["text"]
            ):
                tokens_by_kind = _hash_tokens(words)
                text_ids = words.owners()
                first_indices = _first_occurrence_indices(tokens_by_kind[0], text_ids)
                for tokens in tokens_by_kind:
                    yield np.column_stack(
                        [tokens[first_indices], labels[text_ids[first_indices]]]
                    )
                labels = labels[len(words.counts()) :]

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token_labels in rebatch_records(iter_token_labels(batches)):
            tokens, inverse, totals = np.unique(
                token_labels[:, 0], return_inverse=True, return_counts=True
            )
            toxic = np.bincount(inverse, token_labels[:, 1]).astype(np.int64)
            yield pa.record_batch(
                {"token": tokens, "toxic": toxic, "clean": totals - toxic}
            )

    partial_counts = labelled_docs.mapInArrow(
        count_tokens, "token long, toxic long, clean long"
    )
    return partial_counts.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )


def _compute_token_statistics(
    toxic: Counts,
    clean: Counts,
    toxic_share: float,
    prior: float,
    log: Callable[[Counts], Counts],
) -> tuple[Counts, Counts]:
    """Compute each token's log-odds and log-likelihood ratio from its toxic and clean counts."""
    epsilon = 1e-9
    odds = (toxic + prior * toxic_share) / (clean + prior * (1 - toxic_share))
    total = toxic + clean + epsilon
    log_likelihood = toxic * log((toxic + epsilon) / (total * toxic_share))
    log_likelihood += clean * log((clean + epsilon) / (total * (1 - toxic_share)))
    return log(odds) - math.log(toxic_share / (1 - toxic_share)), log_likelihood


def _significant_log_odds(
    toxic: np.ndarray, clean: np.ndarray, toxic_share: float, settings: LexiconSettings
) -> np.ndarray:
    """Return each token's log-odds, or 0 if it misses the log-odds or log-likelihood threshold."""
    log_odds, log_likelihood = _compute_token_statistics(
        toxic, clean, toxic_share, settings.prior, np.log
    )
    is_significant = (log_odds >= settings.min_log_odds) & (
        log_likelihood >= settings.min_log_likelihood
    )
    return np.where(is_significant, log_odds, 0.0)
