"""Document-level toxicity scoring based on maximum-scoring segments.

Averaging dilutes a short toxic passage in a long text, while a long clean text accumulates
incidental matches. Each text is therefore scanned for segments with high cumulative token log-odds.
Each segment is tested against the maximum score that a clean text of the same length reaches by
chance, which follows an extreme-value distribution (Karlin and Altschul, 1990). The document score
is derived from the total surprisal of its segments.

Only the text is scored. Words are lowercased and stripped of punctuation, and positions are
zero-based indices into those words. Null and empty texts score like any text with no segments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tidegate.llm import documents
from tidegate.llm.documents import DOC_KEY_COLUMN, ROW_COLUMN
from tidegate.llm.lexicon import Lexicon, LexiconSettings, fit_lexicon
from tidegate.operators.frames import with_optimizer_barrier
from tidegate.session import temporary_table, write_scratch

DEFAULT_THRESHOLD = 0.3
MAX_SCORE_WITHOUT_EVIDENCE = 0.25
SIGNIFICANCE_LEVEL = 0.05
DEFAULT_SETTINGS = LexiconSettings()
PASSAGES_TYPE = "array<struct<start: long, end: long, score: double, p_value: double>>"


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text.

    Segments occur at ``rate`` per word, and scores above ``floor`` have an exponential tail with
    rate ``decay``. The maximum score in a text of a given length then has a Gumbel distribution.
    """

    rate: float
    decay: float
    floor: float

    def p_value(self, score: Column, n_words: Column) -> Column:
        """Return the probability that a clean text of ``n_words`` has a segment reaching ``score``."""
        expected_count = self.rate * n_words * exp(-self.decay * (score - self.floor))
        return greatest(-expm1(-expected_count), lit(1e-300))

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the total surprisal of a text's segments, or 0 if it has none."""

        def add_surprisal(acc: Column, segment: Column) -> Column:
            return acc - log(self.p_value(segment["score"], scan["n_words"]))

        return log1p(aggregate(scan["segments"], lit(0.0), add_surprisal))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and the logistic calibration from evidence to score."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: LexiconSettings = DEFAULT_SETTINGS,
) -> ToxicityModel | None:
    """Fit a model on all documents with a ``toxic`` label of 0 or 1 in ``labels_df``.

    Other labels and null ids are ignored, and an id with both labels is treated as toxic. Texts are
    deduplicated per label. Returns None unless both classes contain words. Calibration uses
    leave-one-out scores, so it needs no holdout set.
    """
    labels_by_doc = labels_df.filter(col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    labelled_keys_df = docs_df.select(
        "doc_id", documents.doc_key(), xxhash64("text").alias("content")
    ).join(labels_by_doc.agg(F.max(col("toxic").cast("int")).alias("toxic")), "doc_id")
    deduped_keys_df = write_scratch(
        labelled_keys_df.groupBy("content", "toxic").agg(
            F.min(DOC_KEY_COLUMN).alias(DOC_KEY_COLUMN)
        )
    )
    texts_df = documents.join_documents(
        docs_df.select("doc_id", "text"), deduped_keys_df
    ).select(f"{ROW_COLUMN}.text", "toxic")
    with temporary_table(
        texts_df.select(documents.sanitized_text(), "toxic")
    ) as train_df:
        lexicon = fit_lexicon(train_df, settings)
        if lexicon is None:
            return None
        leave_one_out_scan = lexicon.scan(col("text"), own_label=col("toxic"))
        scans_df = write_scratch(
            train_df.select("toxic", leave_one_out_scan.alias("scan"))
        )
    null_distribution = _fit_null_distribution(
        scans_df.filter(col("toxic") == 0), settings.min_log_odds - lexicon.drift
    )
    return ToxicityModel(
        lexicon, null_distribution, *_fit_platt_scaling(scans_df, null_distribution)
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel | None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return doc_id, score, predicted and the significant ``passages`` for each row of ``docs_df``.

    The score estimates the probability of label 1. Texts with no segments are capped below the
    default threshold, regardless of class balance. If ``model`` is None, every score is 0.
    """
    return _score_documents(docs_df.select("doc_id", "text"), model).select(
        f"{ROW_COLUMN}.doc_id",
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "passages",
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel | None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns and without a shuffle."""
    return (
        _score_documents(docs_df, model)
        .filter(col("score") < threshold)
        .select(f"{ROW_COLUMN}.*")
    )


def _score_documents(docs_df: DataFrame, model: ToxicityModel | None) -> DataFrame:
    rows_df = docs_df.select(struct("*").alias(ROW_COLUMN), documents.sanitized_text())
    if model is None:
        return rows_df.withColumns(
            {"score": lit(0.0), "passages": array().cast(PASSAGES_TYPE)}
        )
    scan = col("scan")

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", model.chance.p_value(segment["score"], scan["n_words"])
        )

    passages = transform(scan["segments"], with_p_value)
    log_odds = model.intercept + model.slope * model.chance.evidence(scan)
    score_cap = when(size(scan["segments"]) == 0, MAX_SCORE_WITHOUT_EVIDENCE)
    return with_optimizer_barrier(
        rows_df, "scan", model.lexicon.scan(col("text"))
    ).select(
        ROW_COLUMN,
        least(1 / (1 + exp(-log_odds)), score_cap).alias("score"),
        F.filter(
            passages, lambda passage: passage["p_value"] <= SIGNIFICANCE_LEVEL
        ).alias("passages"),
    )


def _fit_null_distribution(clean_df: DataFrame, floor: float) -> NullDistribution:
    """Fit the null distribution, with a pseudocount of one in case the clean text has no segments."""
    excess = aggregate(
        "scan.segments.score", lit(0.0), lambda acc, score: acc + score - floor
    )
    # Decimal sums are order-independent, which keeps scores deterministic across reruns.
    sum_columns = ("scan.n_words", size("scan.segments"), excess.cast("decimal(28,6)"))
    num_words, num_segments, excess_sum = clean_df.agg(*map(F.sum, sum_columns)).first()
    return NullDistribution(
        rate=(num_segments + 1) / num_words,
        decay=(num_segments + 1) / (float(excess_sum) + 1),
        floor=floor,
    )


def _fit_platt_scaling(
    scans_df: DataFrame, null_distribution: NullDistribution
) -> tuple[float, float]:
    """Fit a logistic regression on the evidence histogram, with smoothed targets (Platt, 1999)."""
    evidence_bin = F.round(null_distribution.evidence(col("scan")), 2).alias("evidence")
    histogram = scans_df.groupBy(evidence_bin, "toxic").count().collect()
    evidence, is_toxic, counts = np.array(sorted(histogram), float).T
    num_toxic = counts @ is_toxic
    num_clean = counts @ (1 - is_toxic)
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.column_stack([np.ones_like(evidence), evidence])
    ridge = np.diag([0.0, 0.1])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (counts * (predicted - targets)) + ridge @ coefficients
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    intercept, slope = coefficients.tolist()
    return (
        (intercept, slope) if slope > 0 else (float(np.log(num_toxic / num_clean)), 0.0)
    )
