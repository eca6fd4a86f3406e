"""Token counts, summarized losslessly as a histogram of document lengths.

Each text is tokenized once. The histogram has one row per distinct length, so its size is bounded
by roughly ``sqrt(2 * total_tokens)``. Its suffix sums give exact totals, quantiles and truncation
statistics for any context limit.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tidegate.llm.documents import sanitized_text
from tidegate.operators.ordering import with_running_totals
from tidegate.session import write_scratch

MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern for byte-level BPE. The \s{4096} group does not change any match; it
# prevents a stack overflow in the regex engine on very long runs of whitespace.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{4096})*\s+(?!\S)|\s+"

Encoder = Callable[[str], Sequence]


def count_tokens(docs_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return doc_id and n_tokens for each row of ``docs_df``.

    The vocabulary is a ``.tiktoken``, ``.json`` (tokenizers) or ``.model`` (SentencePiece) file
    on the driver. Texts are encoded without truncation, and null or empty texts have 0 tokens.
    No special tokens are added, and special-token strings in the input count as ordinary text.
    """
    path = Path(vocabulary_path)
    if path.suffix not in _LOADERS or path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path.name} is not a vocabulary of a known kind and size")
    load_encoder = _LOADERS[path.suffix]
    vocabulary = docs_df.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf("long")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(vocabulary.value)
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    return docs_df.select("doc_id", encoded_length(sanitized_text()).alias("n_tokens"))


def length_histogram(counts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, or none for empty input. Duplicate rows are counted.

    ``documents`` counts documents of exactly that length. ``documents_at_least`` counts those of
    that length or longer, and ``tokens_at_least`` sums their tokens. ``truncated_tokens`` is the
    number of tokens left in the corpus after truncating every document to that length.
    """
    length = col("n_tokens")
    lengths_df = write_scratch(
        counts_df.groupBy(length).agg(count("*").alias("documents"))
    )
    lengths_df = lengths_df.withColumn("tokens", length * col("documents"))
    total_documents, total_tokens = lengths_df.agg(
        F.sum("documents"), F.sum("tokens")
    ).first()
    suffix_sums = {"documents_at_least": "documents", "tokens_at_least": "tokens"}
    lost_tokens = col("tokens_at_least") - length * col("documents_at_least")
    return with_running_totals(
        lengths_df, [], [length.desc()], suffix_sums
    ).withColumns(
        {
            "truncated_tokens": lit(total_tokens) - lost_tokens,
            "total_documents": lit(total_documents).cast("long"),
            "total_tokens": lit(total_tokens).cast("long"),
        }
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact document length quantile for each probability.

    This is the smallest observed length whose cumulative fraction of documents reaches the
    probability, or null if there are no documents.
    """
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError("give one or more shares from 0 to 1")
    total = col("total_documents")
    cumulative_count = total - col("documents_at_least") + col("documents")

    def build_quantile(probability: float) -> Column:
        candidate_length = when(
            cumulative_count >= total * Decimal(str(probability)), col("n_tokens")
        )
        return struct(
            lit(float(probability)).alias("share"),
            F.min(candidate_length).alias("n_tokens"),
        )

    return _aggregate_to_rows(histogram_df, map(build_quantile, probabilities))


def truncation_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the kept and lost tokens for each context limit."""
    if not limits or min(limits) < 0:
        raise ValueError("give one or more limits of at least 0")

    def build_totals(limit: int) -> Column:
        long_doc_count, long_doc_tokens = (
            zeroifnull(F.max(when(col("n_tokens") > limit, col(suffix_sum))))
            for suffix_sum in ("documents_at_least", "tokens_at_least")
        )
        lost_tokens = long_doc_tokens - long_doc_count * limit
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            long_doc_count.alias("cut_documents"),
            (zeroifnull(F.max("total_tokens")) - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
        )

    return _aggregate_to_rows(histogram_df, map(build_totals, limits))


def _aggregate_to_rows(
    histogram_df: DataFrame, agg_exprs: Iterable[Column]
) -> DataFrame:
    return histogram_df.agg(array(*agg_exprs).alias("answers")).select(
        inline("answers")
    )


def _load_tiktoken(vocabulary: bytes) -> Encoder:
    import tiktoken

    entries = (line.split() for line in vocabulary.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _load_hf_tokenizer(vocabulary: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def _load_sentencepiece(vocabulary: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=vocabulary).encode


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_hf_tokenizer,
    ".model": _load_sentencepiece,
}
