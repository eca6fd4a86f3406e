"""Format conversations as training text with a loss mask. The format round-trips losslessly."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    every,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tidegate.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns, make_turn

ESCAPE = "\\"
PART_KEYS = ("conv_id", "part")
SPANS_TYPE = "array<struct<start: int, end: int>>"

_TURNS_PER_BLOCK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    These delimiters and the ``reserved`` strings, which tokenizers commonly treat as special
    tokens, are escaped in roles and text: a backslash is inserted after their first character, and
    existing backslashes are doubled. This prevents message text from injecting a turn.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_role: str = "assistant"

    def __post_init__(self) -> None:
        tokens = self.control_strings
        if any(len(token) < 2 or ESCAPE in token for token in tokens):
            raise ValueError("a control string needs two characters and no backslash")
        if any(first in second for first, second in permutations(tokens, 2)) or any(
            second.startswith(first[offset:])
            for first, second in product(tokens, tokens)
            for offset in range(1, len(first))
        ):
            raise ValueError("control strings must not contain or overlap each other")

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """A text in which no control string is left."""
        text = replace(text, lit(ESCAPE), lit(2 * ESCAPE))
        for token in self.control_strings:
            text = replace(text, lit(token), lit(token[0] + ESCAPE + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into its turns."""

        def parse_turn(turn_text: Column) -> Column:
            parts = split(turn_text, re.escape(self.text_start), 2)
            role = substr(parts[0], lit(len(self.turn_start) + 1))
            return make_turn(self.unescape(role), self.unescape(parts[1]))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_spans(text_bytes: Column) -> Column:
            return transform(
                loss_spans,
                lambda span: substring(
                    text_bytes, span["start"] + 1, span["end"] - span["start"]
                ),
            )

        # Wrap the binary cast in a single-element array so it is evaluated once, not per span.
        span_bytes = transform(array(formatted.cast("binary")), extract_spans)[0]
        return self.unescape(array_join(span_bytes.cast("array<string>"), ""))


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    keys: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Apply the chat template to each JSON ``record``, without a shuffle.

    Returns the ``keys`` columns plus ``layout``, ``formatted`` and ``loss_spans``. The last three
    are null for records that match no layout; see ``normalize_turns``. Each span covers the escaped
    text of one ``loss_role`` turn, as [start, end) UTF-8 byte offsets into ``formatted``. Empty text
    produces an empty span.

    Records may also be conversation parts from ``aggregate_turns``, keyed by ``PART_KEYS``.
    Concatenating the parts gives the full text, and spans are relative to each part's own text.
    """

    def build_segment(turn: Column) -> Column:
        role = template.escape(turn["role"])
        return struct(
            concat(lit(template.turn_start), role, lit(template.text_start)).alias(
                "head"
            ),
            template.escape(turn["text"]).alias("text"),
            (turn["role"] == template.loss_role).alias("has_loss"),
        )

    def render_segment(segment: Column) -> Column:
        return concat(segment["head"], segment["text"], lit(template.turn_end))

    normalized_df = normalize_turns(records_df, layouts, keys)
    return normalized_df.withColumn("pieces", transform("turns", build_segment)).select(
        *keys,
        "layout",
        array_join(transform("pieces", render_segment), "").alias("formatted"),
        _compute_loss_spans(col("pieces"), len(template.turn_end.encode())).alias(
            "loss_spans"
        ),
    )


def compute_audit_digests(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute digests for auditing an export, using only the formatted text and loss mask.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated, and ``loss_sha256``
    hashes the text in the loss spans. Lengths are in code points.
    """
    return _parse_formatted(formatted_df, template).select(
        "conv_id",
        "n_turns",
        sha2("listed", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def compute_multipart_audit_digests(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute audit digests per ``conv_id`` for conversations that may be split into parts.

    The digests match ``compute_audit_digests``. Parts are parsed before the shuffle, and unsplit
    conversations shuffle only their digests. SHA-256 digests of parts cannot be combined, so, for
    this audit only, the parsed text of a split conversation must fit in a single row.
    """
    is_unsplit = isnull("part")

    def hash_if_unsplit(name: str) -> Column:
        return when(is_unsplit, sha2(name, 256)).otherwise(col(name)).alias(name)

    def aggregate_digest(name: str) -> Column:
        concatenated = array_join(
            sort_array(collect_list(struct("part", name)))[name], ""
        )
        return when(every(is_unsplit), concatenated).otherwise(sha2(concatenated, 256))

    parts_df = _parse_formatted(formatted_df, template).select(
        *PART_KEYS,
        "n_turns",
        "loss_chars",
        "formatted_chars",
        hash_if_unsplit("listed"),
        hash_if_unsplit("loss"),
    )
    return parts_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_digest("listed").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def _parse_formatted(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    text = col("formatted")
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.read_turns(text),
            "loss": template.loss_text(text, col("loss_spans")),
        }
    )
    return parsed_df.withColumns(
        {
            "n_turns": array_size("turns").cast("long"),
            "listed": array_join(transform("turns", serialize_turn), ""),
            "loss_chars": F.length("loss").cast("long"),
            "formatted_chars": F.length(text).cast("long"),
        }
    )


def _compute_loss_spans(segments: Column, turn_end_bytes: int) -> Column:
    """Compute loss spans in blocks of turns, because each append copies the entire array."""

    def make_accumulator(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def add_turn(acc: Column, segment: Column) -> Column:
        start = acc["length"] + octet_length(segment["head"])
        end = start + octet_length(segment["text"])
        spans = acc["spans"]
        updated_spans = concat(
            spans, array(struct(start.alias("start"), end.alias("end")))
        )
        return make_accumulator(
            end + turn_end_bytes,
            when(segment["has_loss"], updated_spans).otherwise(spans),
        )

    def add_block(acc: Column, block_start: Column) -> Column:
        return aggregate(
            F.slice(segments, block_start + 1, _TURNS_PER_BLOCK),
            make_accumulator(acc["length"], empty_spans),
            add_turn,
            lambda block: make_accumulator(
                block["length"], concat(acc["spans"], block["spans"])
            ),
        )

    empty_spans = array().cast(SPANS_TYPE)
    block_starts = sequence(lit(0), array_size(segments), lit(_TURNS_PER_BLOCK))
    return aggregate(block_starts, make_accumulator(lit(0), empty_spans), add_block)[
        "spans"
    ]
