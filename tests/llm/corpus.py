"""Text generators and edge-case rows for tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df, collect_rows

SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ré", "sö", "ta", "vi", "zu", "bra", "fen"]
# Column names used internally by the operators that could collide with input columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc_key",
    "row_id",
    "nth",
    "size",
    "score",
    "hash",
    "times",
    "start",
    "a.b",
]


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_words(
    words: list[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    """Return a copy of ``words`` with a unique token at each of the given positions."""
    to_replace = set(positions)
    return [
        f"x{tag}x{pos}" if pos in to_replace else word for pos, word in enumerate(words)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    base_df = make_df(
        spark, "doc_id long, text string, source string", padded_rows
    ).repartition(3)
    return base_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and null and duplicate IDs."""
    return [
        (901, None, None),
        (902, "", "web"),
        (903, " \t\n", "web"),
        (904, text("long", 150_000), "web"),
        (905, text("repeated", 60), "web"),
        (905, text("repeated", 60), "web"),
        (905, text("same id", 60), "web"),
        (None, text("no id", 60), None),
    ]


def collect_retained_rows(result_df: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that the columns of ``docs`` are preserved and collect ``(doc_id, text)`` pairs."""
    assert result_df.columns[: len(docs.columns)] == docs.columns
    rows = collect_rows(
        result_df, "doc_id", "text", *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    )
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return [row[:2] for row in rows]


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first to match the order of ``collect_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
