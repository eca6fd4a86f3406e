"""Tests for exact deduplication against a pure-Python reference."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    in_order,
    collect_retained_rows,
    edge_case_rows,
    get_query_plan,
    text,
)
from tests.samples import collect_rows
from tidegate.llm import bloom
from tidegate.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

ROWS = [
    *edge_case_rows(),
    *(
        (doc_id, "hot text" if doc_id % 3 == 0 else text(doc_id, 5))
        for doc_id in range(10, 310)
    ),
    (3, "a b"),
    (2, "a\t\x0b\x0c\r\n b"),
    (None, "a  b"),
    (4, " a b"),
    (5, "a\N{NO-BREAK SPACE}b"),
    (6, "A b"),
]


def expected_duplicate_groups() -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (row[0] is None, row[0])):
        normalized_text = re.sub(r"[ \t-\r]+", " ", row[1] or "")
        groups[hashlib.sha256(normalized_text.encode()).hexdigest()].append(row[:2])
    return groups


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("saturated", [False, True])
def test_assigns_duplicate_groups_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, saturated
):
    if saturated:
        saturated_filter = bloom.BloomFilter(
            spark.sparkContext.broadcast(np.full(8, 255, np.uint8))
        )
        monkeypatch.setattr(bloom, "build_filter", lambda *_, **__: saturated_filter)
    assert collect_rows(find_exact_duplicates(documents(spark, ROWS))) == in_order(
        (doc_id, members[0][0], len(members), rank == 0, digest)
        for digest, members in expected_duplicate_groups().items()
        for rank, (doc_id, _) in enumerate(members)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs = documents(spark, ROWS)
    expected = in_order(members[0] for members in expected_duplicate_groups().values())
    assert collect_retained_rows(drop_exact_duplicates(docs), docs) == expected


def test_unique_rows_are_not_shuffled(spark, capsys):
    plan = get_query_plan(find_exact_duplicates(documents(spark, ROWS[8:])), capsys)
    unique_branch = plan[plan.index("Union") : plan.index("FileScan")]
    assert "might_contain" in unique_branch and "Exchange" not in unique_branch


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        find_exact_duplicates(docs).isEmpty()
        and collect_retained_rows(drop_exact_duplicates(docs), docs) == []
    )
