"""Tests for spaced-seed decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from itertools import combinations, groupby

import pytest

from tests.llm.corpus import (
    documents,
    in_order,
    collect_retained_rows,
    edge_case_rows,
    generate_words,
    replace_words,
    text,
)
from tests.samples import make_df, collect_rows
from tidegate.llm import decontamination
from tidegate.llm.spaced_seeds import SeedScheme

BENCHMARK_ITEM = generate_words("item", 13)


def make_benchmark_df(spark, *rows):
    return make_df(spark, "item_id long, text string", rows)


def brute_force_overlaps(words: list[str], item: list[str]) -> list[tuple[int, int]]:
    window_size = min(13, len(item))
    matched_positions = {
        pos
        for doc_start in range(len(words) - window_size + 1)
        for item_start in range(len(item) - window_size + 1)
        if sum(
            a != b
            for a, b in zip(
                words[doc_start : doc_start + window_size],
                item[item_start:],
                strict=False,
            )
        )
        <= (2 if window_size == 13 else 0)
        for pos in range(doc_start, doc_start + window_size)
    }
    runs = groupby(enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(pairs) for _, pairs in runs)]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "search", [decontamination.benchmark_overlaps, decontamination.item_overlaps]
)
def test_overlaps_match_brute_force(spark, search):
    rng = random.Random(7)
    items = [
        BENCHMARK_ITEM,
        generate_words("b", 8),
        generate_words("c", 12),
        generate_words("d", 45),
        ["la"] * 20,
    ]
    texts = [
        replace_words(BENCHMARK_ITEM, positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    for i in range(150):
        item = rng.choice(items)
        mutated_item = replace_words(
            item, rng.sample(range(len(item)), rng.randint(0, len(item) // 6))
        )
        prefix, suffix = (
            generate_words((i, side), rng.choice([0, 2, 30])) for side in "ab"
        )
        texts.append(
            [
                *prefix,
                *mutated_item[rng.choice([0, 0, 1, 5]) :],
                *suffix,
                *mutated_item[:14],
            ]
        )
    docs = documents(spark, enumerate(map(" ".join, texts)))
    overlaps_df = search(
        docs, make_benchmark_df(spark, *enumerate(map(" ".join, items)))
    )
    assert collect_rows(overlaps_df, "doc_key.id", "item_id", "start", "end") == [
        (doc_id, item_id, *span)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for span in brute_force_overlaps(words, item)
    ]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("max_contexts", [0, decontamination.MAX_CONTEXTS, 10**6])
def test_templated_item_overlaps_are_independent_of_max_contexts(spark, max_contexts):
    rng = random.Random(8)
    template = generate_words("template", 10)
    items = [
        [
            *generate_words((n, "a"), n % 4),
            *template,
            *generate_words((n, "b"), 1 + n % 9),
        ]
        for n in range(60)
    ]
    items += [generate_words("short", 8), BENCHMARK_ITEM, BENCHMARK_ITEM, ["la"] * 20]
    texts = [
        template,
        [],
        *(
            replace_words(BENCHMARK_ITEM, positions)
            for positions in combinations(range(13), 2)
        ),
    ]
    for i in range(120):
        first, second = (
            replace_words(item, rng.sample(range(len(item)), rng.randint(0, 3)))
            for item in rng.sample(items, 2)
        )
        texts.append([*first, *generate_words(i, rng.choice([0, 1, 15])), *second])
    texts += [[*generate_words("before", 3), *item] for item in items[-4:]]

    expected = []
    for doc_id, words in enumerate(texts):
        spans = [
            (*span, n)
            for n, item in enumerate(items)
            for span in brute_force_overlaps(words, item)
        ]
        for start, end, item_id in sorted(spans):
            if expected and expected[-1][0] == doc_id and start <= expected[-1][2]:
                _, start, prev_end, min_item_id = expected.pop()
                end = max(end, prev_end)
                item_id = min(item_id, min_item_id)
            expected.append((doc_id, start, end, item_id))
    overlaps_df = decontamination.benchmark_overlaps(
        documents(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, *enumerate(map(" ".join, items))),
        max_contexts=max_contexts,
    )
    assert (
        collect_rows(overlaps_df, "doc_key.id", "start", "end", "item_id") == expected
    )


def test_detects_and_drops_contamination_in_edge_case_rows(spark):
    leaked_text = " ".join(BENCHMARK_ITEM)
    benchmark_df = make_benchmark_df(
        spark,
        (1, leaked_text),
        (1, leaked_text),
        (None, text("x", 9)),
        (2, None),
        (3, "ka lo"),
    )
    contaminated_rows = [
        (1, f"{text(1, 100_000)}\n" + ", ".join(BENCHMARK_ITEM).upper() + "!"),
        (905, leaked_text),
        (None, leaked_text),
        (None, leaked_text),
        (2, text("x", 9)),
    ]
    clean_rows = [
        *edge_case_rows(),
        (3, "ka lo"),
        (4, " ".join(BENCHMARK_ITEM[:7])),
        (5, " ".join(BENCHMARK_ITEM[7:])),
    ]
    docs = documents(spark, [*contaminated_rows, *clean_rows])
    report_df = decontamination.detect_contamination(docs, benchmark_df)
    assert collect_rows(report_df, "doc_id", "contaminated") == in_order(
        [(row[0], True) for row in contaminated_rows]
        + [(row[0], False) for row in clean_rows]
    )
    decontaminated_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert collect_retained_rows(decontaminated_df, docs) == in_order(
        row[:2] for row in clean_rows
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, " ".join(BENCHMARK_ITEM))])
    benchmark_df = make_benchmark_df(spark, (1, " ".join(BENCHMARK_ITEM)))
    assert collect_rows(
        decontamination.detect_contamination(docs, make_benchmark_df(spark))
    ) == [(1, False, 0, [])]
    assert decontamination.detect_contamination(
        documents(spark, []), benchmark_df
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SeedScheme(masks=("1111111", "1110010111"))
