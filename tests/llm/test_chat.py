"""Tests for chat layouts and template round trips. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import get_query_plan
from tests.samples import make_df, collect_rows
from tidegate.llm import chat_format, chat_layouts, chat_turns
from tidegate.llm.chat_format import PART_KEYS, DEFAULT_TEMPLATE, ChatTemplate
from tidegate.llm.chat_layouts import ChatLayout, TurnSpec

SAMPLE_TURNS = [("user", "q"), ("assistant", "a")]
TURNS_DDL = "conv_id long, turn long, role string, text string"


def make_records_df(spark, *records):
    payloads = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = make_df(spark, "conv_id long, record string", enumerate(payloads))
    return df.withColumns(
        {name: lit(1) for name in ("fields", "layout", "turns", "pieces")}
    )


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def collect_layouts_and_turns(df) -> list[tuple]:
    rows = df.orderBy("conv_id").collect()
    return [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns]) for row in rows
    ]


def test_detects_layout_from_field_paths(spark):
    sharegpt_turns = [
        {"from": "human", "value": "q"},
        {"value": "a", "from": "gpt", "weight": 1},
    ]
    cases = [
        (
            messages(SAMPLE_TURNS) | {"id": 7, "meta": {"prompt": "x"}},
            "messages",
            SAMPLE_TURNS,
        ),
        (messages([(None, None)]), "messages", [("", "")]),
        (
            {"conversations": sharegpt_turns, "system": "s"},
            "conversations",
            [("system", "s"), *SAMPLE_TURNS],
        ),
        (
            {"completion": "a", "prompt": "q", "system": None},
            "prompt_completion",
            SAMPLE_TURNS,
        ),
        (
            {"question": "q", "answer": 4},
            "question_answer",
            [SAMPLE_TURNS[0], ("assistant", "4")],
        ),
        ({"instruction": "q", "input": "", "output": "a"}, "instruction", SAMPLE_TURNS),
        (
            {"instruction": "q", "input": "i", "output": "a"},
            "instruction",
            [("user", "q\n\ni"), SAMPLE_TURNS[1]],
        ),
        ({"prompt": "q"}, None, None),
        ({"messages": [{"speaker": "user", "content": "q"}]}, None, None),
        ({"messages": "none"}, None, None),
        # Deliberately corrupted records.
        ('{"prompt": "q", "completion": "a', None, None),
        ("[1]", None, None),
        ("", None, None),
        (None, None, None),
    ]
    result_df = chat_layouts.normalize_turns(
        make_records_df(spark, *(case[0] for case in cases))
    )
    assert collect_layouts_and_turns(result_df) == [case[1:] for case in cases]


def test_supports_nested_layouts_and_rejects_duplicates(spark):
    nested_layout = ChatLayout(
        "deep", (TurnSpec(("says",), role_field="who", within="data.log"),)
    )
    record = {
        "data": {
            "log": [{"who": role, "says": text} for role, text in SAMPLE_TURNS],
            "n": 2,
        }
    }
    result_df = chat_layouts.normalize_turns(
        make_records_df(spark, record), [nested_layout, *chat_layouts.LAYOUTS]
    )
    assert collect_layouts_and_turns(result_df) == [("deep", SAMPLE_TURNS)]
    expected_paths = ["data", "data.log", "data.log.says", "data.log.who", "data.n"]
    assert result_df.first().field_paths == expected_paths
    with pytest.raises(ValueError, match="same field paths"):
        chat_layouts.normalize_turns(
            make_records_df(spark), [nested_layout, nested_layout]
        )


def test_adversarial_text_round_trips_without_turn_injection(spark, capsys):
    rng = random.Random(6)
    fragments = [
        *DEFAULT_TEMPLATE.control_strings,
        *'\\<|>/s[]\n"$ é\x00',
        "\\\\",
        "\N{GRINNING FACE}",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(i % 6 + 1)
        ]
        for i in range(300)
    ]
    conversations += [
        [("assistant", "é" * 2_000_000)],
        SAMPLE_TURNS * 3000,
        SAMPLE_TURNS,
        SAMPLE_TURNS,
    ]
    formatted_df = chat_format.format_conversations(
        make_records_df(spark, *map(messages, conversations))
    )
    digests_df = chat_format.compute_audit_digests(formatted_df)

    def build_expected_row(conv_id: int, turns: list[tuple], full_text: str) -> tuple:
        counts = [
            full_text.count(control) for control in DEFAULT_TEMPLATE.control_strings
        ]
        assert counts == [len(turns)] * 3 + [0] * len(DEFAULT_TEMPLATE.reserved)
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (turns_text, loss_text)
        )
        return (
            conv_id,
            len(turns),
            turns_digest,
            len(loss_text),
            loss_digest,
            len(full_text),
        )

    assert collect_rows(digests_df) == [
        build_expected_row(conv_id, conversations[conv_id], full_text)
        for conv_id, full_text in collect_rows(formatted_df, "conv_id", "formatted")
    ]
    assert not {"Python", "Arrow", "Exchange"} & set(
        get_query_plan(digests_df, capsys).split()
    )


def test_formats_conversation_text_and_loss_mask(spark):
    records_df = make_records_df(
        spark, messages([("user", "é"), ("assistant", "a</s>")]), None
    )
    assert collect_rows(chat_format.format_conversations(records_df)) == [
        (
            0,
            "messages",
            "<|turn|>user<|text|>é</s><|turn|>assistant<|text|>a<\\/s></s>",
            [{"start": 51, "end": 57}],
        ),
        (1, None, None, None),
    ]


def test_aggregates_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    turns_df = make_df(spark, TURNS_DDL, [*rows, rows[1]])
    [conversation] = chat_turns.aggregate_turns(turns_df).collect()
    assert [turn.text for turn in conversation.turns] == ["", "a", "b", "b", "last"]
    assert chat_turns.aggregate_turns(turns_df.limit(0)).isEmpty()
    assert chat_format.format_conversations(make_records_df(spark)).isEmpty()


def format_in_parts(turns_df, part_bytes: int):
    aggregated_df = chat_turns.aggregate_turns(turns_df, part_bytes)
    parts_df = aggregated_df.withColumn(
        "record", chat_layouts.to_messages_record(col("turns"))
    )
    return chat_format.format_conversations(parts_df, keys=PART_KEYS)


def test_large_conversations_split_into_bounded_parts_and_round_trip(spark, at_scale):
    roles = ["user", "assistant"]
    conversations = {
        1: [(i, roles[i % 2], f"é</s>\\ {i}") for i in range(3000)],
        # Tied turn numbers, plus more duplicates of one row than fit in a single block.
        2: [(0, "assistant", f"{i:04}") for i in range(500)] + [(1, "user", "")] * 9000,
        3: [(0, "user", "q"), (1, "assistant", "a" * 50_000), (2, "user", "q")],
        4: [(0, "user", "q"), (1, "assistant", "a")],
        None: [(None, "assistant", f"{i:04}") for i in range(700)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(3).shuffle(rows)
    conflicting_columns = {
        name: lit(1) for name in ("part", "place", "count", "size", "large_id")
    }
    formatted_df = format_in_parts(
        make_df(spark, TURNS_DDL, rows).withColumns(conflicting_columns), 20_000
    )
    parts = formatted_df.orderBy("part").collect()
    digests = {
        row[0]: row[1:]
        for row in chat_format.compute_multipart_audit_digests(formatted_df).collect()
    }

    assert digests.keys() == conversations.keys()
    assert [part.conv_id for part in parts if part.part is None] == [4]
    assert max(len(part.formatted) for part in parts if part.conv_id != 3) < 20_000
    unsplit_df = chat_format.format_conversations(
        make_records_df(
            spark,
            *(messages(turn[1:] for turn in turns) for turns in conversations.values()),
        )
    )
    for (conv_id, turns), (_, full_text) in zip(
        conversations.items(),
        collect_rows(unsplit_df, "conv_id", "formatted"),
        strict=True,
    ):
        assert (
            "".join(part.formatted for part in parts if part.conv_id == conv_id)
            == full_text
        )
        turns_text = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (turns_text, loss_text)
        )
        assert digests[conv_id] == (
            len(turns),
            turns_digest,
            len(loss_text),
            loss_digest,
            len(full_text),
        )


def test_multipart_formatting_avoids_python_udfs_and_handles_empty_input(spark, capsys):
    turns_df = make_df(
        spark, TURNS_DDL, [(1, 0, "user", "q"), (1, 1, "assistant", "a")]
    )
    plan = get_query_plan(
        chat_format.compute_multipart_audit_digests(format_in_parts(turns_df, 1)),
        capsys,
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert chat_format.compute_multipart_audit_digests(
        format_in_parts(turns_df.limit(0), 1)
    ).isEmpty()
    with pytest.raises(ValueError, match="at least one byte"):
        chat_turns.aggregate_turns(turns_df, 0)


@pytest.mark.parametrize("turn_end", ["#", "a\\b", "###", "<s>x", ">>end"])
def test_rejects_template_that_cannot_round_trip(turn_end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=turn_end)
