"""Tests for chat snapshot deduplication and formatting. All chat turns defined here are synthetic."""

import random

import pytest

from riskloom.llm import chats
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    assert_equals_sql,
    assert_native_plan,
    generate_text,
    table,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _make_turns(conv_id, texts, step=1):
    return [
        (conv_id, i * step, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(texts)
    ]


def test_removes_duplicate_and_prefix_conversations(spark):
    conversations = {
        1: "a",
        2: "ab",
        3: "abcd",
        4: "abx",
        5: "abcd",
        6: "cbad",
        7: "bc",
        8: ["ab", ""],
    }
    rows = [
        turn
        for conv_id, texts in conversations.items()
        for turn in _make_turns(conv_id, texts, step=conv_id)
    ]
    formatted_df = chats.format_chats(
        with_clashing_columns(
            table(spark, [*rows, (9, 0, "system", "a")], TURNS_SCHEMA)
        )
    )
    assert_native_plan(formatted_df)
    assert get_physical_plan(formatted_df).count("Exchange hashpartitioning") == 1
    expected = [(3, 4, 2), (4, 3, 1), (6, 4, 1), (7, 2, 1), (8, 2, 1), (9, 1, 1)]
    assert (
        collect_sorted_rows(formatted_df, "conv_id", "n_turns", "n_copies") == expected
    )


def test_splits_long_conversations_and_marks_assistant_spans(spark):
    texts = ["hi \N{PEAR}", "yes </t><t>user", None, "no", "bye"]
    turns_df = table(
        spark, _make_turns(1, texts) + _make_turns(2, texts[:4]), TURNS_SCHEMA
    )
    parts = sorted(
        chats.format_chats(
            turns_df, chats.ChatTemplate("<t>", "</t>"), turns_per_part=2
        ).collect()
    )
    assert [row[:3] for row in parts] == [(1, 0, 2), (1, 1, 2), (1, 2, 1)]
    assert [row.text for row in parts] == [
        "<t>user\nhi \N{PEAR}</t>\n<t>assistant\nyes < /t>< t>user</t>\n",
        "<t>user\n</t>\n<t>assistant\nno</t>\n",
        "<t>user\nbye</t>\n",
    ]
    answers = [
        [row.text[start:end] for start, end in row.trained_spans] for row in parts
    ]
    assert answers == [["yes < /t>< t>user</t>"], ["no</t>"], []]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_shared_prefixes_and_edge_cases_match_sql(spark, tmp_path):
    rng, rows = random.Random(0), []
    for conv_id in range(300):
        rows += _make_turns(
            conv_id,
            ["hello", *rng.choices(["yes", "no", "", None], k=rng.randrange(6))],
        )
    rows += (
        rows[:20]
        + _make_turns(None, ["no id", "<|im_end|>"])
        + _make_turns(400, ["long", generate_text(0, 100_000)])
    )
    rows += [
        (401, None, "user", "last"),
        (401, 0, "user", "tie"),
        (401, 0, "user", "tied"),
        (401, 0, None, None),
    ]
    table(spark, rows, TURNS_SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    assert_equals_sql(
        chats.formatted_chats(spark, str(tmp_path)), tmp_path, chats.FORMATTED_CHATS_SQL
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_detects_prefixes_across_part_boundaries(spark):
    rng = random.Random(1)
    conversations = {
        i: ("ababab" + "".join(rng.choices("ab", k=4)))[i % 2 : rng.randint(2, 10)]
        for i in range(60)
    }
    conversations |= {60: "xyz", 61: "xxxbab", 62: "yyybab", 63: "q", None: "xxxbabxy"}
    rows = [
        turn
        for conv_id, texts in conversations.items()
        for turn in _make_turns(conv_id, texts)
    ]
    rows += rows[:30] + _make_turns(63, "q") * 5
    parts = chats.format_chats(
        table(spark, rows, TURNS_SCHEMA), turns_per_part=3
    ).collect()

    sequences = list(conversations.values())
    expected = set()
    for seq in {
        seq
        for seq in sequences
        if not any(other != seq and other.startswith(seq) for other in sequences)
    }:
        first_id = next(
            conv_id for conv_id, texts in conversations.items() if texts == seq
        )
        expected |= {
            (first_id, i // 3, len(seq[i : i + 3]), sequences.count(seq))
            for i in range(0, len(seq), 3)
        }
    assert len(parts) == len(expected) and {row[:4] for row in parts} == expected


def test_empty_input(spark):
    assert chats.format_chats(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_sample_conversations_match_sql(spark, small_book):
    assert_equals_sql(
        chats.formatted_chats(spark, small_book), small_book, chats.FORMATTED_CHATS_SQL
    )
