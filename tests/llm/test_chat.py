"""Exact round-trip tests for chat formatting. The turns defined here are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cohortlens.llm.chat import ChatTemplate, Role
from cohortlens.llm.jobs import chat_digests
from tests.llm.rows import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_summaries(rows: list[tuple]) -> dict:
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    summaries = {}
    for conv_id, turns in chats.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        summaries[conv_id] = len(turns), full_sha, len(loss_text), loss_sha
    return summaries


def read_back(turns_df) -> dict:
    return {row.conv_id: tuple(row[1:5]) for row in chat_digests(turns_df).collect()}


def test_all_conversations_round_trip(spark, corpus_dir):
    path = f"{corpus_dir}/conversations.parquet"
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    assert read_back(spark.read.parquet(path)) == reference_summaries(rows)


def test_adversarial_and_edge_case_turns_round_trip_under_skew(spark, everything_hot):
    rng = random.Random(4)
    fragments = [
        "\\",
        "#",
        "###",
        "### ",
        "</turn>",
        "</tur",
        "\n",
        "Assistant: ",
        "😀",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "system", None, "", "User", "(a): ### +%é</turn>\n"]
    rows = [
        (
            rng.choice([1, 1, 2, None]),
            rng.choice([None, *range(40)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for _ in range(300)
    ]
    rows += rows[:20] + [(3, 0, "assistant", None), (4, 0, "assistant", "é#" * 500_000)]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert read_back(turns_df) == reference_summaries(rows)
    texts = [
        row.text
        for row in ChatTemplate().segments(turns_df).filter("part = 1").collect()
    ]
    assert not any("###" in text or "</turn>" in text for text in texts)


def test_texts_are_shuffled_once(spark, corpus_dir):
    digests_df = chat_digests(spark.read.parquet(f"{corpus_dir}/conversations.parquet"))
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_preserves_duplicate_turns_in_skewed_and_small_conversations(
    spark, everything_hot
):
    rows = [
        (1, 0, "user", "hi"),
        *[(1, 1, "assistant", "ok")] * 50,
        *[(2, 0, "user", "hi")] * 3,
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    assert read_back(turns_df) == reference_summaries(rows)
    text_segments = ChatTemplate().segments(turns_df).filter("part = 1").collect()
    assert sorted(row[:2] for row in text_segments) == [
        (conv_id, position + 1)
        for conv_id, n_turns in [(1, 51), (2, 3)]
        for position in range(n_turns)
    ]


def test_role_validation_reports_first_error(spark):
    expected = {
        "system user assistant": None,
        "user assistant tool tool assistant": None,
        "assistant": "bad_opening",
        "user user assistant": "bad_transition",
        "user assistant system user assistant": "bad_transition",
        "user assistant user": "bad_ending",
        "user robot assistant": "unknown_role",
    }
    rows = [
        (conv_id, turn, role, "hi")
        for conv_id, chat in enumerate(expected)
        for turn, role in enumerate(chat.split())
    ]
    rows += [(9, 0, "user", "hi"), (9, 1, "assistant", "hi"), (9, 1, "assistant", "hi")]
    actual = (
        chat_digests(spark.createDataFrame(rows, TURNS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert [row.first_problem for row in actual] == [
        *expected.values(),
        "bad_transition",
    ]
    assert [row.valid for row in actual] == [True, True] + [False] * 6


def test_custom_template(spark):
    roles = {
        "q": Role("Q", ("a",), may_open=True),
        "a": Role("A", ("q",), may_close=True, loss=True),
    }
    template = ChatTemplate(roles, "<|start|>", "\n", "<|end|>", loss_on_end=True)
    turns_df = spark.createDataFrame(
        [(1, 1, "a", "<|end|>"), (1, 0, "q", "why")], TURNS_SCHEMA
    )
    assert [
        (r.text, r.loss)
        for r in template.segments(turns_df).orderBy("position", "part").collect()
    ] == [
        ("<|start|>Q\n", False),
        ("why", False),
        ("<|end|>", False),
        ("<|start|>A\n", False),
        ("<\\|end|>", True),
        ("<|end|>", True),
    ]
    assert chat_digests(turns_df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        ChatTemplate(end="\n\n--\n")
