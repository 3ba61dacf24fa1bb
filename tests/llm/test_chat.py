"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length

from orecart.llm import chat, jobs
from orecart.llm.tables import SCHEMAS, load
from orecart.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan

FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<text>",
    "<next>",
    "<",
    "\\",
    "turn>",
    "/turn>",
    "\n",
    "é🙂",
    "$1",
    " ",
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["conversations"])
    )


def make_edge_case_turns():
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "x<text>y"]
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(600)]
    rows = [
        (0 if i % 3 == 0 else rng.randrange(40), i - 9, rng.choice(roles), text)
        for i, text in enumerate(texts)
    ]
    return (
        rows
        + rows[:5]
        + [
            (1, None, "assistant", None),
            (None, 0, "user", "a"),
            (None, 0, "assistant", "b" * 10**6),
        ]
    )


def iter_ordered_conversations(rows):
    conversations = defaultdict(list)
    normalized_rows = [
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(normalized_rows, key=lambda row: row[:4]):
        conversations[conv_id].append((role, text))
    for conv_id, turns in conversations.items():
        yield conv_id, turns, "".join(
            text for role, text in turns if role == "assistant"
        )


def expected_digests(rows):
    for conv_id, turns, loss_text in iter_ordered_conversations(rows):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


@pytest.mark.parametrize("turns_per_segment", [1, 2, 64])
def test_merges_consecutive_same_role_turns_across_segment_boundaries(
    spark, monkeypatch, turns_per_segment
):
    monkeypatch.setattr(chat, "TURNS_PER_SEGMENT", turns_per_segment)
    rows = [
        (1, 3, "user", "Bye"),
        (1, 0, "user", "a < b"),
        (1, 2, "assistant", "</turn>"),
        (1, 1, "assistant", "Yes"),
    ]
    text = "<turn>user<text>a < b</turn>\n<turn>assistant<text>Yes<next><\\/turn></turn>\n<turn>user<text>Bye</turn>\n"
    assert_same_rows(
        chat.format_conversations(make_turns_df(spark, rows)),
        [(1, text, [(50, 3), (59, 8)])],
    )


def test_edge_case_turns_round_trip(spark):
    formatted_df = chat.format_conversations(
        make_turns_df(spark, make_edge_case_turns())
    )
    text = col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        chat.parse_turns(text),
        chat.extract_loss_text(text, col("loss_spans")),
    )
    assert_same_rows(parsed_df, iter_ordered_conversations(make_edge_case_turns()))
    audit_df = chat.audit_segments(
        chat.format_segments(make_turns_df(spark, make_edge_case_turns()))
    )
    assert_same_rows(
        audit_df.drop("formatted_chars"), expected_digests(make_edge_case_turns())
    )
    assert_same_rows(
        audit_df.select("conv_id", "formatted_chars"),
        formatted_df.select("conv_id", length(text)),
    )


def test_formats_all_conversations_without_python_udfs(spark, small_dir):
    df = load(spark, small_dir, "conversations")
    assert_same_rows(
        chat.audit_segments(chat.format_segments(df)).drop("formatted_chars"),
        expected_digests(df.collect()),
    )
    assert "Python" not in get_executed_plan(
        jobs.formatted_conversations(spark, small_dir)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.audit_segments(chat.format_segments(make_turns_df(spark, []))).count() == 0
    )
