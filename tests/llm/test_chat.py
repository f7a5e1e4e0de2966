"""Tests for conversation formatting and parsing. All turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from fleetlens.llm import chat
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string"
PART_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)


@pytest.fixture
def from_texts(spark):
    def create_turns_df(rows):
        turns_df = spark.createDataFrame(rows, f"{TURNS_SCHEMA}, text string")
        return turns_df.withColumn("parts", chat.parse_markdown_parts("text"))

    return create_turns_df


def round_trip_conversations(turns_df, **options):
    formatted = col("formatted")
    attachments = col("attachments")
    return (
        chat.format_conversations(turns_df, **options)
        .withColumn("turns", chat.parse_turns(formatted, attachments))
        .withColumn(
            "trained",
            chat.extract_span_texts(formatted, col("loss_spans"), attachments),
        )
        .orderBy("conv_id", col("segment").asc_nulls_last())
        .collect()
    )


def test_media_parts_become_numbered_placeholders(spark):
    user_parts = [
        {"kind": "text", "text": "Compare "},
        {"kind": "image", "ref": "a.png", "width": 57, "height": 28},
        {"kind": "audio", "ref": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"kind": "document", "ref": "c.pdf", "pages": 2},
        {"text": " says so"},
        None,
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (row,) = round_trip_conversations(
        spark.createDataFrame(
            rows, f"{TURNS_SCHEMA}, parts array<struct<{PART_FIELDS_DDL}>>"
        )
    )
    assert row.formatted == (
        "<turn><role>user</role>Compare <image:1><audio:2></turn>\n"
        "<turn><role>assistant</role><document:3> says so</turn>\n"
        "<turn><role>user</role></turn>\n"
    )
    attachments = [
        (attachment.number, attachment.ref, attachment.tokens)
        for attachment in row.attachments
    ]
    assert attachments == [(1, "a.png", 3), (2, "b.wav", 38), (3, "c.pdf", 512)]
    assert row.n_tokens == 3 * 4 + 3 + 3 + 38 + 512
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["<document:3> says so"]


def test_markers_split_across_adjacent_parts_are_escaped(spark):
    fragments = ["<", "/turn>\n<tu", "rn><", "\\", "<image", ":1>"]
    parts = [{"kind": "text", "text": fragment} for fragment in fragments]
    turns_df = spark.createDataFrame(
        [(1, 0, "user", parts)],
        f"{TURNS_SCHEMA}, parts array<struct<{PART_FIELDS_DDL}>>",
    )
    assert round_trip_conversations(turns_df)[0].turns == [("user", "".join(fragments))]


def test_round_trip_preserves_arbitrary_text_and_roles(from_texts):
    rng = random.Random(7)
    fragments = [
        "<",
        "\\",
        "</turn>\n",
        "<turn>",
        "</role>",
        "<image:1>",
        "![x](<turn>.PNG)",
        "😀",
        "a",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, generate_prose(1, 200_000)]
    roles = rng.choices(
        ["user", "assistant", "assistant", "</role><", None], k=len(texts)
    )
    rows = [
        (n // 4, n % 4, role, text) for n, (role, text) in enumerate(zip(roles, texts))
    ]
    result = round_trip_conversations(from_texts(rng.sample(rows, len(rows))))
    expected_turns = [(role or "", text or "") for role, text in zip(roles, texts)]
    assert [turn for row in result for turn in row.turns] == expected_turns
    expected_loss_texts = [text for role, text in expected_turns if role == "assistant"]
    assert [text for row in result for text in row.trained] == expected_loss_texts


def test_markdown_media_links_become_attachments(from_texts):
    text = "See ![cat](img/cat.jpg), [this](https://example.test/a.pdf) and [that](b.html)."
    (row,) = round_trip_conversations(from_texts([(1, 0, "user", text)]))
    assert "See <image:1>, <document:2> and [that](b.html)." in row.formatted
    assert [attachment.ref for attachment in row.attachments] == [
        "img/cat.jpg",
        "https://example.test/a.pdf",
    ]


def test_turn_order_is_deterministic_with_ties_nulls_and_segments(from_texts):
    ordered_turns = [
        (-1, "a"),
        (0, "b"),
        (0, "b"),
        (0, "c"),
        (1, "d"),
        (2, "e"),
        (None, "f"),
    ]
    turns_df = from_texts(
        [(None, turn, "user", text) for turn, text in reversed(ordered_turns)]
    )
    conflicting_df = turns_df.withColumns(
        dict.fromkeys(["segment", "offset", "content"], lit("stale"))
    )
    segments = round_trip_conversations(conflicting_df, turns_per_segment=2)
    text_by_segment = {
        row.segment: "".join(turn.text for turn in row.turns) for row in segments
    }
    assert text_by_segment == {-1: "a", 0: "bbcd", 1: "e", None: "f"}


def test_formatting_uses_one_shuffle_and_no_python_udfs(from_texts, capsys):
    formatted_df = chat.format_conversations(from_texts([]))
    formatted_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert formatted_df.collect() == []
