"""Tests for chat layouts and templates. All conversations are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from orderhouse.llm.chat_layouts import (
    Layout,
    Messages,
    Turn,
    collect_turns,
    profile_layouts,
    with_turns,
)
from orderhouse.llm.chat_template import (
    ChatTemplate,
    round_trip_digests,
    with_formatted_text,
)
from tests.llm.corpus import uses_python_udf, with_conflicting_columns

EXCHANGE = [("user", "Q"), ("assistant", "A")]
TURNS_SCHEMA = "id int, turns array<struct<role: string, text: string>>"
TURN_ROW_SCHEMA = "conv_id long, turn long, role string, text string"


def records(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return spark.createDataFrame(list(enumerate(texts)), "id int, record string")


def collect_conversations(df):
    return [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns])
        for row in sorted(df.collect())
    ]


def test_all_layouts_normalize_to_canonical_turns(spark):
    parts = [{"type": "image"}, {"type": "text", "text": "A"}]
    values = [
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": parts, "role": "assistant"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        {"instruction": "Q", "input": "", "output": "A", "meta": {"tags": ["x"]}},
        {"instruction": "Q", "context": None, "response": "A"},
        {"completion": "A", "prompt": "Q", "system": None},
        {"system": "S", "instruction": "Q", "input": "I", "output": 42},
    ]
    df = with_turns(records(spark, values))
    assert collect_conversations(df) == [
        ("messages", EXCHANGE),
        ("speakers", EXCHANGE),
        ("instruction", EXCHANGE),
        ("instruction_with_context", EXCHANGE),
        ("completion", EXCHANGE),
        ("instruction", [("system", "S"), ("user", "Q\n\nI"), ("assistant", "42")]),
    ]
    assert not uses_python_udf(with_formatted_text(df))


def test_custom_nested_layout(spark):
    parts = [
        Turn("system", ["ticket.topic"]),
        Messages("ticket.log", "by", "body.text"),
    ]
    value = {"ticket": {"topic": "T", "log": [{"by": "user", "body": {"text": "Q"}}]}}
    df = with_turns(records(spark, [value]), layouts=[Layout("ticket", parts)])
    assert collect_conversations(df) == [("ticket", [("system", "T"), ("user", "Q")])]
    with pytest.raises(ValueError, match="same fields"):
        with_turns(df, layouts=[Layout("one", parts), Layout("other", parts)])


def test_edge_case_records_are_not_dropped(spark):
    ambiguous = {"prompt": "Q", "completion": "A", "response": "B"}
    null_messages = {"messages": [{"role": None, "content": None}, None]}
    values = [
        None,
        "",
        "{broken",
        "[1]",
        {"title": "x"},
        ambiguous,
        null_messages,
        null_messages,
    ]
    df = with_conflicting_columns(records(spark, values))
    result = with_formatted_text(with_turns(df.withColumn("turns", F.lit(0))))
    assert (
        collect_conversations(result)
        == [(None, None)] * 6 + [("messages", [("", ""), ("", "")])] * 2
    )
    assert result.filter(F.isnull("formatted")).count() == 6
    layout_counts = {
        (r.layout, *r.paths): r.records for r in profile_layouts(df).collect()
    }
    assert layout_counts[None, "title"] == 1
    assert (
        layout_counts["messages", "messages", "messages[].content", "messages[].role"]
        == 2
    )


def test_loss_mask_covers_exactly_the_escaped_assistant_text(spark):
    rows = [
        (7, 0, "user", "😀"),
        (7, None, None, None),
        (7, 1, "assistant", r"\ </turn>"),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, TURN_ROW_SCHEMA))
    formatted_df = with_formatted_text(collect_turns(df.fillna(2, ["turn"])))
    row = formatted_df.first()
    assert row.formatted == (
        "<turn>user\n😀</turn>\n<turn>assistant\n\\x5c \\x3c/turn></turn>\n<turn>\n</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"\x5c \x3c/turn>"
    ]

    (digest,) = round_trip_digests(formatted_df).collect()
    assert (digest.n_turns, digest.loss_chars, digest.formatted_chars) == (
        3,
        9,
        len(row.formatted),
    )
    assert digest.loss_sha256 == hashlib.sha256(rb"\ </turn>").hexdigest()
    assert round_trip_digests(with_formatted_text(collect_turns(df, 1))).collect() == [
        digest
    ]


def test_large_conversation_is_formatted_in_chunks(spark, as_if_large):
    turns_df = spark.range(50_000).selectExpr(
        "CAST(NULL AS BIGINT) AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "string(id) AS text",
    )
    chunks_df = with_formatted_text(collect_turns(turns_df))
    assert chunks_df.agg(F.max(F.size("turns"))).first()[0] == 256
    (digest,) = round_trip_digests(chunks_df).collect()
    full_text = "".join(map(str, range(50_000)))
    assert digest.loss_sha256 == hashlib.sha256(full_text.encode()).hexdigest()


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")]
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        template.start,
        template.end,
        template.end[:3],
        template.end[1:],
        *"\\\n<😀",
    ]
    fragments += ["x5c", "x3c", "x0a"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n % 6)
        ]
        for n in range(400)
    ]
    chats.append([("assistant", f"é{template.end}" * 200_000)])
    df = with_formatted_text(
        spark.createDataFrame(list(enumerate(chats)), TURNS_SCHEMA), template
    )
    parsed_df = df.select(
        "id",
        template.parse(df.formatted),
        template.text_under_loss(df.formatted, df.loss_spans),
    )
    for (_, turns, loss_text), chat in zip(
        sorted(parsed_df.collect()), chats, strict=True
    ):
        assert [tuple(turn) for turn in turns] == chat
        assert loss_text == "".join(text for role, text in chat if role == "assistant")


@pytest.mark.parametrize(
    "start, end", [("", "<e>"), ("##", "<e>"), ("<a", "<a>"), ("<\\", "<e>")]
)
def test_rejects_markers_that_cannot_be_escaped(start, end):
    with pytest.raises(ValueError):
        ChatTemplate(start, end)


def test_empty_table(spark):
    assert with_formatted_text(with_turns(records(spark, []))).isEmpty()
    empty_df = collect_turns(spark.createDataFrame([], TURN_ROW_SCHEMA))
    assert round_trip_digests(with_formatted_text(empty_df)).isEmpty()
