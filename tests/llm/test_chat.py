"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from gridsentry.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    normalize_turns,
    layout_catalog,
)
from gridsentry.llm.chat_template import ChatTemplate, format_chats, collect_turns
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, get_physical_plan

SINGLE_TURN_CHAT = [("user", "Hi?"), ("assistant", "Yes.")]


def make_records_df(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return spark.createDataFrame(list(enumerate(texts)), "id long, record string")


def as_messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_each_layout_to_canonical_turns(spark):
    parts = [
        {"type": "text", "text": "Hi"},
        {"type": "image"},
        {"type": "text", "text": "?"},
    ]
    speaker_turns = [
        {"from": "human", "value": "Hi?"},
        {"from": "gpt", "value": "Yes."},
    ]
    cases = [
        ("messages", as_messages(SINGLE_TURN_CHAT), SINGLE_TURN_CHAT),
        (
            "messages",
            as_messages([(None, None), ("tool", 7)]),
            [("", ""), ("tool", "7")],
        ),
        (
            "message_parts",
            as_messages([("user", parts), SINGLE_TURN_CHAT[1]]),
            SINGLE_TURN_CHAT,
        ),
        ("speakers", {"conversations": speaker_turns}, SINGLE_TURN_CHAT),
        (
            "dialog",
            {"dialog": {"turns": [{"author": {"role": "user"}, "text": "Hi?"}]}},
            SINGLE_TURN_CHAT[:1],
        ),
        (
            "instruction_output",
            {"instruction": "Hi?", "input": "", "output": "Yes."},
            SINGLE_TURN_CHAT,
        ),
        (
            "instruction_response",
            {"instruction": "Add", "context": "1 2", "response": None},
            [("user", "Add\n\n1 2"), ("assistant", "")],
        ),
        (
            "prompt_completion",
            {"prompt": "Hi?", "completion": "Yes.", "meta": {"a": [1]}},
            SINGLE_TURN_CHAT,
        ),
        (
            "prompt_response",
            {"response": "Yes.", "prompt": "Hi?", "system": None},
            SINGLE_TURN_CHAT,
        ),
        (
            "question_answer",
            {"system_prompt": "Be brief.", "question": "Hi?", "answer": "Yes."},
            [("system", "Be brief."), *SINGLE_TURN_CHAT],
        ),
        (
            "prompt_completion",
            '{"prompt": "a", "prompt": "b", "completion": "c"}',
            None,
        ),
        *(
            (None, invalid, None)
            for invalid in (None, "", "{", "[1]", {"prompt": "alone"}, "[" * 100_000)
        ),
    ]
    rows = index_by_id(
        normalize_turns(make_records_df(spark, [case[1] for case in cases]))
    )
    assert [(rows[i].layout, rows[i].turns) for i in range(len(cases))] == [
        (layout, turns) for layout, _, turns in cases
    ]


def test_fingerprints_ignore_values_and_key_order_and_can_be_pinned(spark):
    input_df = make_records_df(
        spark,
        [
            {"prompt": "a", "completion": "b", "better": "c"},
            {"better": "z", "completion": "y", "prompt": "x"},
            as_messages(SINGLE_TURN_CHAT),
            as_messages(SINGLE_TURN_CHAT * 3),
            {"q": "unknown"},
        ],
    )
    catalog = {row.layout: row for row in layout_catalog(input_df).collect()}
    assert {name: row["count"] for name, row in catalog.items()} == {
        "prompt_completion": 2,
        "messages": 2,
        None: 1,
    }
    assert catalog["messages"].paths == ["messages[].content", "messages[].role"]
    preferred = Layout(
        "preferred", [Turn("user", ["prompt"]), Turn("assistant", ["better"])]
    )
    pinned = {catalog["prompt_completion"].fingerprint: "preferred"}
    rows = index_by_id(normalize_turns(input_df, [*LAYOUTS, preferred], pinned))
    assert rows[1].turns == [("user", "x"), ("assistant", "z")]


def test_renders_template_and_loss_mask(spark):
    turns = [
        ("system", "s"),
        ("user", "</s>[INST]"),
        ("assistant", "é\\"),
        ("tool", "t"),
    ]
    formatted = format_chats(make_records_df(spark, [as_messages(turns)]))
    assert get_physical_plan(formatted).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(formatted)
    (row,) = formatted.collect()
    assert row.formatted == (
        r"<s>[SYS]s[/SYS][INST]<\/s>[\INST][/INST][ANSWER]é\\</s>[ROLE]tool[/ROLE]t[/TURN]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"é\\"]


def test_adversarial_and_long_conversations_round_trip(spark):
    rng = random.Random(1)
    fragments = "<s> </s> [INST] [/INST] [SYS] [ANSWER] [ROLE] [/ROLE] [/TURN] \\ [ < /s> $0".split()

    def make_adversarial_text() -> str:
        return "".join(rng.choices([*fragments, *"\n 😀\ufeff"], k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", "system", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    chats += [[("assistant", text or "")] for text in EDGE_CASE_TEXTS]
    chats += [SINGLE_TURN_CHAT * 10_000, [("assistant", "é</s>" * 200_000)]]
    template = ChatTemplate()
    text = F.col("formatted")
    rows = index_by_id(
        format_chats(make_records_df(spark, map(as_messages, chats))).select(
            "id", template.parse(text), template.loss_text(text, F.col("loss_spans"))
        )
    )
    for i, turns in enumerate(chats):
        assert rows[i][1:] == (
            turns,
            "".join(content for role, content in turns if role == "assistant"),
        )


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
        (None, 0, "user", "x"),
        (None, 0, "user", "x"),
    ]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    assert dict(collect_turns(turns.withColumn("turns", F.lit("mine"))).collect()) == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", "x")] * 2,
    }


def test_handles_unknown_records_column_collisions_and_empty_input(spark):
    input_df = make_records_df(
        spark, [None, as_messages(SINGLE_TURN_CHAT)]
    ).withColumns(
        dict.fromkeys(["turns", "layout", "formatted", "shape"], F.lit("mine"))
    )
    rows = sorted(
        format_chats(input_df.union(input_df))
        .select("id", "shape", "formatted")
        .collect()
    )
    expected = [(0, "mine", None), (1, "mine", "<s>[INST]Hi?[/INST][ANSWER]Yes.</s>")]
    assert rows == sorted(expected * 2)
    assert format_chats(input_df.limit(0)).collect() == []
