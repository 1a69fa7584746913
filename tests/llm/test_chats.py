"""Tests for chat layouts and templates. All turns are synthetic, including the adversarial ones."""

import json
import random

import pytest
from pyspark.sql import functions as F

from riskdesk.llm.chat_layouts import (
    LAYOUTS,
    FieldTurn,
    Layout,
    ListTurns,
    normalize_turns,
    group_turns,
    summarize_unmapped_schemas,
)
from riskdesk.llm.chat_template import ChatTemplate, format_chats
from riskdesk.workspace import materialize, create_small_dataframe
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.llm.corpora import assert_columns_unchanged, add_conflicting_columns

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXPECTED_TURNS]
CONTENT_PARTS = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "?"}]
SHAREGPT_MESSAGES = [
    {"from": "human", "value": "Q"},
    {"from": "gpt", "value": "A"},
    {"from": "tool"},
]
FORMAT_MAPPING_CASES = [
    ({"messages": MESSAGES, "meta": {"prompt": 1}}, "messages", EXPECTED_TURNS),
    (
        {"prompt": "Q", "system": "S", "messages": MESSAGES},
        "messages",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}, MESSAGES[1]]},
        "message_parts",
        [("user", "Q?"), EXPECTED_TURNS[1]],
    ),
    ({"conversations": SHAREGPT_MESSAGES}, "speakers", [*EXPECTED_TURNS, ("tool", "")]),
    ({"output": "A", "input": "", "instruction": "Q"}, "instruction", EXPECTED_TURNS),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        "instruction_with_context",
        [("user", "Q\n\nC"), EXPECTED_TURNS[1]],
    ),
    (
        {"prompt": "Q", "completion": None},
        "prompt",
        [EXPECTED_TURNS[0], ("assistant", "")],
    ),
    (
        {"question": "Q", "answer": 42},
        "question",
        [EXPECTED_TURNS[0], ("assistant", "42")],
    ),
]


def records(spark, *values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return materialize(
        create_small_dataframe(spark, list(enumerate(texts)), "id long, record string")
    )


def test_normalizes_each_layout_to_canonical_turns(spark):
    normalized_df = normalize_turns(
        records(spark, *(record for record, _, _ in FORMAT_MAPPING_CASES))
    )
    expected = [(i, *case[1:]) for i, case in enumerate(FORMAT_MAPPING_CASES)]
    assert collect_sorted_rows(normalized_df, "id", "layout", "turns") == expected


def test_fingerprint_ignores_key_order_values_and_metadata(spark):
    equivalent_records = {"prompt": "a", "completion": "b"}, {
        "id": [1],
        "completion": 2,
        "prompt": None,
    }
    normalized_df = normalize_turns(
        records(spark, *equivalent_records, {"prompt": "a"})
    )
    first, second, other = (
        row[1] for row in collect_sorted_rows(normalized_df, "id", "fingerprint")
    )
    assert first == second != other


def test_reports_unmapped_schemas_and_supports_custom_layouts(spark):
    nested = {"data": {"log": [{"who": {"name": "bot"}, "say": "A"}]}}
    input_df = records(spark, nested, nested, "{cut off", None, "[1]")
    assert collect_sorted_rows(
        summarize_unmapped_schemas(normalize_turns(input_df), depth=3)
    ) == [
        ([], 2),
        (["[]"], 1),
        (["data", "data.log", "data.log[]"], 2),
    ]
    custom_layout = Layout(
        "log", [ListTurns("data.log", "who.name", "say", roles={"bot": "assistant"})]
    )
    normalized_df = normalize_turns(input_df, layouts=[*LAYOUTS, custom_layout])
    assert (
        collect_sorted_rows(normalized_df, "turns")
        == [(None,)] * 3 + [([EXPECTED_TURNS[1]],)] * 2
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[T]", "</s>", ["$\\"])]
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(0)
    special_tokens = [template.turn_start, template.turn_end, *template.reserved]
    fragments = [
        *special_tokens,
        *"&# &#60; &#38;# &#10; & < [ |im_end|> 😀".split(),
        "\n",
        "",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(chat_id % 6)
        ]
        for chat_id in range(300)
    ]
    schema = "id long, turns array<struct<role: string, text: string>>"
    rendered_df = template.render(
        create_small_dataframe(spark, list(enumerate(chats)), schema)
    )
    loss_texts_col = template.texts_under_loss("formatted", "loss_spans")
    for chat_id, formatted, parsed, loss_texts in collect_sorted_rows(
        rendered_df.select(
            "id", "formatted", template.parse("formatted"), loss_texts_col
        )
    ):
        assert parsed == chats[chat_id]
        assert loss_texts == [
            text for role, text in chats[chat_id] if role == "assistant"
        ]
        assert [formatted.count(token) for token in special_tokens[:2]] == [
            len(parsed)
        ] * 2
        assert not any(token in formatted for token in template.reserved)


def test_formats_chats_without_python_udfs_or_shuffle(spark):
    long_text = "word </s> " * 200_000
    input_df = records(spark, *[{"prompt": "Q", "completion": "é"}] * 2, None)
    input_df = input_df.union(records(spark, {"prompt": "", "completion": long_text}))
    input_df = add_conflicting_columns(input_df, "_parsed", "_escaped")
    formatted_df = format_chats(input_df.withColumn("turns", F.lit("replaced")))
    null_row, long_row, *short_rows = collect_sorted_rows(
        formatted_df, "formatted", "loss_spans"
    )
    expected = "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\né<|im_end|>\n"
    assert short_rows == [(expected, [(expected.index("é"), 1)])] * 2 and null_row == (
        None,
        None,
    )
    assert long_row[1][0].length == len(long_text) + 4 * 200_000
    assert_columns_unchanged(formatted_df, input_df)
    assert not any(
        operator in get_query_plan(formatted_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert format_chats(records(spark)).isEmpty()


def test_groups_turns_in_order_and_splits_long_conversations(spark):
    rows = [
        (1, 2, "user", "c"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", None),
        (1, 0, None, "a"),
    ]
    rows += [(1, None, "user", "d"), *[(None, 0, "user", "e")] * 2]
    turns_df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    assert collect_sorted_rows(
        group_turns(add_conflicting_columns(turns_df, "part"), turns_per_part=2)
    ) == [
        (None, 0, [("user", "e")] * 2),
        (1, None, [("user", "d")]),
        (1, 0, [("", "a"), ("assistant", ""), ("user", "b")]),
        (1, 1, [("user", "c")]),
    ]


def test_rejects_ambiguous_layouts_and_markers(spark):
    conflicting_layout = Layout(
        "twin", [FieldTurn("user", "answer"), FieldTurn("assistant", "question")]
    )
    with pytest.raises(ValueError, match="same paths"):
        normalize_turns(records(spark), layouts=[*LAYOUTS, conflicting_layout])
    for marker in ("", "&x", "<<x"):
        with pytest.raises(ValueError):
            ChatTemplate(turn_start=marker)
