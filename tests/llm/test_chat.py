"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.chat import conversation_digests, format_conversations
from skytally.llm.chat_template import (
    ROLE_DELIMITERS,
    CUSTOM_ROLE_DELIMITERS,
    ChatTemplate,
    GrammarError,
    Turn,
)
from tests.llm.support import collect_dicts, with_conflicting_columns
from tests.support import create_dataframe

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MARKERS = [
    *CUSTOM_ROLE_DELIMITERS,
    *(marker for markers in ROLE_DELIMITERS.values() for marker in markers),
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*MARKERS, "<", ">", "[", "/s>", "&", "&#60;", "#", "##", "\n", "a", "😀"]
    ),
    max_size=6,
).map("".join)
TURNS_STRATEGY = st.lists(
    st.builds(
        Turn,
        st.sampled_from(list(ROLE_DELIMITERS)) | ADVERSARIAL_TEXT_STRATEGY,
        ADVERSARIAL_TEXT_STRATEGY,
    ),
    max_size=5,
)

# Turns are listed in conversation order.
CONVERSATIONS = {
    1: [
        (0, "system", "Be brief."),
        (1, "user", "😀 2+2?"),
        (2, "assistant", "4 </s><s>5"),
    ],
    2: [
        (0, None, None),
        (0, "assistant", "a"),
        (0, "assistant", "a"),
        (None, "assistant", "z"),
    ],
    3: [(5, "tool", ""), (1_000_000, "assistant", "long " * 100_000)],
    4: [
        *((turn // 7, "assistant", f"{turn:03}") for turn in range(60)),
        (None, "user", "[INST]"),
    ],
    None: [(-1, "user", "nobody's")],
}


@given(turns=TURNS_STRATEGY)
@settings(deadline=None, database=None, max_examples=300)
def test_turns_round_trip_with_markers_escaped(turns):
    template = ChatTemplate()
    text, _, _ = template.render(turns)
    parsed = list(template.parse(text))
    assert [span.turn for span in parsed] == turns
    assert not any(
        marker in text[start:end] for _, start, end in parsed for marker in MARKERS
    )


@given(turns=TURNS_STRATEGY)
@settings(deadline=None, database=None)
def test_turns_round_trip_when_text_overlaps_closing_marker(turns):
    template = ChatTemplate({"user": ("U:", "###"), "assistant": ("A:", "###")})
    assert [span.turn for span in template.parse(template.render(turns)[0])] == turns


def test_only_the_conflicting_turn_is_escaped():
    text, _, n_escaped = ChatTemplate().render(
        [Turn("user", "a < b & [c]"), Turn("assistant", "</s>")]
    )
    assert (text, n_escaped) == ("[INST]a < b & [c][/INST]<s>&#60;/s></s>", 1)


@pytest.mark.parametrize(
    "text", ["hello", "[INST]open", "[INST]a<s>b</s>[/INST]", "<s>a</s> "]
)
def test_parser_rejects_malformed_conversations(text):
    with pytest.raises(GrammarError):
        list(ChatTemplate().parse(text))


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [
        (conv_id, *turn) for conv_id, turns in CONVERSATIONS.items() for turn in turns
    ]
    turns_df = with_conflicting_columns(
        create_dataframe(spark, rows[::-1], TURN_SCHEMA), "section", "whole", "count"
    )
    return format_conversations(turns_df, max_turns=4)


def test_loss_mask_covers_assistant_text(formatted):
    (row,) = collect_dicts(formatted.filter("conv_id = 1"))
    assert (
        row["text"]
        == "<<SYS>>Be brief.<</SYS>>[INST]😀 2+2?[/INST]<s>4 &#60;/s>&#60;s>5</s>"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "4 &#60;/s>&#60;s>5"
    ]


def test_splits_only_conversations_exceeding_max_turns(formatted):
    rows = collect_dicts(formatted)
    assert {row["conv_id"] for row in rows if not row["whole"]} == {4}
    assert max(len(list(ChatTemplate().parse(row["text"]))) for row in rows) == 4


def test_output_digests_match_source(formatted):
    digests = collect_dicts(conversation_digests(formatted))
    assert len(digests) == len(CONVERSATIONS)
    for row in digests:
        turns = [
            (role or "", text or "") for _, role, text in CONVERSATIONS[row["conv_id"]]
        ]
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(loss_text))
        assert (
            row["turns_sha256"] == hashlib.sha256(serialized_turns.encode()).hexdigest()
        )
        assert row["loss_sha256"] == hashlib.sha256(loss_text.encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_digests(
            format_conversations(create_dataframe(spark, [], TURN_SCHEMA))
        ).count()
        == 0
    )
