"""All conversations here are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardpress.llm import plans
from boardpress.llm.chat import (
    ChatTemplate,
    Turn,
    audit_formatting,
    format_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, read_table_rows
from tests.support.tables import assert_same_rows, create_df

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "[ROLE]", "[/ROLE]"]
FRAGMENTS += ["&#91;", "&#38;", "&", "#", "<", "[", "a\n"]
SHARED_END_MARKER_TEMPLATE = {"user": ("[U]", "##"), "assistant": ("[A]", "##")}
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate(SHARED_END_MARKER_TEMPLATE)]
)
@settings(max_examples=300)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_render_parse_round_trip(template, turns):
    assert (
        template.parse(
            template.begin + "".join("".join(template.render(turn)) for turn in turns)
        )
        == turns
    )


@pytest.mark.parametrize(
    ("text", "body"),
    [
        ("a[0] < b && c", "a[0] < b && c"),
        ("</s>[INST] a[0]", "&#60;/s>&#91;INST] a[0]"),
        ("&#91; & &#92;", "&#38;#91; & &#92;"),
    ],
)
def test_escapes_only_conflicting_content(text, body):
    assert ChatTemplate().render(Turn("user", text)) == ("[INST]", body, "[/INST]")


@pytest.mark.parametrize(
    "text",
    [
        "loose",
        "[INST]open",
        "[INST]a</s>",
        "[INST]a[/INST] ",
        "[/INST]",
        "[ROLE]a[/TURN]",
    ],
)
def test_parse_returns_none_for_malformed_input(text):
    assert ChatTemplate().parse(text) is None


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate({"user": ("[X]", "[/X]"), "assistant": ("[X]", "[/X]")}).render(
            Turn("user", "hello")
        )


def test_formats_text_with_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "é😀"),
        (1, 1, "user", "hi"),
        (2, 900, "tool", "x"),
        (2, 300, "user", "y"),
    ]
    formatted = (
        format_conversations(create_documents_df(spark, rows, SCHEMA))
        .orderBy("conv_id", "block", "part")
        .collect()
    )
    assert [(row.text, list(map(tuple, row.loss_spans))) for row in formatted] == [
        ("<s>[INST]hi[/INST][REPLY]é😀</s>", [(25, 27)]),
        ("<s>[INST]y[/INST]", []),
        ("[ROLE]tool[/ROLE]x[/TURN]", []),
    ]


def test_generated_edge_case_and_long_conversations_round_trip(spark, generated_dir):
    rows = read_table_rows(
        generated_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    rows += [
        (-1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS + FRAGMENTS)
    ]
    rows += [(-2, None, "assistant", "last"), (-2, -1, None, "first")]
    rows += [*[(-2, 0, "user", "b")] * 2, (-2, 0, "user", "a")]
    rows += [(None, turn, "assistant", f"{turn}</s>" * 2000) for turn in range(700)]
    result = audit_formatting(create_documents_df(spark, rows, SCHEMA))
    assert_same_rows(result.drop("formatted_chars"), expected_digests(rows))


def test_query_matches_brute_force(spark, generated_dir):
    rows = read_table_rows(
        generated_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    extra_rows = [(-1, 0, "user", "[/INST]"), (-1, 1, "assistant", "</s>")]
    result = plans.formatted_conversations(
        spark, generated_dir, create_df(spark, extra_rows, SCHEMA)
    )
    assert_same_rows(
        result.drop("formatted_chars"), expected_digests(rows + extra_rows)
    )


def test_handles_empty_table(spark):
    assert audit_formatting(create_documents_df(spark, [], SCHEMA)).count() == 0
