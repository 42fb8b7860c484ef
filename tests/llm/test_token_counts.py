from functools import cache
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boardpress.llm import plans
from boardpress.llm.token_counts import JsonTokenizer, count_tokens
from boardpress.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edge_case_documents,
    read_table_rows,
)
from tests.support.tables import assert_same_rows


@cache
def library_count(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def own_count(name):
    tokenizer = JsonTokenizer(Path(vocabulary_path(name)).read_bytes())
    return lambda text: sum(map(tokenizer.count_pieces, tokenizer.segments(text)))


@pytest.mark.parametrize("name", [plans.WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=400)
@given(
    st.lists(
        st.text()
        | st.text(st.characters(max_codepoint=0x180))
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=4,
    )
)
def test_counts_summed_over_pre_tokens_match_library(name, parts):
    assert own_count(name)("".join(parts)) == library_count(name)("".join(parts))


def test_token_counts_match_library_for_latin_characters():
    for character in map(chr, range(0x250)):
        text = "{0} a{0}b 1{0}2 .{0}. '{0} {0}'s".format(character)
        assert own_count(plans.WORD_TOKENIZER)(text) == library_count(
            plans.WORD_TOKENIZER
        )(text), repr(character)


def test_query_matches_library(spark, generated_dir):
    expected = []
    for doc_id, text in read_table_rows(generated_dir, "documents", "doc_id", "text"):
        count = library_count(plans.WORD_TOKENIZER)(text)
        expected.append((doc_id, len(text.encode()), count, count > 2048))
    assert_same_rows(plans.token_counts(spark, generated_dir), expected)


@pytest.mark.parametrize(
    ("name", "max_frequent"),
    [(plans.WORD_TOKENIZER, 0), (plans.WORD_TOKENIZER, 500), (plans.PIECE_MODEL, 50)],
)
def test_handles_edge_case_rows_regardless_of_broadcast_size(spark, name, max_frequent):
    rows = edge_case_documents()
    expected = [
        (doc_id, len((text or "").encode()), library_count(name)(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(
            create_documents_df(spark, rows), vocabulary_path(name), max_frequent
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), vocabulary_path(plans.WORD_TOKENIZER)
        ).count()
        == 0
    )
