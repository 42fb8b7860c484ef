import hashlib
import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from boardpress.llm import plans, sentence_pieces
from boardpress.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from boardpress.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support.tables import assert_same_rows, create_df


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(plans.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=600)
@given(st.text() | st.text("ab ▁\n\r;)=-.the") | st.text(" \r", max_size=80))
def test_encode_matches_sentencepiece(model, library, text):
    assert model.encode(text) == pack_token_ids(library.encode(text))


@settings(max_examples=600)
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 280)
        | st.sampled_from([0, 1, 2, 28_705]),
        max_size=12,
    )
)
def test_decode_and_reencode_match_sentencepiece(model, library, ids):
    text = library.decode(ids) or ""
    assert model.decode(pack_token_ids(ids)) == text
    assert model.encode(text) == pack_token_ids(library.encode(text))


def test_handles_long_character_runs_and_full_cache(path, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_MEMO_ENTRIES", 200)
    model = PieceModel(Path(path).read_bytes())
    for text in [
        random_text(0, 2000),
        *(
            character * length + "x"
            for character in " -=a"
            for length in (*range(40), 5001)
        ),
    ]:
        assert model.encode(text) == pack_token_ids(library.encode(text))


def test_query_matches_sentencepiece(spark, generated_dir, library):
    expected = []
    for doc_id, text in read_table_rows(generated_dir, "documents", "doc_id", "text"):
        ids = library.encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), library.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(plans.piece_round_trips(spark, generated_dir), expected)


def test_encodes_and_decodes_edge_case_rows(spark, path, library):
    encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text in edge_case_documents()
    ]
    packed = [(doc_id, pack_token_ids(token_ids)) for doc_id, token_ids in encoded]
    assert_same_rows(
        encode_pieces(
            create_documents_df(spark, edge_case_documents()), f"file://{path}"
        ),
        packed,
    )
    decoded_df = decode_pieces(
        create_df(spark, [*packed, (99, None)], "doc_id long, ids binary"), path
    )
    assert_same_rows(
        decoded_df,
        [
            *((doc_id, library.decode(token_ids)) for doc_id, token_ids in encoded),
            (99, ""),
        ],
    )


def test_handles_empty_input(spark, path):
    assert encode_pieces(create_documents_df(spark, []), path).count() == 0
    assert (
        decode_pieces(create_df(spark, [], "doc_id long, ids binary"), path).count()
        == 0
    )


def test_decode_raises_on_out_of_range_token_id(spark, path, library):
    with pytest.raises(PythonException, match="IndexError"):
        decode_pieces(
            create_df(
                spark, [(1, pack_token_ids([len(library)]))], "doc_id long, ids binary"
            ),
            path,
        ).collect()
