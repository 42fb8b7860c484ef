"""Bytes to lines and records. The broken files here are made up for the tests."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardpress.operators.extracts.checks import find_source_errors
from boardpress.operators.extracts.decoding import decode_files, file_lines
from boardpress.operators.extracts.merging import merge_source_lines
from boardpress.operators.extracts.records import (
    explode_records,
    parse_files,
    read_by_position,
)
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    create_files_df,
    create_df,
    collect_tuples,
)

KOREAN_CSV = "지표,값\r\n똠방,1\r\n"


def create_single_board(spark, *contents):
    """Create the sources and files DataFrames for one board, with contents in order. None means a missing file."""
    sources_df = create_df(
        spark, [("board", i, str(i)) for i in range(len(contents))], "board_sources"
    )
    existing_files = {
        str(i): content for i, content in enumerate(contents) if content is not None
    }
    return sources_df, create_files_df(spark, existing_files)


def test_supported_encodings_decode_to_same_text(spark):
    codecs = {"utf8": "utf-8", "utf8_bom": "utf-8-sig", "cp949": "cp949"}
    files_df = create_files_df(
        spark, {name: KOREAN_CSV.encode(codec) for name, codec in codecs.items()}
    )
    decoded_df = decode_files(files_df).select("path", "encoding", "text", "fault")
    assert_same_rows(
        decoded_df, [(name, name, "지표,값\n똠방,1", None) for name in codecs]
    )


def test_decoding_matches_python_for_all_byte_pairs(spark):
    files = {f"{a}-{b}": bytes([a, b]) for a in range(256) for b in range(256)}
    expected = [
        (path, i, line)
        for path, data in files.items()
        for i, line in enumerate(plain.decode_lines(data))
    ]
    assert_same_rows(file_lines(create_files_df(spark, files)), expected)


def test_encoding_is_detected_per_file_not_per_line(spark):
    also_valid_utf8 = b"\xc3\xa9"
    files_df = create_files_df(
        spark, {"f": also_valid_utf8 + b"\n" + "똠".encode("cp949")}
    )
    assert [line for _, _, line in collect_tuples(file_lines(files_df))] == [
        also_valid_utf8.decode("cp949"),
        "똠",
    ]


def test_decoding_does_not_modify_session_config(spark):
    original_conf = spark.conf.getAll
    decode_files(create_files_df(spark, {"f": b"\xff"})).collect()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("contents", "expected"),
    [
        (["a,b\n", "a,b\n1,2\n"], ["a,b", "1,2"]),
        (["a,b\n1,2", "b,a\n1,2"], ["a,b", "1,2", "1,2"]),
        (["\n\na\n1\n\n2\n\n"], ["a", "1", "", "2"]),
        (["a\n1\r2\n"], ["a", "1\r2"]),
        (["a\r\r\n1"], ["a\r", "1"]),
        (["a\n1", None], []),
        (["a\n1", " \nb\n2"], []),
    ],
)
def test_merge_source_lines(spark, contents, expected):
    lines_df = merge_source_lines(*create_single_board(spark, *contents))
    assert_same_rows(lines_df.select("line_no", "line"), enumerate(expected))


@pytest.mark.parametrize(
    ("content", "code"),
    [
        (None, "missing"),
        (b"\xff\xff", "undecodable"),
        ("", "empty"),
        ("\n\n", "empty"),
        (" \na,b\n", "empty"),
        ("a,b\n", "no_rows"),
    ],
)
def test_find_source_errors(spark, content, code):
    assert collect_tuples(find_source_errors(*create_single_board(spark, content))) == [
        ("board", 0, "0", code)
    ]


def test_parsing_matches_reference_for_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\n\r', repeat=length)
    ]
    expected = [
        (text, i, tuple(fields))
        for text in texts
        for i, fields in enumerate(plain.parse_records(text.encode()))
    ]
    records_df = explode_records(
        parse_files(create_files_df(spark, {text: text for text in texts})), "path"
    )
    assert sorted(
        (path, i, tuple(fields)) for path, i, fields in collect_tuples(records_df)
    ) == sorted(expected)


def test_large_quoted_file_does_not_overflow_regex_stack(spark):
    escaped_field = 'say ""hi"",\n' * 50_000
    files_df = create_files_df(
        spark, {"f": f'a,b\n"{escaped_field}",1\n' + '"x",2\n' * 100_000}
    )
    counts_df = read_by_position(files_df, ["a", "b"]).groupBy("a", "b").count()
    assert_same_rows(
        counts_df, [(escaped_field.replace('""', '"'), "1", 1), ("x", "2", 100_000)]
    )


@settings(max_examples=5)
@given(
    st.lists(
        st.lists(st.text("a가\r ", max_size=3), max_size=5), min_size=1, max_size=6
    ),
    st.integers(1, 5),
)
def test_merged_line_numbers_are_contiguous_for_any_partitioning(
    spark, bodies, n_partitions
):
    texts = ["\n".join(["header", *body]) for body in bodies]
    sources_df, files_df = create_single_board(spark, *texts)
    lines_df = merge_source_lines(
        sources_df.repartition(n_partitions), files_df.repartition(n_partitions)
    )
    expected = [
        "header",
        *(line for text in texts for line in plain.decode_lines(text.encode())[1:]),
    ]
    assert_same_rows(lines_df.select("line_no", "line"), enumerate(expected))
