"""Tests that byte-range reads match whole-file reads for any split boundaries. The malformed files are synthetic."""

import base64
import csv
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boardpress.functions.payload import PAGE_MARKERS
from boardpress.operators.extracts.borders import split_into_record_blocks
from boardpress.operators.extracts.decoding import file_lines
from boardpress.operators.extracts.records import (
    read_numbered_records,
    read_by_position,
)
from boardpress.sources.folders import open_files
from boardpress.sources.large_files import OpenFile, line_piece
from tests.support import plain
from tests.support.plan_shapes import refusing_scale_hazards
from tests.support.tables import assert_same_rows, create_df, collect_tuples

PAYLOADS = [
    base64.b64encode("똠,😀\n".encode() * 4 + end).decode()
    for end in (b"", b"b", b"bc", b"\xeb\x98", b"\x80")
]
PAYLOADS += [
    base64.b64encode(b"\x98" + b"a\n" * 16).decode(),
    "A" * 36,
    "A" * 39,
    "A" * 40,
    "QQ==" + "A" * 40,
]
PAGE_PARTS = [
    *PAGE_MARKERS,
    *(f"}})('{payload}{end}" for payload in PAYLOADS for end in ("", "')", "')")),
]
PAGE_PARTS += ["})('", "})(", "'", "=", "A", "é", PAYLOADS[0], *["')"] * 5]


@pytest.fixture
def stored(spark, tmp_path):
    """Return a helper that writes files to ``tmp_path`` and returns a DataFrame of their paths."""

    def write_files(files):
        for path, content in files.items():
            (tmp_path / path).write_bytes(content)
        return create_df(spark, [(path,) for path in files], "path string")

    return write_files


def encode_randomly(rng, text):
    content = text.encode(rng.choice(["utf-8", "utf-8-sig", "cp949"]), "ignore")
    return content + rng.choices([b"", b"\xff", "\n똠".encode("cp949")], [10, 1, 1])[0]


def random_csv(rng):
    def generate_field():
        text = "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "\r", "a", "똠", "é", "\ufeff"],
                k=rng.randint(0, 5),
            )
        )
        needs_quotes = any(char in text for char in '",\n') or rng.random() < 0.2
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes and rng.random() < 0.97
            else text
        )

    records = (
        ",".join(generate_field() for _ in range(rng.randint(1, 3)))
        for _ in range(rng.randint(1, 8))
    )
    text = "".join(rng.choice(["\n", "\r\n", "\n\r\n"]) + record for record in records)
    return encode_randomly(
        rng, text[rng.randint(0, 2) :] + rng.choice(["", "\r\n", "\n" * 12])
    )


def test_chunked_read_matches_reference_lines(stored, tmp_path, chunks_of):
    rng = random.Random(chunks_of(3))
    tokens = ["a", "똠", "é", " ", "\r", "\r\n", "\n", "\n" * 7, "\ufeff"]
    texts = ("".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(400))
    files = {
        str(i): encode_randomly(rng, text)
        for i, text in enumerate([*texts, "\n" * 20, "\r\n" * 9])
    }
    with refusing_scale_hazards():
        lines_df = file_lines(open_files(stored(files), str(tmp_path)))
    assert_same_rows(
        lines_df,
        [
            (path, *line)
            for path in files
            for line in enumerate(plain.decode_lines(files[path]))
        ],
    )


@pytest.mark.parametrize("size", [2, 19])
def test_chunked_read_matches_reference_records_and_start_lines(
    stored, tmp_path, chunks_of, size
):
    rng = random.Random(chunks_of(size))
    expected = set()
    files = {str(i): random_csv(rng) for i in range(300)}
    for path, content in files.items():
        line_no, lines = 0, plain.decode_lines(content)
        for record_no, fields in enumerate(plain.parse_records(content)):
            line_no = next(i for i in range(line_no, len(lines)) if lines[i])
            expected.add((path, None, record_no, line_no, "|".join(fields)))
            line_no += "".join(fields).count("\n") + 1
        if not plain.parse_records(content):
            expected.add(
                (
                    path,
                    plain.detect_file_error(content) or "badly_quoted",
                    None,
                    None,
                    None,
                )
            )
    assert {row[1] for row in expected} == {
        None,
        "undecodable",
        "empty",
        "badly_quoted",
    }

    with refusing_scale_hazards():
        records_df = read_numbered_records(open_files(stored(files), str(tmp_path)))
    actual = collect_tuples(
        records_df.withColumn("fields", F.array_join("fields", "|"))
    )
    assert set(actual) == expected
    assert sum(row[1] is None for row in actual) == sum(
        row[1] is None for row in expected
    )


def test_block_size_stays_bounded_with_malformed_quotes(stored, tmp_path, chunks_of):
    rows = b"1,2\n" * 500
    files = {
        "unclosed": b'a,"b\n' + rows,
        "inches": b'a,5" pipe\n' + rows + b'b,7" pipe\n',
    }
    chunk_size = chunks_of(50)
    blocks_df = split_into_record_blocks(open_files(stored(files), str(tmp_path)))
    assert (
        blocks_df.agg(F.max(F.col("stop") - F.col("start"))).first()[0]
        <= 2 * chunk_size
    )


def test_raises_when_file_is_replaced_between_passes(stored, tmp_path):
    source = open_files(stored({"f": b"old"}), str(tmp_path))
    stored({"f": b"newer"})
    with pytest.raises(Exception, match="Replaced while it was being read: f"):
        file_lines(source).collect()


@settings(max_examples=500)
@given(st.text("a똠 \r\n\n\ufeff", max_size=40), st.integers(1, 9))
def test_merged_chunks_match_whole_file_lines(text, chunk_size):
    data = f"\nheader{text}".encode()
    file = OpenFile(pa.BufferReader(data), len(data))
    chunks = [
        line_piece(file, offset, offset + chunk_size)
        for offset in range(0, len(data), chunk_size)
    ]
    first, *rest = (plain.decode_lines(chunk) for chunk in chunks if chunk is not None)
    assert first + [line for lines in rest for line in lines[1:]] == plain.decode_lines(
        data
    )
