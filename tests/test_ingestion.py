"""Tests for ingesting CSV exports into a typed table. The contact details and corrupt files are synthetic."""

from datetime import date

import pytest

from boardpress.jobs.ingestion import ExportTable
from tests.support.tables import assert_same_rows, create_df, collect_tuples

SCHEMA = "id bigint, day date, `a.note` string"
HEADER = "id,day,a.note\r\n"
RECORDS = '1,2026-01-02,"똠\r\n""x"""\r\n\r\n2,,"call\n010-1234-5678"\r\n3,soon,\r\n4\r\n,, 010-1234\r\n'


@pytest.mark.parametrize("size", [9, 1000])
def test_loads_valid_records_and_rejects_invalid_files_entirely(
    spark, tmp_path, chunks_of, size
):
    chunks_of(size)
    files = {
        "loaded": (HEADER + RECORDS).encode("cp949"),
        "undecodable": (HEADER + RECORDS).encode() + b"\xff",
        "empty": b"\r\n" * 9,
        "badly_quoted": (HEADER + RECORDS + '5,,a"b"').encode(),
        "bad_header": ("day,id,a.note\n" + RECORDS).encode(),
        "only a header": HEADER.encode("utf-8-sig"),
    }
    for path, content in files.items():
        (tmp_path / path).write_bytes(content)
    paths_df = create_df(
        spark, [(path,) for path in [*files, "missing", "loaded"]], "path string"
    )
    table = ExportTable(
        spark, SCHEMA, str(tmp_path / "table"), str(tmp_path / "locked")
    )
    for _ in range(2 if size == 1000 else 1):
        report = table.ingest(paths_df, str(tmp_path), "week-36")

    rejected = ["undecodable", "empty", "badly_quoted", "bad_header", "missing"]
    assert_same_rows(report.failures, [(path, path, 0, 0) for path in rejected])
    accepted = [("loaded", "loaded", 2, 3), ("only a header", "loaded", 0, 0)]
    assert_same_rows(report.outcomes.filter("status = 'loaded'"), accepted)
    valid_records = [
        (1, 1, 1, date(2026, 1, 2), '똠\n"x"'),
        (5, 8, None, None, " 010-1234"),
    ]
    assert_same_rows(
        table.loaded.read(), [("loaded", *record) for record in valid_records]
    )
    assert sorted(
        collect_tuples(
            table.quarantine.read().select(
                "record_no", "first_line", "status", "fields"
            )
        )
    ) == [
        (2, 4, "pii", ["2", "", "call\n010-1234-5678"]),
        (3, 6, "malformed", ["3", "soon", ""]),
        (4, 7, "malformed", ["4"]),
    ]


def test_rejects_schema_with_reserved_column_names(spark, tmp_path):
    with pytest.raises(ValueError, match="taken"):
        ExportTable(
            spark, "Path string", str(tmp_path / "table"), str(tmp_path / "locked")
        )
