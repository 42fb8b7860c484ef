"""Tests for site releases and file-based templates. All contact details are synthetic."""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from boardpress.jobs import releases
from boardpress.operators.publishing.catalog import Catalog
from boardpress.operators.publishing.templates import validate_templates
from boardpress.sources.folders import read_folder
from boardpress.sources.template_folder import read_templates
from tests.support import plain
from tests.support.odd_tables import TEMPLATE, make_metric_csv, make_page
from tests.support.tables import (
    assert_same_rows,
    create_files_df,
    read_folder_contents,
    create_df,
    collect_tuples,
)

FIRST_DAY = datetime(2026, 9, 1)
SECOND_DAY = datetime(2026, 9, 2)
OLD_PAGES = ["a/1", "a/stray", "b/1", "b/stray", "c/1", "gone/1", "a"]


@pytest.fixture
def catalog(spark):
    boards = [
        ("a/1", "a", 0, "data"),
        ("a/2", "a", 1, "data"),
        ("b/1", "b", 0, "data"),
        ("b/2", "b", 1, "data"),
    ]
    sources = [
        ("a/1", 0, "shared"),
        ("a/2", 0, "only a"),
        ("b/1", 0, "shared"),
        ("b/2", 0, "only b"),
    ]
    return Catalog(
        create_df(spark, [*boards, ("c/1", "c", 0, "no script")], "boards"),
        create_df(spark, sources, "board_sources"),
        create_df(spark, [("data", TEMPLATE), ("no script", "<p>")], "board_templates"),
    )


def create_files_with_pii(spark, path):
    valid_files = dict.fromkeys(["shared", "only a", "only b"], make_metric_csv(2))
    return create_files_df(spark, valid_files | {path: "a\nb@example.test"})


def built_page_digests(build_date, *names):
    return dict.fromkeys(
        names,
        plain.sha256_hex(
            make_page(make_metric_csv(2), build_date.strftime("%Y%m%d-000000"))
        ),
    )


def old_page_digests(*names):
    return dict.fromkeys(names, plain.sha256_hex("old"))


def test_template_validation_reports_each_error_type(spark, tmp_path):
    files = {
        "unused": b"",
        "undecodable": "똠".encode("cp949") + TEMPLATE.encode(),
        "no_marker": b"<script>__baked_csv__",
        "marker_left": b"<script>__BUILD_ID__",
        "no_script": b"<SCRIPT>})('__BAKED_CSV__')",
        "marker_misplaced": b'<script>})("__BAKED_CSV__")',
        "ok": TEMPLATE.encode(),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    referenced = [name for name in [*files, "missing"] if name != "unused"]
    boards = create_df(
        spark,
        [(name, "s", position, name) for position, name in enumerate(referenced)],
        "boards",
    )
    source_rows = [
        (name, position, "f")
        for name in referenced
        if name != "marker_left"
        for position in (0, 1)
    ]
    sources = create_df(spark, source_rows, "board_sources")
    expected = [
        (
            name,
            name,
            int(name not in ("unused", "marker_left")),
            int(name == "marker_left"),
            plain.size(content),
        )
        for name, content in (files | {"missing": None}).items()
    ]
    results = validate_templates(boards, sources, read_folder(spark, str(tmp_path)))
    assert_same_rows(results.drop("content_sha256"), expected)
    assert set(referenced) - set(
        dict(collect_tuples(read_templates(boards, str(tmp_path))))
    ) == {"missing", "undecodable"}
    assert read_folder_contents(tmp_path) == files
