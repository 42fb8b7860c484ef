"""Tests for folder I/O, CSV sinks, SQL extracts and scratch storage."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from boardpress.sources import paths
from boardpress.sources.folders import fetch_files, read_folder, write_files
from boardpress.sources.scratch import materialize, scratch_folder, short_lived_scratch
from boardpress.sources.sql import run_query
from tests.support.plan_shapes import get_physical_plan
from tests.support.tables import (
    assert_same_rows,
    create_files_df,
    read_folder_contents,
    create_df,
    collect_tuples,
)

BOM = b"\xef\xbb\xbf"


def test_folder_round_trips_byte_for_byte(spark, tmp_path):
    folder = tmp_path / "폴더 100% [x]"
    files = {
        "top.csv": b"1",
        "a/empty.csv": b"",
        "a/b/c/d/한 글+%20[1].gz": b"\xff\0",
        "_a/_b": b"2",
        ".a/.b": b"3",
    }
    write_files(create_files_df(spark, files), str(folder))
    assert read_folder_contents(folder) == files
    (folder / f".{'0' * 32}.draft").write_text("left by a lost executor")
    actual = read_folder(spark, str(folder))
    assert_same_rows(actual.select("path", "content"), files.items())
    assert actual.filter(F.col("modified_at").isNull()).isEmpty()


def test_write_files_prevents_path_traversal(spark, tmp_path):
    file_paths = [
        "../up",
        str(tmp_path / "absolute"),
        "a",
        "a//b",
        "a/b",
        "a/./b",
        "",
        "x" * 300,
        "nul\0",
        ".escaped/x",
    ]
    files = create_files_df(spark, {path: path for path in file_paths})
    write_files(files, str(tmp_path / "out"))
    assert [child.name for child in tmp_path.iterdir()] == ["out"]
    fetched = fetch_files(files.select("path"), str(tmp_path / "out"))
    for actual in (fetched, read_folder(spark, str(tmp_path / "out"))):
        assert_same_rows(
            actual.select("path", "content"),
            [(path, path.encode()) for path in file_paths],
        )


def create_numbered_chunks_df(spark, path_expr):
    return spark.range(1000).selectExpr(
        f"{path_expr} AS path", "-id AS position", "id || ' ' AS content"
    )


def descending_numbers_bytes(start, stop):
    return "".join(f"{n} " for n in range(start - 1, stop - 1, -1)).encode()


def test_large_files_are_fetched_in_multiple_batches(spark, tmp_path):
    for i in range(40):
        (tmp_path / str(i)).write_bytes(bytes(9_000_000 + i))
    paths_df = spark.range(41).selectExpr("string(id) AS path")
    sizes = fetch_files(paths_df, str(tmp_path)).select(
        "path", F.octet_length("content")
    )
    assert_same_rows(
        sizes, [*((str(n), 9_000_000 + n) for n in range(40)), ("40", None)]
    )


def test_query_parameters_bind_as_literals_and_allow_predicate_pushdown(spark):
    injection = "it's' OR 1=1 -- {labels} \\ :n"
    labels = materialize(
        create_df(spark, [(injection, 1), ("other", 2)], "label string, n int")
    )
    query = "SELECT n, shout FROM {labels} WHERE label = :label AND n < doubled"
    variables = {"doubled": "2 * :n", "shout": ":label || '!'"}
    result = run_query(
        spark,
        query,
        variables,
        {"labels": labels},
        parameters={"label": injection, "n": 3},
    )
    assert collect_tuples(result) == [(1, injection + "!")]
    assert f"EqualTo(label,{injection}), LessThan(n,6)" in get_physical_plan(result)


def test_query_preserves_literal_braces(spark):
    query = "SELECT id, '{}{other}{{' FROM {numbers} WHERE string(id) RLIKE '[0-9]{4}'"
    assert collect_tuples(
        run_query(spark, query, tables={"numbers": spark.range(1001)})
    ) == [(1000, "{}{other}{{")]


def test_variables_resolve_in_order_and_are_scoped_to_query(spark):
    variables = {
        "d0": "DATE '2025-01-31'",
        "d1": "add_months(d0, 1)",
        "top": "(SELECT max(id) FROM range(5))",
    }
    result = run_query(
        spark,
        "SELECT d1, id FROM {numbers} WHERE id > top",
        variables,
        {"numbers": spark.range(6)},
    )
    with pytest.raises(AnalysisException):
        spark.sql("SELECT d0")
    assert collect_tuples(result) == [(date(2025, 2, 28), 5)]


def test_variables_are_dropped_when_query_fails(spark):
    with pytest.raises(AnalysisException):
        run_query(spark, "SELECT nonsense", {"d0": "1"})
    assert collect_tuples(run_query(spark, "SELECT d0", {"d0": "'again'"})) == [
        ("again",)
    ]


def test_rejects_sql_injection_in_variable_name(spark):
    with pytest.raises(ValueError, match="variable name"):
        run_query(spark, "SELECT 1", {"a` INT; --": "1"})


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    def input_files_exist(df):
        return all(paths.exists(spark, file) for file in df.inputFiles())

    before_df = materialize(spark.range(1))
    with short_lived_scratch():
        scoped_df = materialize(spark.range(2))
        assert scoped_df.count() == 2
    after_df = materialize(spark.range(3))
    assert [input_files_exist(df) for df in (before_df, scoped_df, after_df)] == [
        True,
        False,
        True,
    ]


def _mock_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_scratch_folder_requires_shared_checkpoint_dir():
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "x").startswith("hdfs:///shared/boardpress/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(_mock_cluster_session({}), "x")
