"""Tests for extract refresh and folder load jobs, verified against their persisted output."""

import csv
import io
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from boardpress.jobs import loads, refresh
from boardpress.jobs.refresh import ExtractVariables, refresh_markets, refresh_table
from boardpress.jobs.sql_extracts import SqlExtract, refresh_queries
from boardpress.operators.metrics.first_orders import cohort_rates
from boardpress.operators.metrics.growth import growth_scoreboard
from boardpress.operators.metrics.scorecard import scorecard
from boardpress.sources.stores import ConcurrentUpdateError, DatasetTable
from boardpress.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.odd_tables import HEADER, make_metric_csv, make_page
from tests.support.plan_shapes import measuring
from tests.support.tables import (
    assert_same_rows,
    create_files_df,
    read_folder_contents,
    create_df,
    collect_tuples,
)

AS_OF = date(2026, 8, 31)
ROW_COUNTS = {"none": 0, "nine": 9, "ten": 10, "many": 15}


def create_results_df(spark, row_counts):
    return create_df(
        spark,
        [(path, n) for path, count in row_counts.items() for n in range(count)],
        "path string, n int",
    )


def create_expected_paths_df(spark):
    return create_df(spark, [(path,) for path in ROW_COUNTS], "path string")


def inject_query_failure(df):
    return df.withColumn("n", F.expr("if(n < 14, n, raise_error('query failed'))"))


def test_refresh_requires_at_least_ten_rows_to_replace_dataset(spark, tmp_path):
    old_df = create_results_df(spark, dict.fromkeys(ROW_COUNTS, 12))
    new_df = create_results_df(spark, ROW_COUNTS)
    table = DatasetTable(spark, str(tmp_path), old_df.schema, ["path"])
    table.upsert(old_df)
    with pytest.raises(Exception, match="query failed"):
        refresh_table(
            table, inject_query_failure(new_df), create_expected_paths_df(spark)
        )
    assert_same_rows(table.read(), collect_tuples(old_df))
    for _ in range(2):
        assert (
            refresh_table(table, new_df, create_expected_paths_df(spark)).n_failures
            == 2
        )
        assert_same_rows(
            table.read(),
            collect_tuples(
                create_results_df(spark, ROW_COUNTS | {"none": 12, "nine": 12})
            ),
        )


def test_stale_refresh_fails_without_overwriting_concurrent_update(
    spark, tmp_path, monkeypatch
):
    stale_df = create_results_df(spark, {"many": 11})
    newer_df = create_results_df(spark, {"many": 12})
    table = DatasetTable(spark, str(tmp_path), stale_df.schema, ["path"])
    original_count = refresh.count_expected

    def count_after_concurrent_refresh(*args):
        monkeypatch.undo()
        refresh_table(
            DatasetTable(spark, table.folder, newer_df.schema, ["path"]),
            newer_df,
            create_expected_paths_df(spark),
        )
        return original_count(*args)

    monkeypatch.setattr(refresh, "count_expected", count_after_concurrent_refresh)
    with pytest.raises(ConcurrentUpdateError):
        refresh_table(table, stale_df, create_expected_paths_df(spark))
    assert_same_rows(table.read(), collect_tuples(newer_df))


def test_refresh_scans_orders_once_with_bounded_shuffle(spark, large_dir, tmp_path):
    tables = Warehouse(spark, large_dir)
    with measuring(spark) as stats:
        refresh_markets(tables, str(tmp_path), ExtractVariables(AS_OF))
    assert "".join(stats.plans).count("service_orders.parquet") == 1
    assert stats.n_shuffled < 4.7 * tables.orders.count()


def test_undersized_or_failed_sql_extract_keeps_old_file_without_blocking_others(
    spark, tmp_path
):
    query = "SELECT id FROM {numbers} WHERE id < n ORDER BY id DESC"
    extracts = [
        SqlExtract("nine", query, {"n": "9"}),
        SqlExtract("without its variable", query),
        SqlExtract(
            "broken", "SELECT if(id < 14, id, raise_error('no')) AS id FROM {numbers}"
        ),
        SqlExtract("new/ten", query, {"half": "5", "n": "2 * half"}),
        SqlExtract("parts", query, {"n": "20"}, in_parts=True),
    ]
    for extract in extracts[:3]:
        (tmp_path / extract.path).write_text("old")
    report = refresh_queries(
        spark, extracts, str(tmp_path), {"numbers": spark.range(20)}
    )
    expected = [
        (9, "refused"),
        (None, "failed"),
        (None, "failed"),
        (10, "written"),
        (20, "written"),
    ]
    assert (
        collect_tuples(report.outcomes.select("n_rows", "status")) == expected
        and report.n_failures == 3
    )
    output_files = read_folder_contents(tmp_path)
    assert [output_files[extract.path] for extract in extracts[:3]] == [b"old"] * 3
    assert plain.decode_lines(output_files["new/ten"]) == [
        "id",
        *map(str, range(9, -1, -1)),
    ]
    assert spark.read.csv(str(tmp_path / "parts"), header=True).count() == 20


def test_load_quarantines_invalid_records_and_files_with_reason(spark, tmp_path):
    # The corrupt files are synthetic test data.
    files = {
        "mixed": make_metric_csv(1) + "soon,a,b,1\n",
        "other": "a\n1",
        "open": HEADER + '"',
        "noise": b"\xff",
    }
    loaded, quarantined = loads.load_metrics(
        create_files_df(spark, files), str(tmp_path / "load")
    )
    assert collect_tuples(loaded) == [
        ("mixed", 1, "ok", date(2024, 1, 1), "a", "visits", 100)
    ]
    assert sorted(collect_tuples(quarantined)) == [
        ("mixed", 2, "bad_period", ["soon", "a", "b", "1"]),
        ("noise", None, "undecodable", None),
        ("open", None, "badly_quoted", None),
        ("other", None, "bad_header", None),
    ]


def test_repeated_merge_writes_only_changed_rows(spark, tmp_path):
    sources = create_df(spark, [("board", 0, "f")], "board_sources")
    for text, n_rows_written in [
        (make_metric_csv(3), 3),
        (make_metric_csv(3), 3),
        (HEADER + "2024-01-01,a,visits,7", 4),
    ]:
        table = loads.merge_metrics(
            sources, create_files_df(spark, {"f": text}), str(tmp_path)
        )
        assert spark.read.parquet(f"{tmp_path}/*").count() == n_rows_written
    assert sorted(collect_tuples(table.read().select("value"))) == [
        (7,),
        (101,),
        (102,),
    ]


def test_transcode_quarantines_unreadable_files_unchanged(spark, tmp_path):
    loads.transcode(
        create_files_df(spark, {"a": "똠\r\n1".encode("cp949"), "b": b"\xff", "c": ""}),
        str(tmp_path),
    )
    assert read_folder_contents(tmp_path) == {
        "extracts/a": "똠\n1\n".encode("utf-8-sig"),
        "quarantine/undecodable/b": b"\xff",
        "quarantine/empty/c": b"",
    }


def test_page_data_is_recovered_byte_for_byte(spark, tmp_path):
    data = make_metric_csv(2).replace("\n", "\r\n").encode("utf-8-sig")
    pages = create_df(
        spark,
        [("s/a.html", None, make_page(data)), ("s/b.html", None, "")],
        "published_reports",
    )
    loads.recover_page_data(pages, str(tmp_path))
    assert read_folder_contents(tmp_path) == {"s/a.html.csv": data}


def test_invalid_manifest_is_quarantined_with_raw_body(spark, tmp_path):
    body = '{"build_id": "1", "boards": [{"out": "a"}]}'
    manifests = create_df(
        spark, [(1, "s", None, body), (2, "s", None, body[:-1])], "build_manifests"
    )
    entries, quarantined = loads.load_manifests(manifests, str(tmp_path / "load"))
    assert collect_tuples(entries.select("manifest_id", "dataset")) == [(1, "a")]
    assert collect_tuples(quarantined) == [(2, "s", None, body[:-1])]
