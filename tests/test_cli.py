"""End-to-end CLI tests, from SQL extraction to site audit."""

from datetime import datetime

import pytest

from boardpress.cli import main
from tests.support import plain
from tests.support.odd_tables import TEMPLATE, make_metric_csv, make_page
from tests.support.tables import read_folder_contents, write_warehouse


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "tables").mkdir()
    tables_dir = write_warehouse(
        tmp_path / "tables",
        markets=[(market_id, f"m{market_id}") for market_id in range(12)],
        boards=[("index.html", "site", 0, "plain"), ("other.html", "site", 1, "plain")],
        board_sources=[
            ("index.html", 0, "markets.csv"),
            ("other.html", 0, "markets.csv"),
        ],
        extract_files=[("markets.csv", make_metric_csv(2).encode())],
        extract_uploads=[
            (1, "markets.csv", make_metric_csv(3).encode(), datetime(2026, 9, 2))
        ],
        board_templates=[("plain", TEMPLATE)],
    )
    return lambda command, *args: main(
        [command, "--tables", tables_dir, *map(str, args)]
    )


def test_extract_build_and_check(run, tmp_path, capsys):
    sql = tmp_path / "query.sql"
    data = tmp_path / "data"
    out = tmp_path / "out"
    sql.write_text(
        "SELECT label FROM markets WHERE market_id < last_id ORDER BY market_id DESC"
    )
    assert run("build", "--data", data, "--out", out) == 1
    assert "missing" in capsys.readouterr().out
    assert run("check", "--out", out) == 1

    assert (
        run(
            "extract",
            sql,
            "markets.csv",
            "--data",
            data,
            "--var",
            "n=5",
            "--var",
            "last_id=2 * n + 1",
        )
        == 0
    )
    assert run("extract", sql, "markets.csv", "--data", data, "--var", "last_id=9") == 1
    assert (
        run(
            "build",
            "--data",
            data,
            "--out",
            out,
            "--built-at",
            "2026-09-01T09:00+09:00",
        )
        == 0
    )
    assert run("check", "--out", out) == 0
    page = read_folder_contents(out)["index.html"].decode()
    assert "20260901-000000" in page
    assert plain.decode_page_lines(page) == [
        "label",
        *(f"m{market_id}" for market_id in range(10, -1, -1)),
    ]
    assert run("build", "--out", out, "--only", "nothing") == 1


def test_extract_multiple_queries_and_transcode(run, tmp_path):
    short_sql = tmp_path / "short.sql"
    long_sql = tmp_path / "long.sql"
    data = tmp_path / "data"
    short_sql.write_text("SELECT label FROM markets LIMIT 9")
    long_sql.write_text("SELECT label FROM markets")
    assert (
        run("extract", short_sql, "short.csv", long_sql, "long.csv", "--data", data)
        == 1
    )
    (data / "korean.csv").write_bytes("똠\r\n1".encode("cp949"))
    assert run("transcode", "--data", data, "--out", tmp_path / "tidy") == 0
    assert read_folder_contents(tmp_path / "tidy" / "extracts") == {
        "long.csv": (data / "long.csv").read_bytes(),
        "korean.csv": "똠\n1\n".encode("utf-8-sig"),
    }


def test_resume_and_push(run, tmp_path):
    out = tmp_path / "out"
    assert run("build", "--out", out, "--built-at", "2026-09-01") == 0
    assert (
        run("build", "--out", out, "--built-at", "2026-09-02", "--only", "index") == 0
    )
    assert run("resume", "--out", out) == 0
    assert (out / "other.html").read_text() == make_page(
        make_metric_csv(2), "20260902-000000"
    )
    push_args = ["--push-id", "1", "--built-at", "2026-09-03", "--compact"]
    assert run("push", "--store", tmp_path / "store", "--out", out, *push_args) == 0
    assert (out / "other.html").read_text() == make_page(
        make_metric_csv(3), "20260903-000000"
    )


def test_check_and_release_edited_templates(run, tmp_path):
    templates = tmp_path / "templates"
    out = tmp_path / "out"
    releases = tmp_path / "releases"
    templates.mkdir()
    assert run("check-templates", "--templates", templates) == 1
    (templates / "plain").write_text(f"edited{TEMPLATE}")
    assert run("check-templates", "--templates", templates) == 0
    assert (
        run("release", "--templates", templates, "--out", out, "--releases", releases)
        == 0
    )
    pages = releases / "releases" / (releases / "live" / "site").read_text() / "pages"
    assert (pages / "index.html").read_text().startswith("edited") and not out.exists()


def test_pii_in_extract_is_detected_quarantined_and_withdrawn(
    spark, run, tmp_path, capsys
):
    sql = tmp_path / "query.sql"
    data = tmp_path / "data"
    out = tmp_path / "out"
    restricted = tmp_path / "locked"
    sql.write_text(
        "SELECT market_id AS id, if(market_id = 7, :text, label) AS label FROM markets ORDER BY 1"
    )
    # The email address is synthetic.
    assert (
        run(
            "extract",
            sql,
            "markets.csv",
            "--data",
            data,
            "--param",
            "text=o'neil@example.test",
        )
        == 0
    )
    assert run("screen", "--data", data) == 1
    assert "|markets.csv|      8|email|" in capsys.readouterr().out

    ingest_args = [
        "--restricted",
        restricted / "records",
        "--run-id",
        "1",
        "--schema",
        "id int, label string",
    ]
    assert run("ingest", "--data", data, "--out", tmp_path / "table", *ingest_args) == 0
    assert spark.read.parquet(f"{tmp_path}/table/v*").count() == 11
    assert run("build", "--data", data, "--out", out, "--allow-pii") == 0
    assert (
        run("withdraw", "--out", out, "--restricted", restricted, "--run-id", "1") == 1
    )
    assert "withdrawn" in (out / "index.html").read_text()


def test_refresh_without_orders_fails_and_writes_nothing(run, tmp_path):
    assert run("refresh", "--data", tmp_path / "data", "--as-of", "2026-08-31") == 1
    assert not (tmp_path / "data").exists()


def test_plans_can_be_listed_and_run(spark, run, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "row_count_gate" in capsys.readouterr().out
    assert run("run", "row_count_gate", "--save", tmp_path / "result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 12 * 44
