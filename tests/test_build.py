"""Tests for the build jobs, verified through their output files. All PII is synthetic."""

import base64
import json
import random
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from boardpress.functions.payload import format_build_id
from boardpress.operators.publishing.catalog import Catalog
from boardpress.operators.publishing.manifests import (
    explode_manifest_entries,
    parse_manifests,
)
from tests.support.odd_tables import HEADER, TEMPLATE, make_metric_csv
from tests.support.tables import create_df, collect_tuples

BUILD_ID = "20260901-000000"
STUDY_TEMPLATE = "<script>__가__</script>"
FILES = {"첫째.csv": make_metric_csv(2), "second.csv": make_metric_csv(1, "b")}
MERGED_CSV = make_metric_csv(2) + make_metric_csv(1, "b").removeprefix(HEADER)


@pytest.fixture
def catalog(spark):
    boards = [
        ("s/growth.html", "s", 2, "data"),
        ("s/study.html", "s", 1, "study"),
        ("t/index.html", "t", 0, "data"),
    ]
    sources = [
        ("s/growth.html", 1, "첫째.csv"),
        ("s/growth.html", 4, "second.csv"),
        ("t/index.html", 0, "첫째.csv"),
    ]
    return Catalog(
        create_df(spark, boards, "boards"),
        create_df(spark, sources, "board_sources"),
        create_df(
            spark, [("data", TEMPLATE), ("study", STUDY_TEMPLATE)], "board_templates"
        ),
    )


def collect_statuses(report):
    return dict(collect_tuples(report.outcomes.select("dataset", "status")))


def test_build_id_uses_utc():
    assert (
        format_build_id(datetime(2026, 9, 1, 9, tzinfo=timezone(timedelta(hours=9))))
        == BUILD_ID
    )
