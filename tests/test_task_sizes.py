"""Tests that rows per task stay bounded in aggregations and sorts, even with few shuffle partitions."""

from datetime import date, datetime, timedelta

import pytest

from boardpress.operators import skew
from boardpress.operators.extracts.records import column_totals
from boardpress.plans.listing import all_plans
from boardpress.session import temporary_settings
from tests.support.plan_shapes import measuring, get_physical_plan
from tests.support.tables import (
    assert_same_rows,
    create_files_df,
    collect_tuples,
    write_warehouse,
)

N_ROWS, ROWS_PER_TASK = 12_000, 1000
SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def extract(cycle_offset):
    lines = (
        f"{date(2025, 1, 1) + timedelta(day)},s{segment},orders,{90_000 if day == 7 else 99 + day % (3 + cycle_offset)}"
        for day in range(30)
        for segment in range(4)
    )
    return "\n".join(["period,segment,metric,value", *lines]).encode()


def make_order(order_id):
    ordered_at = datetime(2025, 7, 1) + timedelta(order_id * 7 % 401)
    user_id = None if order_id % 11 == 0 else order_id % 3001
    return (
        order_id,
        user_id,
        order_id % 5 or None,
        ("a", "ALL", None)[order_id % 3],
        ordered_at,
        ordered_at,
        order_id % 90 or None,
    )


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory):
    file_ids = range(N_ROWS // 120)
    pushed_at = datetime(2026, 9, 1)
    return write_warehouse(
        tmp_path_factory.mktemp("sized"),
        service_orders=[make_order(i % (N_ROWS - 500)) for i in range(N_ROWS)],
        signups=[
            (i, datetime(2025, 6, 1) + timedelta(i % 350), i % 4) for i in range(3000)
        ],
        markets=[(1, "one", "north"), (2, "two", "north"), (3, "three", None)],
        extract_files=[(f"{i}.csv", extract(0), pushed_at) for i in file_ids],
        extract_uploads=[
            (i, f"{i // 2}.csv", extract(i % 3), pushed_at) for i in file_ids[:40]
        ],
        board_sources=[(f"{i // 2}.html", i % 2, f"{i}.csv") for i in file_ids],
    )


@pytest.fixture
def assert_bounded(spark, tables_dir, monkeypatch):
    """Check that a low ROWS_PER_TASK bounds task size in every stage without changing a plan's results."""

    def check_plan(plan_name):
        plan = all_plans()[plan_name]
        expected = collect_tuples(plan(spark, tables_dir))
        monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
        with temporary_settings(spark, SINGLE_PARTITION_CONF), measuring(
            spark
        ) as task_metrics:
            actual = plan(spark, tables_dir).toArrow()
        assert_same_rows(actual, expected)
        assert expected and task_metrics.rows_per_task < 2.5 * ROWS_PER_TASK

    return check_plan


def test_figure_history_task_size_is_bounded(assert_bounded):
    assert_bounded("figure_history")


@pytest.mark.parametrize("name", ["first_order_propensity", "first_order_yoy"])
def test_first_order_metrics_task_size_is_bounded(assert_bounded, name):
    assert_bounded(name)


def test_anomaly_detection_task_size_is_bounded(assert_bounded):
    assert_bounded("board_value_anomalies")


def test_control_totals_are_aggregated_before_sorting(spark):
    totals_df = column_totals(
        create_files_df(spark, {"a.csv": "m,n\n1,2\n3,4"}),
        ["path"],
        lambda col_name: col_name == "n",
    )
    assert "Sort" not in get_physical_plan(totals_df).rpartition("HashAggregate")[2]
    assert collect_tuples(totals_df) == [("a.csv", "m,n", 2, 6)]


def test_market_rollup_task_size_is_bounded(assert_bounded):
    assert_bounded("scorecard_market_rollup")


@pytest.mark.parametrize("name", ["nsm_scorecard", "small_cell_suppression"])
def test_scorecard_task_size_is_bounded(assert_bounded, name):
    assert_bounded(name)


def test_publishable_scorecard_task_size_is_bounded(assert_bounded):
    assert_bounded("publishable_scorecard")


def test_sql_extract_refresh_bounds_task_size_and_preserves_session_conf(
    spark, assert_bounded
):
    original_conf = spark.conf.getAll
    assert_bounded("refresh_sql_extracts")
    assert spark.conf.getAll == original_conf
