"""Tests for scans and shuffles in physical plans. test_plans checks every plan for scaling risks."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boardpress.operators.extracts import checks, decoding, metric_rows, records
from boardpress.operators.privacy import guard, sweeps
from boardpress.plans import metrics, refresh
from boardpress.session import temporary_settings
from boardpress.sources.warehouse import Warehouse
from tests.support.plan_shapes import get_physical_plan, find_scaling_risks


@pytest.fixture
def tables(spark, generated_dir):
    return Warehouse(spark, generated_dir)


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_detects_each_scaling_risk(spark):
    numbers = spark.range(0, 10, 1, 2)
    dfs_by_risk = {
        "cross join": numbers.join(numbers.toDF("other"), F.col("id") < F.col("other")),
        "Python UDF": numbers.select(F.udf(str, useArrow=False)("id")),
        "window without a partition key": numbers.select(
            F.lag("id").over(Window.orderBy(F.desc("id")))
        ),
    }
    for risk, df in dfs_by_risk.items():
        assert find_scaling_risks(get_physical_plan(df)) == [risk]


@pytest.mark.parametrize(
    "operator",
    [
        decoding.file_lines,
        records.profile_columns,
        checks.reconcile_counts,
        metric_rows.typed_records,
        sweeps.column_findings,
    ],
)
def test_per_file_operators_decode_once_without_shuffle(tables, operator):
    plan = get_physical_plan(operator(tables.table("extract_files")))
    assert plan.count("x-windows-949") == 1
    assert "Exchange" not in plan


def test_pii_gate_does_not_shuffle_file_contents(spark, tables):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            guard.evaluate_pii_gate(tables.sources, tables.table("extract_files"))
        )
    post_shuffle_plan, _, _ = plan.rpartition("Exchange")
    assert not re.search(r"\b(text|content)#", post_shuffle_plan)


def test_session_variable_filters_are_pushed_down(spark, generated_dir):
    plan = get_physical_plan(refresh.sql_extract(spark, generated_dir))
    assert (
        "GreaterThanOrEqual(ordered_at,2025-09-01T00:00), LessThan(ordered_at,2026-09-01T00:00)"
        in plan
    )


@pytest.mark.parametrize(
    "plan",
    [
        metrics.nsm_scorecard,
        metrics.weekly_scorecard,
        metrics.scorecard_period_comparison,
        metrics.growth_scoreboard,
        metrics.revenue_growth_accounting,
        metrics.rolling_active_customers,
        metrics.first_order_yoy,
        metrics.first_order_yoy_by_channel,
        metrics.pass_effect_study,
        metrics.order_value_confidence,
    ],
)
def test_period_comparisons_scan_orders_once(spark, generated_dir, plan):
    assert (
        get_physical_plan(plan(spark, generated_dir)).count("service_orders.parquet")
        == 1
    )
