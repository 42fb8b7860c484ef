"""Plans that backtest each model on a period with known outcomes. Models and reports are saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpress.models import (
    adoption,
    anomalies,
    column_kinds,
    forecast,
    projection,
    propensity,
)
from boardpress.operators.extracts.metric_rows import METRIC_KEY, merge_by_key
from boardpress.plans import schedule
from boardpress.sources.scratch import scratch_folder
from boardpress.sources.warehouse import Warehouse


def first_order_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each recent signup's probability of a first order, using only signup features."""
    tables = Warehouse(spark, tables_dir)
    run = propensity.predict_first_orders(
        tables.signups,
        tables.orders,
        schedule.TRAINING_SIGNUPS_BEFORE,
        *schedule.SCORED_SIGNUPS,
    )
    return run.save(scratch_folder(spark, "first-order-model")).predictions


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each of last month's customers places no order this month."""
    tables = Warehouse(spark, tables_dir)
    run = propensity.predict_churn(
        tables.orders, tables.signups, schedule.PREVIOUS_MONTH
    )
    return run.save(scratch_folder(spark, "churn-model")).predictions


def pass_effect_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute propensity weights that make non-adopters comparable with self-selected pass adopters."""
    tables = Warehouse(spark, tables_dir)
    run = adoption.compute_propensity_weights(
        tables.orders, tables.passes, tables.signups, schedule.PASS_STUDY_QUARTER
    )
    return run.save(scratch_folder(spark, "pass-study")).predictions


def weekly_orders_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each market's orders eight weeks ahead and return the forecasts with actuals."""
    tables = Warehouse(spark, tables_dir)
    run = forecast.forecast_weekly_orders(
        tables.orders, tables.markets, schedule.FORECAST_START
    )
    return run.save(scratch_folder(spark, "forecast")).predictions


def growth_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project current customers by growth state two years ahead."""
    return projection.project_states(
        Warehouse(spark, tables_dir).orders, schedule.AS_OF
    )


def board_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find board metric values that are outliers given their series' level and seasonality."""
    tables = Warehouse(spark, tables_dir)
    metrics = merge_by_key(tables.sources, tables.files).select(*METRIC_KEY, "value")
    return anomalies.score_anomalies(metrics).filter("is_anomaly").drop("is_anomaly")


def pii_column_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each extract column's PII type, if any, from its values."""
    tables = Warehouse(spark, tables_dir)
    run = column_kinds.classify_columns(tables.files, tables.signups)
    return run.save(scratch_folder(spark, "column-model")).predictions
