"""Queries that run the streaming jobs to completion on replayed warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpress.sources.scratch import scratch_folder
from boardpress.sources.warehouse import Warehouse
from boardpress.streaming.arrivals import replay_table
from boardpress.streaming.orders import (
    track_daily_scorecard,
    track_first_orders,
    track_growth_states,
)
from boardpress.streaming.uploads import (
    track_latest_valid_extracts,
    validate_upload_stream,
)


def _replay_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return replay_table(
        Warehouse(spark, tables_dir), table, scratch_folder(spark, "landing")
    )


def stream_daily_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a daily scorecard from the order stream, handling replayed and late-arriving orders."""
    orders = _replay_table(spark, tables_dir, "service_orders")
    scorecard, query = track_daily_scorecard(
        orders, scratch_folder(spark, "daily-scorecard")
    )
    query.awaitTermination()
    return scorecard.read().drop("last_load").withColumnRenamed("period", "order_date")


def stream_growth_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each customer-month in the order stream as new, retained or returning."""
    orders = _replay_table(spark, tables_dir, "service_orders")
    states, query = track_growth_states(orders, scratch_folder(spark, "growth-states"))
    query.awaitTermination()
    return states.read()


def stream_first_second_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each account's first and second order from the signup and order streams."""
    signups = _replay_table(spark, tables_dir, "signups")
    orders = _replay_table(spark, tables_dir, "service_orders")
    accounts, query = track_first_orders(
        signups, orders, scratch_folder(spark, "first-orders")
    )
    query.awaitTermination()
    return accounts.read()


def stream_upload_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate uploaded extracts as they arrive, quarantine rejected ones and return the validation results."""
    uploads = _replay_table(spark, tables_dir, "extract_uploads")
    validator, query = validate_upload_stream(
        uploads, scratch_folder(spark, "screening")
    )
    query.awaitTermination()
    return validator.verdicts.read()


def stream_last_good_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process the upload stream and summarize the latest valid version of each extract."""
    uploads = _replay_table(spark, tables_dir, "extract_uploads")
    files = Warehouse(spark, tables_dir).files
    extracts, query = track_latest_valid_extracts(
        uploads, files, scratch_folder(spark, "last-good")
    )
    query.awaitTermination()
    return extracts.summary()
