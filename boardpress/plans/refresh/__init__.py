"""Queries that extract results from the warehouse and refresh their stored copies."""

from __future__ import annotations

from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.functions.periods import (
    truncate_to_period,
    periods_between,
    add_periods,
    start_of_day,
)
from boardpress.jobs.incremental import StoredScorecard
from boardpress.jobs.refresh import ExtractVariables, refresh_markets, refresh_table
from boardpress.jobs.sql_extracts import refresh_queries, standard_extracts
from boardpress.operators import gates
from boardpress.operators.extracts.records import column_totals
from boardpress.operators.metrics.orders import daily_market_orders, deduplicate_orders
from boardpress.plans import schedule
from boardpress.sources.folders import open_files
from boardpress.sources.scratch import materialize, scratch_folder
from boardpress.sources.sql import run_query
from boardpress.sources.stores import DatasetTable
from boardpress.sources.warehouse import Warehouse

MONTHLY_SEGMENTS_QUERY = """
SELECT period, segment, count(*) AS n_orders, cast(coalesce(sum(amount), 0) AS decimal(28,2)) AS revenue
FROM (
    SELECT DISTINCT
        order_id, trunc(to_date(ordered_at), 'month') AS period,
        coalesce(segment, 'UNKNOWN') AS segment, amount
    FROM {orders}
    WHERE ordered_at >= cast(d0 AS timestamp_ntz) AND ordered_at < cast(d1 AS timestamp_ntz)
)
GROUP BY period, segment
"""


def sql_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return trailing-year orders and revenue by month and segment, using SQL with session variables."""
    return run_query(
        spark,
        MONTHLY_SEGMENTS_QUERY,
        variables={"d0": ":first_day", "d1": "add_months(d0, 12)"},
        tables={"orders": Warehouse(spark, tables_dir).orders},
        parameters={"first_day": schedule.TRAILING_YEAR_START},
    )


def row_count_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each market's monthly order count against the extract and build thresholds."""
    warehouse = Warehouse(spark, tables_dir)
    months = periods_between(F.lit(schedule.FIRST_MONTH), F.lit(schedule.CURRENT_MONTH))
    expected_keys = warehouse.markets.select(
        "market_id", F.explode(months).alias("period")
    )
    orders = deduplicate_orders(
        warehouse.orders, "market_id", truncate_to_period("ordered_at").alias("period")
    )
    return gates.row_count_gate(orders, expected_keys, ["market_id", "period"])


def guarded_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh each market's stored daily orders from the previous month to the current month."""
    warehouse = Warehouse(spark, tables_dir)
    markets = warehouse.markets.select("market_id")

    def extract_daily_orders(month: date) -> DataFrame:
        month_end = add_periods(F.lit(month), 1).cast("timestamp_ntz")
        in_month = (F.col("ordered_at") >= start_of_day(month)) & (
            F.col("ordered_at") < month_end
        )
        return daily_market_orders(warehouse.orders.filter(in_month)).join(
            markets, "market_id", "left_semi"
        )

    previous_orders = extract_daily_orders(schedule.PREVIOUS_MONTH)
    table = DatasetTable(
        spark,
        scratch_folder(spark, "daily-orders"),
        previous_orders.schema,
        ["market_id"],
    )
    table.upsert(previous_orders)
    report = refresh_table(table, extract_daily_orders(schedule.CURRENT_MONTH), markets)
    stored_stats = (
        table.read()
        .groupBy("market_id")
        .agg(
            F.count("*").alias("n_stored"),
            F.sum("n_orders").alias("stored_orders"),
            F.max("order_date").alias("latest_date"),
        )
    )
    return (
        report.outcomes.select("market_id", "status", "n_candidate")
        .join(stored_stats, "market_id", "left")
        .fillna({"n_stored": 0, "stored_orders": 0})
    )


def refresh_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each market's scorecard, growth and first-order extracts, rejecting any with too few rows."""
    report = refresh_markets(
        Warehouse(spark, tables_dir),
        scratch_folder(spark, "data"),
        ExtractVariables(schedule.AS_OF),
    )
    return report.outcomes.select(
        "market_id", "extract_kind", "n_rows", "status", "control_total"
    )


def refresh_sql_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the standard SQL extracts at month end and early the next month, and summarize the output files."""
    warehouse = Warehouse(spark, tables_dir)
    folder = scratch_folder(spark, "data")
    source_tables = {"orders": warehouse.orders, "signups": warehouse.signups}

    def run_refresh(as_of: date) -> DataFrame:
        outcomes = refresh_queries(
            spark, standard_extracts(as_of), folder, source_tables
        ).outcomes
        files = open_files(outcomes.select("path"), folder)
        stored_totals = column_totals(
            files, ["path"], lambda column_name: column_name.startswith("n_")
        )
        return materialize(
            outcomes.join(stored_totals, "path", "left").select(
                F.lit(as_of).alias("as_of"),
                F.substring_index("path", ".", 1).alias("job"),
                "n_rows",
                "status",
                "header",
                F.col("n_records").alias("n_stored"),
                F.col("control_total").cast("long"),
            )
        )

    return reduce(DataFrame.union, map(run_refresh, schedule.SQL_REFRESH_DAYS))


def scorecard_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a stored scorecard from incremental loads, updating the months affected by each load."""
    orders = Warehouse(spark, tables_dir).orders
    scorecard = StoredScorecard(spark, scratch_folder(spark, "scorecard"))
    for batch_id, (start, end) in enumerate(
        pairwise([None, *schedule.LOAD_BOUNDARIES, None]), start=1
    ):
        batch_df = (
            orders.filter(F.col("received_at") >= start_of_day(start))
            if start
            else orders
        )
        batch_df = (
            batch_df.filter(F.col("received_at") < start_of_day(end))
            if end
            else batch_df
        )
        scorecard.absorb(batch_df, label=str(batch_id))
    return scorecard.read().withColumn("last_load", F.col("last_load").cast("int"))
