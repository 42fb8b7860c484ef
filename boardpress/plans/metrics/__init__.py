"""Plans that compute metric tables from orders, signups and passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardpress.jobs.loads import release
from boardpress.operators.metrics import (
    accounts,
    estimates,
    first_orders,
    growth,
    passes,
    scorecard,
)
from boardpress.operators.metrics.orders import find_order_errors
from boardpress.plans import schedule
from boardpress.sources.scratch import scratch_folder
from boardpress.sources.stores import write_table
from boardpress.sources.warehouse import Warehouse


def nsm_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate ordering customers, orders and revenue by month and segment, with a monthly total."""
    return scorecard.scorecard(Warehouse(spark, tables_dir).orders)


def publishable_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the scorecard segments that have enough rows and contain no PII."""
    verdict_folder = scratch_folder(spark, "release-verdicts")
    return release(
        nsm_scorecard(spark, tables_dir), ["segment", "is_total"], verdict_folder
    )


def weekly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the weekly scorecard with week-over-week changes."""
    return scorecard.weekly_changes(Warehouse(spark, tables_dir).orders)


def scorecard_market_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up the monthly scorecard by market and region, with a grand total."""
    tables = Warehouse(spark, tables_dir)
    return scorecard.market_rollup(tables.orders, tables.markets)


def scorecard_period_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date comparisons for each scorecard metric."""
    return scorecard.period_comparison(Warehouse(spark, tables_dir).orders)


def late_order_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each month's metrics as first published and as restated for late-arriving orders."""
    return scorecard.restatements(Warehouse(spark, tables_dir).orders)


def small_cell_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a market scorecard that pools or suppresses cells with fewer than five customers."""
    tables = Warehouse(spark, tables_dir)
    return scorecard.suppress_small_cells(tables.orders, tables.markets)


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the data quality errors in orders that would distort the metrics."""
    tables = Warehouse(spark, tables_dir)
    errors = find_order_errors(tables.orders, tables.signups, tables.markets)
    return write_table(errors, scratch_folder(spark, "order-faults"))


def growth_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return growth.growth_scoreboard(Warehouse(spark, tables_dir).orders)


def revenue_growth_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each month's revenue change into new, reactivation, expansion, contraction and churn."""
    return growth.revenue_bridge(Warehouse(spark, tables_dir).orders)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cohort retention and cumulative revenue by months since the first order."""
    return growth.cohort_triangle(Warehouse(spark, tables_dir).orders)


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count active customers over rolling 1-, 7- and 28-day windows for every date."""
    return growth.rolling_active(Warehouse(spark, tables_dir).orders)


def first_order_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare first- and second-order rates per signup month, year over year."""
    tables = Warehouse(spark, tables_dir)
    return first_orders.cohort_rates(tables.signups, tables.orders, schedule.AS_OF)


def first_order_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the first-order rate by days since signup with the prior year's cohort at the same age."""
    tables = Warehouse(spark, tables_dir)
    return first_orders.conversion_curve(tables.signups, tables.orders, schedule.AS_OF)


def first_order_yoy_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose the year-over-year change in first-order rate into signup channel mix and rate effects."""
    tables = Warehouse(spark, tables_dir)
    return first_orders.channel_effects(
        tables.signups, tables.orders, schedule.MATURE_BEFORE
    )


def second_order_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily survival curve of time to second order for each year's new customers."""
    return first_orders.second_order_survival(
        Warehouse(spark, tables_dir).orders, schedule.AS_OF
    )


def pass_holder_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the monthly scorecard for orders with and without a membership pass."""
    tables = Warehouse(spark, tables_dir)
    return passes.scorecard_by_pass(tables.orders, tables.passes)


def pass_effect_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the difference-in-differences in orders between adopters and other customers, per adoption month."""
    tables = Warehouse(spark, tables_dir)
    return passes.adoption_effect(
        tables.orders, tables.passes, *schedule.PASS_STUDY_MONTHS
    )


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each account to a person using shared phone numbers, emails and advertising ids."""
    return accounts.link_accounts(Warehouse(spark, tables_dir).signups)


def first_order_rate_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare account-level and person-level first-order rates."""
    tables = Warehouse(spark, tables_dir)
    return accounts.conversion_by_person(
        tables.signups, tables.orders, schedule.MATURE_BEFORE
    )


def referral_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the root account and channel of each account's referral chain."""
    return accounts.trace_referrals(Warehouse(spark, tables_dir).signups)


def approx_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a customer sketch per market and month, then estimate distinct customers over longer periods."""
    sketches = estimates.build_customer_sketches(Warehouse(spark, tables_dir).orders)
    return estimates.estimate_customers(
        write_table(sketches, scratch_folder(spark, "sketches"))
    )


def approx_customer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of months."""
    return estimates.estimate_overlap(Warehouse(spark, tables_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and segment."""
    return estimates.estimate_order_quantiles(Warehouse(spark, tables_dir).orders)


def order_value_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each month's mean order value with a standard error clustered by customer."""
    return estimates.order_value_standard_error(Warehouse(spark, tables_dir).orders)
