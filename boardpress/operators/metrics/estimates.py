"""Approximate metrics from mergeable sketches of customers and order values, plus standard errors.

Sketches are bounded in size and built map-side, so hot keys do not skew
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import Grain, truncate_to_period, periods_between
from boardpress.operators.metrics.orders import (
    ALL,
    customer_months,
    exclude_guest_orders,
    or_unknown,
    segment_label,
    deduplicate_orders,
)
from boardpress.sources.scratch import materialize

# Sketch size parameters. HyperLogLog: standard error 0.6%, 32 KB. Theta: 0.4%, 512 KB, and exact
# up to 65,536 customers. KLL: normalised rank error below 0.1%.
HLL_LG_K = 15
THETA_LG_K = 16
KLL_K = 4096


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active customers per market and month, intended for storage."""
    return (
        exclude_guest_orders(orders)
        .groupBy("market_id", truncate_to_period("ordered_at").alias("month"))
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"))
    )


def estimate_customers(
    sketches: DataFrame, grains: Sequence[Grain] = ("month", "quarter", "year")
) -> DataFrame:
    """Estimate distinct customers per period, by market and overall, using only the sketches."""
    periods = F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                truncate_to_period("month", grain).alias("period"),
            )
            for grain in grains
        )
    )
    areas = F.array(or_unknown(F.col("market_id").cast("string")), F.lit(ALL))
    return (
        sketches.select("*", F.inline(periods))
        .withColumn("area", F.explode(areas))
        .groupBy("grain", "period", "area")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"))
    )


def estimate_overlap(orders: DataFrame) -> DataFrame:
    """Estimate customer overlap for each pair of months by intersecting monthly theta sketches.

    The self-join is on months rather than customers, so its size is independent of order volume.
    """
    sketches = materialize(
        exclude_guest_orders(orders)
        .groupBy(truncate_to_period("ordered_at").alias("period"))
        .agg(F.theta_sketch_agg("user_id", THETA_LG_K).alias("sketch"))
    )
    latest_period = sketches.agg(F.max("period")).scalar()
    overlap = F.theta_sketch_estimate(
        F.theta_intersection("earlier_sketch", "later_sketch")
    )
    return (
        sketches.toDF("earlier_period", "earlier_sketch")
        .withColumn("from_then_on", periods_between("earlier_period", latest_period))
        .withColumn("later_period", F.explode("from_then_on"))
        .filter(F.col("later_period") > F.col("earlier_period"))
        .join(sketches.toDF("later_period", "later_sketch"), "later_period")
        .select("earlier_period", "later_period", overlap.alias("approx_shared"))
    )


def estimate_order_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per month and segment. Each result is an actual order amount.

    The sketch stores integer cents because doubles lose precision on large amounts.
    """
    order_amounts = deduplicate_orders(
        orders.filter(F.col("amount").isNotNull()),
        truncate_to_period("ordered_at").alias("period"),
        segment_label(),
        (F.col("amount") * 100).cast("long").alias("cents"),
    )
    sketches = order_amounts.groupBy("period", "segment").agg(
        F.count("*").alias("n_orders"),
        F.kll_sketch_agg_bigint("cents", KLL_K).alias("sketch"),
    )

    def estimate_percentile(percentile: int):
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    return sketches.withColumns(
        {
            f"p{percentile}": estimate_percentile(percentile)
            for percentile in percentiles
        }
    ).drop("sketch")


def order_value_standard_error(orders: DataFrame) -> DataFrame:
    """Compute each month's mean order value and its standard error, clustered by customer.

    The cluster-robust standard error is the closed form of what a customer-level bootstrap estimates:
    the square root of the sum of squared customer residuals, divided by the order count.
    Customers with the same order count have the same expected spend, so their squared residuals
    follow from the mean and variance of their spend, and the orders are scanned only once. The error
    is rounded to ten significant digits because floating-point sums vary with partitioning.
    """
    n_orders = F.col("n_orders")
    n_customers = F.col("n_customers")
    stats_by_order_count = (
        customer_months(orders.filter(F.col("amount").isNotNull()))
        .groupBy("period", "n_orders")
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("spend").alias("spend"),
            F.var_pop("spend").alias("variance"),
        )
    )
    month_window = Window.partitionBy("period")
    mean_amount = F.sum("spend").over(month_window).cast("double") / F.sum(
        n_orders * n_customers
    ).over(month_window)
    mean_residual = F.col("spend").cast("double") / n_customers - n_orders * F.col(
        "mean_amount"
    )
    sum_of_squares = F.sum(n_customers * (F.col("variance") + mean_residual**2))
    return (
        stats_by_order_count.withColumn("mean_amount", mean_amount)
        .groupBy("period")
        .agg(
            F.sum(n_customers).alias("n_customers"),
            F.max("mean_amount").alias("mean_amount"),
            F.format_string(
                "%.9e", F.sqrt(sum_of_squares) / F.sum(n_orders * n_customers)
            )
            .cast("double")
            .alias("std_error"),
        )
    )
