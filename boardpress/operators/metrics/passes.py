"""Membership pass metrics: pass usage and the effect of adoption on orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import month_index, truncate_to_period, add_periods
from boardpress.operators.metrics.orders import (
    customer_months,
    total_money,
    deduplicate_orders,
)


def _last_day() -> Column:
    return F.coalesce("ends_on", F.lit(date.max))


def adoption_dates(passes: DataFrame) -> DataFrame:
    """Return each holder's earliest start date as ``adopted_on``, ignoring passes that end before they start."""
    return (
        passes.filter(_last_day() >= F.col("starts_on"))
        .groupBy("user_id")
        .agg(F.min("starts_on").alias("adopted_on"))
    )


def scorecard_by_pass(orders: DataFrame, passes: DataFrame) -> DataFrame:
    """Compute monthly metrics, split by whether each order was placed with an active pass.

    Joining orders to overlapping pass periods would duplicate them. Instead, both are unioned into one
    timeline per customer, where a day is covered if the running maximum end date is on or after it.
    """
    daily_orders = (
        deduplicate_orders(
            orders, "user_id", F.to_date("ordered_at").alias("day"), "amount"
        )
        .groupBy("user_id", "day")
        .agg(F.count("*").alias("n_orders"), F.sum("amount").alias("spend"))
    )
    pass_starts = passes.groupBy("user_id", F.col("starts_on").alias("day")).agg(
        F.max(_last_day()).alias("paid_until")
    )
    paid_until = F.max("paid_until").over(Window.partitionBy("user_id").orderBy("day"))
    return (
        daily_orders.unionByName(pass_starts, allowMissingColumns=True)
        .withColumn("under_pass", (paid_until >= F.col("day")).eqNullSafe(True))
        .filter(F.col("n_orders").isNotNull())
        .groupBy(truncate_to_period("day").alias("period"), "under_pass")
        .agg(
            F.count_distinct("user_id").alias("n_customers"),
            F.sum("n_orders").alias("n_orders"),
            total_money("spend").alias("revenue"),
        )
    )


def adoption_effect(
    orders: DataFrame,
    passes: DataFrame,
    first_month: date,
    last_month: date,
    window_months: int = 3,
) -> DataFrame:
    """Estimate the pass's effect on orders per adoption month using difference-in-differences.

    Among customers who ordered in the previous month, adopters are compared with a control group
    that has not adopted by the end of the window. The outcome is the order count in the
    ``window_months`` before and after, excluding the adoption month itself.
    """
    customer_window = Window.partitionBy("user_id").orderBy(month_index("period"))

    def sum_orders_between(start: int, end: int) -> Column:
        return F.zeroifnull(
            F.sum("n_orders").over(customer_window.rangeBetween(start, end))
        )

    # A customer who orders in one month is a candidate in the following month.
    candidates = customer_months(orders).select(
        "user_id",
        add_periods("period", 1).alias("month"),
        sum_orders_between(1 - window_months, 0).alias("before"),
        sum_orders_between(2, window_months + 1).alias("after"),
    )
    months_to_adoption = month_index("adopted_on") - month_index("month")
    group_conditions = {
        "adopter": months_to_adoption == 0,
        "control": months_to_adoption.isNull() | (months_to_adoption > window_months),
    }
    return (
        candidates.filter(F.col("month").between(first_month, last_month))
        .join(adoption_dates(passes), "user_id", "left")
        .groupBy(F.col("month").alias("period"))
        .agg(
            *(
                F.count_if(in_group).alias(f"n_{group}s")
                for group, in_group in group_conditions.items()
            ),
            *(
                F.avg(F.when(in_group, F.col(phase))).alias(f"{group}_{phase}")
                for group, in_group in group_conditions.items()
                for phase in ("before", "after")
            ),
        )
        .filter("n_adopters > 0 AND n_controls > 0")
        .withColumn(
            "effect",
            F.expr(
                "(adopter_after - adopter_before) - (control_after - control_before)"
            ),
        )
    )
