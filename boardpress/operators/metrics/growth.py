"""Growth accounting metrics for new, retained, returning and churned customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import Grain, month_index, add_periods
from boardpress.operators.metrics.orders import (
    MONEY,
    active_periods,
    customer_months,
    total_money,
)
from boardpress.operators.series import fill_missing_periods
from boardpress.sources.scratch import materialize


def growth_state(grain: Grain = "month", by: Sequence[str] = ()) -> Column:
    """Classify rows as ``new``, ``retained`` or ``returning``, given one per customer and active ``period``."""
    previous_active_period = F.lag("period").over(
        Window.partitionBy(*by, "user_id").orderBy("period")
    )
    return (
        F.when(previous_active_period.isNull(), "new")
        .when(previous_active_period == add_periods("period", -1, grain), "retained")
        .otherwise("returning")
    )


def growth_scoreboard(
    orders: DataFrame, grain: Grain = "month", by: Sequence[str] = ()
) -> DataFrame:
    """Count active customers per period by growth state, and those churned since the previous period.

    Empty periods between the first and the last are included. ``by`` lists additional order columns
    to group by, such as ``market_id``.
    """
    states = ("new", "retained", "returning")
    counts = (
        active_periods(orders, grain, by)
        .withColumn("state", growth_state(grain, by))
        .groupBy(*by, "period")
        .agg(
            F.count("*").alias("n_active"),
            *(
                F.count_if(F.col("state") == state).alias(f"n_{state}")
                for state in states
            ),
        )
    )
    return (
        fill_missing_periods(counts, grain, by, previous=["n_active"])
        .withColumn("n_churned", F.col("previous_n_active") - F.col("n_retained"))
        .drop("previous_n_active")
    )


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in customer revenue by customer behaviour.

    revenue = previous month's revenue + new + returning + expansion - contraction - churned.
    """
    customer_window = Window.partitionBy("user_id").orderBy("period")
    state = F.col("state")
    spend = F.col("spend")
    prior_month_spend = F.col("carried")
    monthly_revenue = (
        customer_months(orders)
        .withColumns(
            {
                "state": growth_state(),
                "last_spend": F.lag("spend").over(customer_window),
            }
        )
        .withColumn("carried", F.when(state == "retained", F.col("last_spend")))
        .groupBy("period")
        .agg(
            total_money(spend).alias("revenue"),
            total_money(F.when(state == "new", spend)).alias("new_revenue"),
            total_money(F.when(state == "returning", spend)).alias("returning_revenue"),
            total_money(
                F.when(spend > prior_month_spend, spend - prior_month_spend)
            ).alias("expansion"),
            total_money(
                F.when(spend < prior_month_spend, prior_month_spend - spend)
            ).alias("contraction"),
            total_money(prior_month_spend).alias("carried"),
        )
    )
    return (
        fill_missing_periods(monthly_revenue, previous=["revenue"])
        .withColumn(
            "churned_revenue",
            (F.col("previous_revenue") - prior_month_spend).cast(MONEY),
        )
        .drop("previous_revenue", "carried")
    )


def cohort_triangle(orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per first-order month, up to the latest active month."""
    cohort_activity = materialize(
        customer_months(orders)
        .withColumn("cohort", F.min("period").over(Window.partitionBy("user_id")))
        .groupBy("cohort", month_index("period").alias("month"))
        .agg(F.count("*").alias("n_active"), total_money("spend").alias("revenue"))
    )
    latest_month = cohort_activity.agg(F.max("month")).scalar()
    cohort_spine = cohort_activity.filter(
        F.col("month") == month_index("cohort")
    ).select(
        "cohort",
        F.col("n_active").alias("n_cohort"),
        F.sequence("month", latest_month).alias("months"),
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    return (
        cohort_spine.select(
            "cohort", "n_cohort", F.posexplode("months").alias("month_offset", "month")
        )
        .join(cohort_activity, ["cohort", "month"], "left")
        .select(
            "cohort",
            "month_offset",
            "n_cohort",
            F.zeroifnull("n_active").alias("n_active"),
            (F.zeroifnull("n_active") / F.col("n_cohort")).alias("retention"),
            F.sum("revenue")
            .over(cumulative_window)
            .cast(MONEY)
            .alias("cumulative_revenue"),
        )
    )


def rolling_active(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active customer counts per date for each trailing window length in ``window_days``.

    Each customer is counted once per window, on their most recent active day as of that date.
    Active days are pre-aggregated by the gap to the customer's next active day, so only those
    few aggregate rows are exploded over the following dates.
    """
    max_window_days = max(window_days)
    next_active_day = F.lead("period").over(
        Window.partitionBy("user_id").orderBy("period")
    )
    days_since_active = F.col("age")
    n_customers = F.col("count")
    daily_counts = (
        active_periods(orders, "day")
        .withColumn(
            "latest_for",
            F.least(F.datediff(next_active_day, "period"), F.lit(max_window_days)),
        )
        .groupBy("period", "latest_for")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1)))
        .groupBy(F.date_add("period", days_since_active).alias("period"))
        .agg(
            F.min(days_since_active).alias("age"),
            *(
                F.sum(F.when(days_since_active < n_days, n_customers)).alias(
                    f"active_{n_days}d"
                )
                for n_days in window_days
            ),
        )
    )
    return (
        fill_missing_periods(daily_counts, "day", last_where=days_since_active == 0)
        .drop("age")
        .withColumnRenamed("period", "order_date")
    )
