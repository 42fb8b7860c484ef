"""Conversion metrics from signup to first order, and from first to second order.

All metrics use calendar dates and are computed from one row per customer and order date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import (
    truncate_to_period,
    add_periods,
    start_of_day,
    is_on_or_before,
)
from boardpress.operators.metrics.orders import exclude_guest_orders, or_unknown
from boardpress.operators.series import lag_one_year
from boardpress.operators.skew import repartition_by_size

HORIZON_DAYS = 90


def order_days(orders: DataFrame) -> DataFrame:
    """Return one row per customer and ``order_date``; ``has_several`` flags multiple distinct orders.

    The result is partitioned by customer for downstream joins and windows.
    """
    day_key = ["user_id", "order_date"]
    n_orders = orders.count()
    dated_orders = repartition_by_size(
        exclude_guest_orders(orders).withColumn("order_date", F.to_date("ordered_at")),
        day_key,
        n_orders,
    )
    daily_orders = dated_orders.groupBy(*day_key).agg(
        (F.min("order_id") != F.max("order_id")).alias("has_several")
    )
    return repartition_by_size(daily_orders, ["user_id"], n_orders)


def _first_two_order_dates(daily_orders: DataFrame) -> DataFrame:
    """Reduce ``order_days`` rows to one per customer, with ``first_date`` and ``second_date``."""
    customer_window = Window.partitionBy("user_id").orderBy("order_date")
    second_date = F.when(F.col("has_several"), F.col("order_date")).otherwise(
        F.lead("order_date").over(customer_window)
    )
    return (
        daily_orders.withColumns(
            {"second_date": second_date, "day_no": F.row_number().over(customer_window)}
        )
        .filter(F.col("day_no") == 1)
        .withColumnRenamed("order_date", "first_date")
        .drop("day_no", "has_several")
    )


def with_days_to_orders(signups: DataFrame, daily_orders: DataFrame) -> DataFrame:
    """Return accounts with a signup time, adding ``signup_date``, ``days_to_first`` and ``days_to_second``.

    ``daily_orders`` holds ``order_days`` rows; those before the signup date are ignored. Each duration
    is null if the corresponding order has not been placed.
    """
    accounts = repartition_by_size(
        signups.filter(F.col("signup_at").isNotNull()), ["user_id"]
    ).withColumn("signup_date", F.to_date("signup_at"))
    daily_orders = daily_orders.withColumnRenamed("user_id", "ordered_by")
    join_condition = [
        F.col("ordered_by") == F.col("user_id"),
        F.col("order_date") >= F.col("signup_date"),
    ]
    return _first_two_order_dates(
        accounts.join(daily_orders, join_condition, "left")
    ).select(
        *accounts.columns,
        F.datediff("first_date", "signup_date").alias("days_to_first"),
        F.datediff("second_date", "first_date").alias("days_to_second"),
    )


def is_converted(horizon_days: int = HORIZON_DAYS) -> Column:
    """Return whether a ``with_days_to_orders`` row has its first order within the horizon."""
    return (F.col("days_to_first") <= horizon_days).eqNullSafe(True)


def cohort_rates(
    signups: DataFrame,
    orders: DataFrame,
    as_of: date,
    horizon_days: int = HORIZON_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute first- and second-order rates per signup month, with their year-over-year change.

    A rate is null until a full horizon has elapsed since the end of the month (two horizons for the
    second order). ``by`` lists additional signup columns to group by.
    """
    return cohort_rates_from_order_days(
        signups,
        order_days(orders.filter(is_on_or_before("ordered_at", as_of))),
        as_of,
        horizon_days,
        by,
    )


def cohort_rates_from_order_days(
    signups: DataFrame,
    daily_orders: DataFrame,
    as_of: date,
    horizon_days: int,
    by: Sequence[str],
) -> DataFrame:
    """Compute ``cohort_rates`` from ``order_days`` rows up to ``as_of``. A day's orders may span several rows."""
    accounts = with_days_to_orders(
        signups.filter(is_on_or_before("signup_at", as_of)), daily_orders
    )
    has_converted = is_converted(horizon_days)
    cohorts = accounts.groupBy(
        *by, truncate_to_period("signup_date").alias("cohort")
    ).agg(
        F.count("*").alias("n_signups"),
        F.count_if(has_converted).alias("n_first"),
        F.count_if(has_converted & (F.col("days_to_second") <= horizon_days)).alias(
            "n_second"
        ),
    )
    cohort_age_days = F.datediff(F.lit(as_of), F.last_day("cohort"))
    rates = {
        "first_rate": F.when(
            cohort_age_days >= horizon_days, F.try_divide("n_first", "n_signups")
        ),
        "second_rate": F.when(
            cohort_age_days >= 2 * horizon_days, F.try_divide("n_second", "n_first")
        ),
    }
    return cohorts.withColumns(rates).withColumns(
        {
            f"{rate}_yoy_diff": F.col(rate) - lag_one_year(rate, "cohort", by)
            for rate in rates
        }
    )


def conversion_curve(
    signups: DataFrame, orders: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the first-order rate by days since signup, among accounts at least that old on ``as_of``.

    Accounts are pre-aggregated by age and days to first order before exploding to one row per day.
    """
    accounts = with_days_to_orders(
        signups.filter(is_on_or_before("signup_at", as_of)), order_days(orders)
    )
    account_counts = accounts.groupBy(
        truncate_to_period("signup_date").alias("cohort"),
        F.least(F.datediff(F.lit(as_of), "signup_date"), F.lit(horizon_days)).alias(
            "age"
        ),
        F.when(is_converted(horizon_days), F.col("days_to_first")).alias("wait"),
    ).count()
    day_no = F.col("day_no")

    def count_accounts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_observed = day_no <= F.col("age")
    return (
        account_counts.withColumn(
            "day_no", F.explode(F.sequence(F.lit(0), F.lit(horizon_days)))
        )
        .groupBy("cohort", "day_no")
        .agg(
            count_accounts(is_observed).alias("n_observed"),
            count_accounts(is_observed & (F.col("wait") <= day_no)).alias(
                "n_converted"
            ),
        )
        .withColumn("rate", F.try_divide("n_converted", "n_observed"))
        .withColumn("prior_year_rate", lag_one_year("rate", "cohort", ["day_no"]))
    )


def channel_effects(
    signups: DataFrame,
    orders: DataFrame,
    before: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Decompose each cohort's year-over-year change in first-order rate into mix and rate effects.

    ``mix_effect`` comes from the change in a channel's share of signups and ``rate_effect`` from the
    change in its conversion rate. Summed over a cohort's channels, they equal its total change.
    """
    accounts = with_days_to_orders(
        signups.filter(F.col("signup_at") < start_of_day(before)), order_days(orders)
    )
    counts = accounts.groupBy(
        truncate_to_period("signup_date").alias("month"),
        or_unknown("channel").alias("channel"),
    ).agg(
        F.count("*").alias("signups"),
        F.count_if(is_converted(horizon_days)).alias("converts"),
    )

    def sum_for_year(column_name: str, years_back: int) -> Column:
        return F.sum(
            F.when(F.col("years_back") == years_back, F.col(column_name)).otherwise(0)
        )

    # Emit each month twice: for its own cohort and as the baseline for the cohort twelve months later.
    target_cohorts = F.posexplode(F.array("month", add_periods("month", 12))).alias(
        "years_back", "cohort"
    )
    yoy_counts = (
        counts.select("*", target_cohorts)
        .groupBy("cohort", "channel")
        .agg(
            sum_for_year("signups", 0).alias("n_signups"),
            sum_for_year("converts", 0).alias("n_first"),
            sum_for_year("signups", 1).alias("prior_signups"),
            sum_for_year("converts", 1).alias("prior_first"),
        )
    )
    cohort_window = Window.partitionBy("cohort")
    share = F.try_divide("n_signups", F.sum("n_signups").over(cohort_window))
    prior_share = F.try_divide(
        "prior_signups", F.sum("prior_signups").over(cohort_window)
    )
    rate = F.zeroifnull(F.try_divide("n_first", "n_signups"))
    prior_rate = F.zeroifnull(F.try_divide("prior_first", "prior_signups"))
    effects = {
        "mix_effect": (share - prior_share) * prior_rate,
        "rate_effect": share * (rate - prior_rate),
    }
    # A share is null when either the current or the prior-year month has no accounts.
    return yoy_counts.withColumns(effects).filter(F.col("mix_effect").isNotNull())


def second_order_survival(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from first to second order, per first-order year.

    Customers without a second order are right-censored at ``as_of``.
    """
    customers = _first_two_order_dates(
        order_days(orders.filter(is_on_or_before("ordered_at", as_of)))
    )
    durations = customers.groupBy(
        F.year("first_date").alias("first_year"),
        F.datediff(F.coalesce("second_date", F.lit(as_of)), "first_date").alias(
            "day_no"
        ),
    ).agg(F.count("*").alias("n_leaving"), F.count("second_date").alias("n_second"))
    year_window = Window.partitionBy("first_year")
    conditional_survival = 1 - F.col("n_second") / F.col("n_at_risk")
    return (
        durations.withColumn(
            "n_at_risk", F.sum("n_leaving").over(year_window.orderBy(F.desc("day_no")))
        )
        .filter(F.col("n_second") > 0)
        .withColumn(
            "still_waiting",
            F.product(conditional_survival).over(year_window.orderBy("day_no")),
        )
        .select("first_year", "day_no", "n_at_risk", "n_second", "still_waiting")
    )
