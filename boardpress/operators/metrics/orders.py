"""Shared order aggregations and data quality checks to run before a refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.findings import all_matching_codes
from boardpress.functions.periods import Grain, truncate_to_period
from boardpress.operators.skew import repartition_by_size

UNKNOWN = "UNKNOWN"
ALL = "ALL"
MONEY = "decimal(28,2)"


def or_unknown(label: Column | str) -> Column:
    """Replace null labels with ``UNKNOWN``, leaving other values unchanged."""
    return F.coalesce(label, F.lit(UNKNOWN))


def segment_label() -> Column:
    """Return the order's reporting ``segment``, defaulting to ``UNKNOWN``."""
    return or_unknown("segment").alias("segment")


def total_money(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal, treating null as zero."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY)


def deduplicate_orders(
    orders: DataFrame, *columns: Column | str, n_orders: int | None = None
) -> DataFrame:
    """Return one row per order with ``order_id`` and ``columns``.

    Replayed orders are exact duplicates, so a distinct over the selected columns is sufficient and
    avoids shuffling the rest. ``n_orders`` is the input row count, if already known.
    """
    return repartition_by_size(
        orders.select("order_id", *columns), ["order_id"], n_orders
    ).distinct()


def exclude_guest_orders(orders: DataFrame) -> DataFrame:
    """Filter out guest orders, which have a null ``user_id``."""
    return orders.filter(F.col("user_id").isNotNull())


def active_periods(
    orders: DataFrame, grain: Grain = "month", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per customer and ``period`` with an order. The input may contain duplicates."""
    period = truncate_to_period("ordered_at", grain).alias("period")
    return (
        exclude_guest_orders(orders).select(*group_cols, "user_id", period).distinct()
    )


def customer_months(orders: DataFrame) -> DataFrame:
    """Aggregate ``n_orders`` and ``spend`` per customer and active month (``period``)."""
    period = truncate_to_period("ordered_at").alias("period")
    return (
        deduplicate_orders(exclude_guest_orders(orders), "user_id", period, "amount")
        .groupBy("user_id", "period")
        .agg(F.count("*").alias("n_orders"), total_money("amount").alias("spend"))
    )


def daily_facts(orders: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate ``n_orders`` and ``amount`` per market, customer, ``order_date`` and ``segment``.

    Orders from unknown markets still count toward their customer, with a null market and segment.
    """
    known_markets = markets.select("market_id", F.col("market_id").alias("listed_id"))
    order_date = F.to_date("ordered_at").alias("order_date")
    segment = F.when(F.col("listed_id").isNotNull(), F.col("segment")).alias("segment")
    return (
        deduplicate_orders(
            orders, "market_id", "user_id", order_date, segment_label(), "amount"
        )
        .join(known_markets, "market_id", "left")
        .groupBy(
            F.col("listed_id").alias("market_id"), "user_id", "order_date", segment
        )
        .agg(F.count("*").alias("n_orders"), F.sum("amount").alias("amount"))
    )


def daily_market_orders(orders: DataFrame) -> DataFrame:
    """Count distinct orders (``n_orders``) per market and ``order_date``."""
    return (
        deduplicate_orders(
            orders, "market_id", F.to_date("ordered_at").alias("order_date")
        )
        .groupBy("market_id", "order_date")
        .agg(F.count("*").alias("n_orders"))
    )


def find_order_errors(
    orders: DataFrame, signups: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return one ``order_id, code`` row for each data quality check an order fails.

    Both lookups are plain equi-joins directly over scans or shuffles, so adaptive query execution
    can split skewed customer or market partitions. Guest orders have no account to match, so they
    use ``order_id`` as the join key to avoid skew on null.
    """
    order_facts = orders.groupBy(
        "order_id",
        "user_id",
        "market_id",
        F.to_date("ordered_at").alias("order_date"),
        (F.coalesce("segment", F.lit("")) == "").alias("lacks_segment"),
        (F.col("amount") < 0).alias("is_negative"),
        (F.col("received_at") < F.col("ordered_at")).alias("came_early"),
    ).agg(F.count("*").alias("n_copies"))
    accounts = signups.select(
        F.col("user_id").alias("account_id"),
        F.to_date("signup_at").alias("signup_date"),
    )
    join_condition = (F.coalesce("user_id", "order_id") == F.col("account_id")) & F.col(
        "user_id"
    ).isNotNull()
    known_markets = markets.select("market_id", F.lit(True).alias("is_listed"))
    checks = {
        "repeated": F.col("n_copies") > 1,
        "unknown_user": F.col("user_id").isNotNull() & F.col("account_id").isNull(),
        "before_signup": F.col("order_date") < F.col("signup_date"),
        "unknown_market": F.col("is_listed").isNull(),
        "no_segment": F.col("lacks_segment"),
        "no_amount": F.col("is_negative").isNull(),
        "negative_amount": F.col("is_negative"),
        "received_early": F.col("came_early"),
    }
    return (
        order_facts.join(known_markets, "market_id", "left")
        .join(accounts, join_condition, "left")
        .select("order_id", F.explode(all_matching_codes(checks)).alias("code"))
    )
