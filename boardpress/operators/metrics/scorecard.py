"""Scorecard metrics (active customers, orders and revenue) and their breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import Grain, month_index, truncate_to_period
from boardpress.operators.metrics.orders import (
    ALL,
    MONEY,
    or_unknown,
    segment_label,
    total_money,
    deduplicate_orders,
)
from boardpress.operators.series import lag_by_index
from boardpress.operators.skew import MAX_SALTS, repartition_by_size
from boardpress.sources.scratch import materialize

POOLED_SEGMENT = "OTHER"


def _orders_by_segment(
    orders: DataFrame,
    grain: Grain,
    group_cols: Sequence[str] = (),
    n_orders: int | None = None,
) -> DataFrame:
    period = truncate_to_period("ordered_at", grain).alias("period")
    return deduplicate_orders(
        orders,
        *group_cols,
        period,
        segment_label(),
        "user_id",
        "amount",
        n_orders=n_orders,
    )


def _repartition_by_customer(deduplicated: DataFrame, n_orders: int) -> DataFrame:
    """Repartition orders by ``period`` and customer, salting guest orders to avoid skew."""
    salt = F.when(
        F.col("user_id").isNull(), F.pmod(F.xxhash64("order_id"), F.lit(MAX_SALTS))
    )
    return repartition_by_size(
        deduplicated.withColumn("guest_lot", salt),
        ["period", "user_id", "guest_lot"],
        n_orders,
    )


def _figures(partitioned: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate active customers, orders (including guest orders) and revenue by ``group_cols``.

    The input must come from ``_repartition_by_customer`` and ``group_cols`` must include ``period``,
    so that customers are counted within each partition and only partial aggregates are shuffled.
    """
    customer_totals = partitioned.groupBy(*group_cols, "user_id", "guest_lot").agg(
        F.count("*").alias("n_orders"), F.sum("amount").alias("spend")
    )
    return customer_totals.groupBy(*group_cols).agg(
        F.count("user_id").alias("n_customers"),
        F.zeroifnull(F.sum("n_orders")).alias("n_orders"),
        total_money("spend").alias("revenue"),
    )


def scorecard(
    orders: DataFrame, grain: Grain = "month", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics per period and segment, plus a period total that counts each customer once.

    ``group_cols`` lists additional order columns to group by, such as ``market_id``.
    """
    n_orders = orders.count()
    partitioned = _repartition_by_customer(
        _orders_by_segment(orders, grain, group_cols, n_orders), n_orders
    )
    exploded = partitioned.withColumn("is_total", F.explode(F.lit([False, True])))
    segment = F.when(F.col("is_total"), ALL).otherwise(F.col("segment"))
    return _figures(
        exploded.withColumn("segment", segment),
        [*group_cols, "period", "segment", "is_total"],
    )


def scorecard_from_facts(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the monthly ``scorecard`` from ``daily_facts``, shuffling by customer and month only once."""
    partition_cols = [*group_cols, "period", "user_id"]
    partitioned = facts.withColumn(
        "period", truncate_to_period("order_date")
    ).repartition(*partition_cols)
    customer_segments = partitioned.groupBy(*partition_cols, "segment").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("amount").alias("amount"),
        F.row_number()
        .over(Window.partitionBy(*partition_cols).orderBy("segment"))
        .alias("cell_no"),
    )
    n_distinct_customers = F.count(F.when(F.col("cell_no") == 1, F.col("user_id")))
    agg_exprs = [
        F.when(F.grouping("segment") == 1, n_distinct_customers)
        .otherwise(F.count("user_id"))
        .alias("n_customers"),
        F.sum("n_orders").alias("n_orders"),
        total_money("amount").alias("revenue"),
    ]
    return _with_period_totals(customer_segments, group_cols, agg_exprs)


def _with_period_totals(
    df: DataFrame, group_cols: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Evaluate ``agg_exprs`` per ``period`` and ``segment``, adding period totals under the segment ``ALL``."""
    keys = [*group_cols, "period"]
    return (
        df.groupingSets([[*keys, "segment"], keys], *keys, "segment")
        .agg((F.grouping("segment") == 1).alias("is_total"), *agg_exprs)
        .withColumn("segment", F.coalesce("segment", F.lit(ALL)))
    )


def weekly_changes(orders: DataFrame) -> DataFrame:
    """Compute weekly metrics per segment with week-over-week changes. A missing prior week counts as zero."""
    n_orders = orders.count()
    partitioned = _repartition_by_customer(
        _orders_by_segment(orders, "week", n_orders=n_orders), n_orders
    )
    weekly_metrics = _figures(partitioned, ["period", "segment"]).withColumnRenamed(
        "period", "week_start"
    )

    def compute_change(metric: str):
        previous_value = lag_by_index(metric, F.unix_date("week_start"), 7, ["segment"])
        return F.col(metric) - F.zeroifnull(previous_value)

    return weekly_metrics.withColumns(
        {
            "customers_change": compute_change("n_customers"),
            "orders_change": compute_change("n_orders"),
            "revenue_change": compute_change("revenue").cast(MONEY),
        }
    )


def market_rollup(orders: DataFrame, markets: DataFrame) -> DataFrame:
    """Roll up monthly metrics by market, by region and overall, with each area's revenue share.

    Customers are counted distinctly at every level. Orders from unknown markets are grouped under ``UNKNOWN``.
    """
    market_lookup = markets.select(
        "market_id", F.col("market_id").cast("string").alias("market"), "region"
    )
    period = truncate_to_period("ordered_at").alias("period")
    n_orders = orders.count()
    deduplicated = deduplicate_orders(
        orders, period, "market_id", "user_id", "amount", n_orders=n_orders
    )
    partitioned = _repartition_by_customer(
        deduplicated.join(market_lookup, "market_id", "left"), n_orders
    )
    levels = {
        "market": or_unknown("market"),
        "region": or_unknown("region"),
        "all": F.lit(ALL),
    }
    rollup_keys = (
        F.struct(F.lit(level).alias("level"), area.alias("area"))
        for level, area in levels.items()
    )
    # Grouping sets would reshuffle every customer once per level.
    metrics = _figures(
        partitioned.select("*", F.inline(F.array(*rollup_keys))),
        ["period", "level", "area"],
    )
    total_revenue = F.max(F.when(F.col("level") == "all", F.col("revenue"))).over(
        Window.partitionBy("period")
    )
    return metrics.withColumn(
        "revenue_share", F.try_divide(F.col("revenue").cast("double"), total_revenue)
    )


def period_comparison(orders: DataFrame) -> DataFrame:
    """Unpivot monthly metrics and add month-over-month and year-over-year ratios and year-to-date values.

    Year-to-date counts include each customer once per segment, in their first active month of the year.
    """
    customer_year_window = Window.partitionBy("segment", "user_id", F.year("period"))
    customer_totals = (
        _orders_by_segment(orders, "month")
        .groupBy("period", "segment", "user_id")
        .agg(F.count("*").alias("n_orders"), F.sum("amount").alias("spend"))
        .withColumn(
            "opens_year", F.col("period") == F.min("period").over(customer_year_window)
        )
    )
    agg_exprs = {
        "customers": F.count("user_id"),
        "first_seen": F.count(F.when(F.col("opens_year"), F.col("user_id"))),
        "orders": F.sum("n_orders"),
        "revenue": total_money("spend"),
    }
    metrics = (
        customer_totals.groupBy("period", "segment")
        .agg(*(expr.cast(MONEY).alias(name) for name, expr in agg_exprs.items()))
        .unpivot(
            ["period", "segment", "first_seen"],
            ["customers", "orders", "revenue"],
            "metric",
            "value",
        )
    )
    metric_window = Window.partitionBy("segment", "metric").orderBy(
        month_index("period")
    )
    ytd_window = Window.partitionBy("segment", "metric", F.year("period")).orderBy(
        "period"
    )
    ytd_increment = F.when(
        F.col("metric") == "customers", F.col("first_seen")
    ).otherwise(F.col("value"))

    def compute_ratio(lag_months: int):
        previous_value = F.first("value").over(
            metric_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide(F.col("value").cast("double"), previous_value)

    return metrics.select(
        "period",
        "segment",
        "metric",
        "value",
        compute_ratio(1).alias("mom_ratio"),
        compute_ratio(12).alias("yoy_ratio"),
        F.sum(ytd_increment).over(ytd_window).cast(MONEY).alias("ytd_value"),
    )


def restatements(orders: DataFrame) -> DataFrame:
    """Compare monthly metrics as first published, on the Monday after month end, with their current values."""
    published_on = F.next_day(F.last_day(F.to_date("ordered_at")), "Monday")
    is_on_time = F.col("in_time")
    customer_totals = (
        deduplicate_orders(
            orders,
            truncate_to_period("ordered_at").alias("period"),
            published_on.alias("published_on"),
            (F.to_date("received_at") < published_on).alias("in_time"),
            "user_id",
            "amount",
        )
        .groupBy("period", "published_on", "user_id")
        .agg(
            F.count_if(is_on_time).alias("n_in_time"),
            F.sum(F.when(is_on_time, F.col("amount"))).alias("spend_in_time"),
            F.count("*").alias("n_orders"),
            F.sum("amount").alias("spend"),
        )
    )
    return customer_totals.groupBy("period", "published_on").agg(
        F.count(F.when(F.col("n_in_time") > 0, F.col("user_id"))).alias(
            "first_customers"
        ),
        F.sum("n_in_time").alias("first_orders"),
        total_money("spend_in_time").alias("first_revenue"),
        F.count("user_id").alias("final_customers"),
        F.sum("n_orders").alias("final_orders"),
        total_money("spend").alias("final_revenue"),
    )


def suppress_small_cells(
    orders: DataFrame, markets: DataFrame, min_customers: int = 5
) -> DataFrame:
    """Compute a scorecard per month, market and segment, suppressing cells below ``min_customers``.

    Small cells are pooled into one row per month and market, whose metrics are null if it is
    still below the threshold. Only orders in small cells are aggregated a second time.
    """
    keys = ["period", "market_id", "segment"]
    n_orders = orders.count()
    matched = _orders_by_segment(orders, "month", ["market_id"], n_orders).join(
        markets, "market_id", "left_semi"
    )
    cells = materialize(_figures(_repartition_by_customer(matched, n_orders), keys))
    meets_threshold = F.col("n_customers") >= min_customers
    small_cells = cells.filter(~meets_threshold)
    pooled = matched.join(small_cells, keys, "left_semi").withColumn(
        "segment", F.lit(POOLED_SEGMENT)
    )
    pooled_cells = _figures(
        _repartition_by_customer(
            pooled, small_cells.agg(F.zeroifnull(F.sum("n_orders"))).first()[0]
        ),
        keys,
    )
    masked_metrics = [
        F.when(meets_threshold, F.col(name)).alias(name)
        for name in cells.columns
        if name not in keys
    ]
    return (
        cells.filter(meets_threshold)
        .withColumn("pooled", F.lit(False))
        .unionByName(pooled_cells.withColumn("pooled", F.lit(True)))
        .select(*keys, "pooled", *masked_metrics)
    )
