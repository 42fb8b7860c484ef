"""Forecast weekly orders per market.

A single market's history is too short and noisy to estimate seasonality. A multiplicative model of
trend and yearly seasonality is therefore fitted on all markets pooled, then scaled by each
market's recent level.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import is_on_or_before
from boardpress.models.results import ModelRun
from boardpress.operators.metrics.orders import deduplicate_orders
from boardpress.sources.scratch import materialize

BASELINE_WEEKS = 8

_WEEKS_PER_YEAR = 365.25 / 7
_HARMONICS = 3
# Ridge penalties for the yearly trend, early growth and each Fourier term, relative to a recent week's weight.
# They keep the fit nearly flat when the history is too short to separate trend from seasonality.
_TREND_RIDGE = 0.01
_GROWTH_RIDGE = 0.1
_WAVE_RIDGE = 0.3
# Half-lives of the recency weights, in weeks, for the pooled fit and for each market's level.
_SHAPE_HALF_LIFE = 52
_LEVEL_HALF_LIFE = 6


def _fit_trend_and_seasonality(history: DataFrame, n_weeks: int) -> Column:
    """Regress log total orders on trend and Fourier terms, and return the fitted orders for each ``week``."""
    # Safe to collect: there is only one row per week.
    totals = sorted(history.groupBy("week").agg(F.sum("n_orders")).collect())
    if not totals:
        return F.lit(1.0)
    weeks, n_orders = np.array(totals, float).T
    timeline = np.arange(weeks[0], n_weeks)
    years = timeline / _WEEKS_PER_YEAR
    fourier_terms = [
        func(2 * math.pi * k * years)
        for k in range(1, _HARMONICS + 1)
        for func in (np.sin, np.cos)
    ]
    design_matrix = np.column_stack(
        [np.ones_like(years), years, np.log1p(timeline - weeks[0]), *fourier_terms]
    )
    penalty = np.diag(
        [0, _TREND_RIDGE, _GROWTH_RIDGE, *[_WAVE_RIDGE] * len(fourier_terms)]
    )

    # Weight by volume as well as recency, since larger counts have lower variance on the log scale.
    weights = n_orders * 2 ** (weeks / _SHAPE_HALF_LIFE)
    x_train = design_matrix[(weeks - weeks[0]).astype(int)]
    xt_weighted = x_train.T * weights / weights.max()
    coefficients = np.linalg.solve(
        xt_weighted @ x_train + penalty, xt_weighted @ np.log(n_orders)
    )
    return F.get(
        F.lit(np.exp(design_matrix @ coefficients)), F.col("week") - int(weeks[0])
    )


def forecast_weekly_orders(
    orders: DataFrame, markets: DataFrame, first_week: date, n_weeks: int = 8
) -> ModelRun:
    """Forecast ``n_weeks`` starting at ``first_week``, a Monday, using only earlier orders.

    Returns forecast and actual orders for every listed market with order history. The forecast is
    zero after a market's closing date. The report compares total absolute error against a baseline
    that predicts each market's mean over the last eight weeks.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    week = F.col("week")
    n_orders = F.col("n_orders")
    is_past = F.col("week") < 0
    order_week = F.floor(
        F.datediff(F.to_date("ordered_at"), F.lit(first_week)) / 7
    ).cast("int")
    market_orders = orders.filter(
        is_on_or_before("ordered_at", first_week + timedelta(weeks=n_weeks, days=-1))
    ).join(markets, "market_id", "left_semi")
    counts = materialize(
        deduplicate_orders(market_orders, "market_id", order_week.alias("week"))
        .groupBy("market_id", "week")
        .agg(F.count("*").alias("n_orders"))
    )
    timeline = (
        counts.filter(is_past)
        .groupBy("market_id")
        .agg(F.explode(F.sequence(F.min(week), F.lit(n_weeks - 1))).alias("week"))
        .join(counts, ["market_id", "week"], "left")
        .fillna({"n_orders": 0})
        .join(markets, "market_id")
        .withColumn(
            "shape", _fit_trend_and_seasonality(counts.filter(is_past), n_weeks)
        )
    )

    def sum_history(value: Column) -> Column:
        return F.sum(F.when(is_past, value)).over(Window.partitionBy("market_id"))

    week_start = F.date_add(F.lit(first_week), 7 * week)
    days_open = F.greatest(
        F.least(F.datediff("closed_on", week_start) + 1, F.lit(7)), F.lit(0)
    )
    decay = F.pow(2, week / _LEVEL_HALF_LIFE)
    level = F.zeroifnull(
        F.try_divide(sum_history(decay * n_orders), sum_history(decay * F.col("shape")))
    )
    baseline = (
        sum_history(F.when(week >= -BASELINE_WEEKS, n_orders).otherwise(0))
        / BASELINE_WEEKS
    )
    forecast = materialize(
        timeline.select(
            "market_id",
            week_start.alias("week_start"),
            n_orders.alias("actual_orders"),
            (level * F.col("shape") * days_open / 7).alias("forecast_orders"),
            baseline.alias("baseline_orders"),
        ).filter(F.col("week_start") >= first_week)
    )
    errors = forecast.agg(
        F.sum("actual_orders").alias("actual_orders"),
        *(
            F.sum(F.abs(F.col(f"{method}_orders") - F.col("actual_orders"))).alias(
                f"{method}_error"
            )
            for method in ("forecast", "baseline")
        ),
    )
    return ModelRun(forecast.drop("baseline_orders"), errors.first().asDict())
