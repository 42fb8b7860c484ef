"""Effect of the membership pass, corrected for selection bias: frequent customers adopt it more often."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.periods import month_index, add_periods
from boardpress.models.logistic import select_features, fit_logistic
from boardpress.models.propensity import account_categorical_features
from boardpress.models.results import ModelRun
from boardpress.operators.metrics.orders import customer_months
from boardpress.operators.metrics.passes import adoption_dates
from boardpress.sources.scratch import materialize

_STUDY_COLUMNS = ("user_id", "adopted", "orders_before", "orders_after")
# Keeps propensity scores strictly between 0 and 1, so that every weight is finite.
_MAX_LOG_ODDS = 20.0


def _build_study_population(
    orders: DataFrame, passes: DataFrame, signups: DataFrame, quarter_start: date
) -> DataFrame:
    """Return customers who ordered in the previous quarter and had no pass yet, with their covariates."""
    month_offset = month_index("period") - month_index(F.lit(quarter_start))

    def sum_orders(start_offset: int, end_offset: int) -> Column:
        return F.sum(
            F.when(
                month_offset.between(start_offset, end_offset), F.col("n_orders")
            ).otherwise(0)
        )

    history_features = {
        "orders_before": sum_orders(-3, -1),
        "orders_last_month": sum_orders(-1, -1),
        "orders_earlier": sum_orders(-6, -4),
        "tenure": -F.min(month_offset),
    }
    adopted_on = F.col("adopted_on")
    customers = (
        customer_months(orders)
        .groupBy("user_id")
        .agg(
            sum_orders(3, 5).alias("orders_after"),
            *(expr.alias(name) for name, expr in history_features.items()),
        )
        .filter(F.col("orders_before") > 0)
        .join(adoption_dates(passes), "user_id", "left")
        .filter(adopted_on.isNull() | (adopted_on >= quarter_start))
        .withColumn(
            "adopted",
            (adopted_on < add_periods(F.lit(quarter_start), 3)).eqNullSafe(True),
        )
        .join(signups, "user_id", "left")
    )
    return select_features(
        customers,
        _STUDY_COLUMNS,
        {name: F.log1p(name) for name in history_features},
        account_categorical_features(),
    )


def _clip_log_odds(log_odds: Column) -> Column:
    return F.least(F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS))


def _calibration_offset(scored: DataFrame) -> Column:
    """Return the ``log_odds`` offset that exactly balances the weighted non-adopters against the adopters.

    A fitted model balances the groups only in expectation, and a single corporate account can break that.
    The offset is linear in ``orders_before`` and equalizes the groups' total weight and mean ``orders_before``
    (entropy balancing; Hainmueller 2012). It is zero if no such weighting exists. The bisection runs on
    a histogram of order counts, which has fewer than ``sqrt(2n)`` bins for ``n`` orders.
    """
    histogram = scored.groupBy("orders_before").agg(
        F.count_if("adopted"),
        F.sum(F.when(F.col("adopted"), 0).otherwise(F.exp("log_odds"))),
    )
    order_counts, adopter_counts, odds = (
        np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 3).T
    )
    if not adopter_counts.any() or not odds.any():
        return F.lit(0.0)
    target_mean = np.average(order_counts, weights=adopter_counts)
    centered_counts = order_counts[odds > 0] - target_mean
    log_odds = np.log(odds[odds > 0])
    if not centered_counts.min() < 0 < centered_counts.max():
        return F.lit(0.0)

    low, high = -_MAX_LOG_ODDS, _MAX_LOG_ODDS
    for _ in range(100):
        slope = (low + high) / 2
        adjusted_log_odds = log_odds + slope * centered_counts
        exceeds_target = (
            np.exp(adjusted_log_odds - adjusted_log_odds.max()) @ centered_counts > 0
        )
        low, high = (low, slope) if exceeds_target else (slope, high)
    intercept = np.log(adopter_counts.sum()) - np.logaddexp.reduce(adjusted_log_odds)
    return float(intercept) + float(slope) * (
        F.col("orders_before") - float(target_mean)
    )


def compute_propensity_weights(
    orders: DataFrame, passes: DataFrame, signups: DataFrame, quarter_start: date
) -> ModelRun:
    """Compare customers who adopted the pass in the quarter beginning ``quarter_start`` with similar non-adopters.

    Each customer's ``propensity`` to adopt is estimated from order history and signup attributes. Adopters
    get a ``weight`` of one and non-adopters are weighted by their odds. The report gives the effect on
    next-quarter orders and the balance of previous-quarter orders, both weighted and unweighted.
    """
    population = materialize(
        _build_study_population(orders, passes, signups, quarter_start)
    )
    model = fit_logistic(population, "adopted")
    scored = model.transform(population).withColumn(
        "log_odds", _clip_log_odds(F.col("log_odds"))
    )
    propensity = 1 / (
        1 + F.exp(-_clip_log_odds(F.col("log_odds") + _calibration_offset(scored)))
    )
    weighted = scored.select(
        *_STUDY_COLUMNS, propensity.alias("propensity")
    ).withColumn(
        "weight",
        F.when(F.col("adopted"), 1.0).otherwise(
            F.col("propensity") / (1 - F.col("propensity"))
        ),
    )
    return ModelRun(weighted, _summarize_effect(weighted))


def _summarize_effect(weighted: DataFrame) -> dict[str, float | None]:
    """Report adopter minus non-adopter means. Imbalance is in standard deviations of the adopters' prior orders."""
    adopted = F.col("adopted")

    def mean_difference(column: str, weight: Column) -> Column:
        def weighted_mean(in_group: Column) -> Column:
            return F.try_divide(
                F.sum(F.when(in_group, weight * F.col(column))),
                F.sum(F.when(in_group, weight)),
            )

        return weighted_mean(adopted) - weighted_mean(~adopted)

    adopter_stddev = F.stddev(F.when(adopted, F.col("orders_before")))
    report = weighted.agg(
        F.count_if(adopted).alias("n_adopters"),
        F.count_if(~adopted).alias("n_others"),
        mean_difference("orders_after", F.col("weight")).alias("effect"),
        mean_difference("orders_after", F.lit(1)).alias("effect_unweighted"),
        F.try_divide(
            mean_difference("orders_before", F.col("weight")), adopter_stddev
        ).alias("imbalance"),
        F.try_divide(mean_difference("orders_before", F.lit(1)), adopter_stddev).alias(
            "imbalance_unweighted"
        ),
    )
    return report.first().asDict()
