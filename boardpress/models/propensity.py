"""First-order and churn propensity models.

To avoid leakage, each model uses only data available before the prediction period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import month_index, start_of_day, is_on_or_before
from boardpress.models.logistic import select_features, fit_logistic, evaluate_scores
from boardpress.models.results import ModelRun
from boardpress.operators.metrics.first_orders import (
    HORIZON_DAYS,
    with_days_to_orders,
    is_converted,
    order_days,
)
from boardpress.operators.metrics.orders import customer_months
from boardpress.sources.scratch import materialize


def account_categorical_features() -> dict[str, Column]:
    """Return categorical features for a signups row. Contact details are reduced to presence flags."""
    age = F.year("signup_at") - F.year("birth_date")
    return {
        "channel": F.col("channel"),
        "platform": F.col("platform"),
        "invited": F.col("referrer_id").isNotNull(),
        "age_decade": F.floor(age / 10),
        **{f"gave_{name}": F.col(name) != "" for name in ("phone", "email", "address")},
    }


def build_signup_features(signups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``user_id``, ``signup_at``, the ``keep`` columns and the features a saved first-order model expects."""
    seasonal_angle = 2 * F.pi() * F.dayofyear("signup_at") / 365.25
    return select_features(
        signups,
        keep=["user_id", "signup_at", *keep],
        numbers={
            "season_sine": F.sin(seasonal_angle),
            "season_cosine": F.cos(seasonal_angle),
        },
        traits={**account_categorical_features(), "market": F.col("market_id")},
    )


def predict_first_orders(
    signups: DataFrame,
    orders: DataFrame,
    train_before: date,
    first_day: date,
    last_day: date,
    horizon_days: int = HORIZON_DAYS,
) -> ModelRun:
    """Return conversion scores and actual outcomes for signups from ``first_day`` through ``last_day``.

    The model is trained on accounts that signed up before ``train_before``.
    """
    if (first_day - train_before).days < horizon_days:
        raise ValueError(
            "The training accounts' horizon must end before the first scored signup"
        )
    is_training = F.col("signup_at") < start_of_day(train_before)
    is_scoring = (F.col("signup_at") >= start_of_day(first_day)) & is_on_or_before(
        "signup_at", last_day
    )
    order_lags = with_days_to_orders(
        signups.filter(is_training | is_scoring), order_days(orders)
    )
    # Build categorical features last to avoid duplicating them across each account's order days.
    features = materialize(
        build_signup_features(
            order_lags.withColumn("converted", is_converted(horizon_days)),
            ["converted"],
        )
    )
    model = fit_logistic(features.filter(is_training), "converted")
    predictions = model.transform(features.filter(is_scoring)).select(
        "user_id", "converted", "score"
    )
    return ModelRun(predictions, evaluate_scores(predictions, "converted"), model)


def build_churn_features(orders: DataFrame, signups: DataFrame) -> DataFrame:
    """Build end-of-period features and the ``churned`` label for each customer and active ``period``."""
    month = month_index("period")
    user_window = Window.partitionBy("user_id").orderBy(month)

    def rolling_log_orders(start: int, end: int) -> Column:
        return F.log1p(F.sum("n_orders").over(user_window.rangeBetween(start, end)))

    tenure = month - F.min(month).over(user_window)
    months_active = F.count("*").over(user_window.rangeBetween(-11, 0))
    numeric_features = {
        "orders_now": F.log1p("n_orders"),
        "orders_last_month": rolling_log_orders(-1, -1),
        "orders_before_that": rolling_log_orders(-5, -2),
        "usual_orders": F.log(F.sum("n_orders").over(user_window) / (tenure + 1)),
        "regularity": months_active / F.least(tenure + 1, F.lit(12)),
        "tenure": F.log1p(tenure),
        "is_new": tenure == 0,
    }
    churned = ~(F.lead(month).over(user_window) - month).eqNullSafe(1)
    months = (
        customer_months(orders)
        .join(signups, "user_id", "left")
        .withColumn("churned", churned)
    )
    return select_features(
        months,
        ["user_id", "period", "churned"],
        numeric_features,
        account_categorical_features(),
    )


def predict_churn(orders: DataFrame, signups: DataFrame, month: date) -> ModelRun:
    """Predict the probability that each customer active in ``month`` places no order the next month.

    ``month`` is given as its first day. The model is trained on all earlier months, whose labels
    are known by the end of ``month``.
    """
    features = materialize(
        build_churn_features(orders, signups).filter(F.col("period") <= month)
    )
    model = fit_logistic(features.filter(F.col("period") < month), "churned")
    predictions = model.transform(features.filter(F.col("period") == month))
    predictions = predictions.select("user_id", "churned", "score")
    return ModelRun(predictions, evaluate_scores(predictions, "churned"), model)
