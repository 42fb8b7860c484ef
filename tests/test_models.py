"""Model tests: holdout accuracy, data leakage, and valid output on edge-case rows."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from boardpress.models.adoption import compute_propensity_weights
from boardpress.models.anomalies import score_anomalies
from boardpress.models.column_kinds import classify_columns
from boardpress.models.forecast import forecast_weekly_orders
from boardpress.models.logistic import select_features, fit_logistic
from boardpress.models.propensity import (
    predict_churn,
    predict_first_orders,
    build_signup_features,
)
from boardpress.operators.extracts.metric_rows import METRIC_KEY, merge_by_key
from boardpress.plans import predictions, schedule
from boardpress.sources.warehouse import Warehouse
from tests.support.tables import (
    assert_same_rows,
    create_files_df,
    create_df,
    query,
    collect_tuples,
)


@pytest.fixture
def large(spark, large_dir):
    return Warehouse(spark, large_dir)


@pytest.fixture
def odd(spark, odd_dir):
    return Warehouse(spark, odd_dir)


def first_orders(tables, orders):
    return predict_first_orders(
        tables.signups,
        orders,
        schedule.TRAINING_SIGNUPS_BEFORE,
        *schedule.SCORED_SIGNUPS,
    )


def churn(tables, orders):
    return predict_churn(orders, tables.signups, schedule.PREVIOUS_MONTH)


def adoption(tables, orders):
    return compute_propensity_weights(
        orders, tables.passes, tables.signups, schedule.PASS_STUDY_QUARTER
    )


def forecast(tables, orders):
    return forecast_weekly_orders(orders, tables.markets, schedule.FORECAST_START)


@pytest.mark.parametrize(("model", "least_area"), [(first_orders, 0.62), (churn, 0.68)])
def test_holdout_auc_and_calibration(large, model, least_area):
    run = model(large, large.orders)
    _, labels, scores = map(np.array, zip(*collect_tuples(run.predictions)))
    auc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    assert auc >= least_area
    assert run.report["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert abs(scores.mean() - labels.mean()) <= 0.08


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (first_orders, "2026-01-01", ["user_id", "score"]),
        (churn, "2026-08-01", ["user_id", "score"]),
        (adoption, "2026-01-01", ["user_id", "propensity"]),
        (forecast, "2026-07-06", ["market_id", "week_start", "forecast_orders"]),
    ],
)
def test_future_orders_do_not_leak_into_predictions(odd, model, cutoff, columns):
    with_future = collect_tuples(model(odd, odd.orders).predictions.select(columns))
    without_future = model(
        odd, odd.orders.filter(f"to_date(ordered_at) < '{cutoff}'")
    ).predictions.select(columns)
    assert with_future and all(0 <= row[-1] < math.inf for row in with_future)
    assert_same_rows(without_future, with_future)


OUTCOME_QUERIES = {
    predictions.first_order_propensity: """
        SELECT user_id, coalesce(bool_or(ordered_at::DATE - signup_at::DATE BETWEEN 0 AND 90), false)
        FROM signups LEFT JOIN service_orders USING (user_id)
        WHERE signup_at::DATE BETWEEN '2026-01-01' AND '2026-05-31' GROUP BY 1""",
    predictions.churn_risk: """
        SELECT user_id, NOT bool_or(strftime(ordered_at, '%Y-%m') = '2026-08') FROM service_orders
        WHERE user_id IS NOT NULL GROUP BY 1 HAVING bool_or(strftime(ordered_at, '%Y-%m') = '2026-07')""",
    predictions.pass_effect_adjusted: """
        SELECT user_id, coalesce(min(starts_on) < '2026-04-01', false),
               count(DISTINCT order_id) FILTER (date_trunc('quarter', ordered_at) = '2025-10-01') AS n_before,
               count(DISTINCT order_id) FILTER (date_trunc('quarter', ordered_at) = '2026-04-01')
        FROM service_orders
        LEFT JOIN (FROM pass_periods WHERE ends_on IS NULL OR ends_on >= starts_on) USING (user_id)
        WHERE user_id IS NOT NULL
        GROUP BY 1 HAVING n_before > 0 AND coalesce(min(starts_on) >= '2026-01-01', true)""",
    predictions.weekly_orders_forecast: """
        SELECT market_id, week, count(DISTINCT order_id) FILTER (date_trunc('week', ordered_at) = week)
        FROM (SELECT market_id, DATE '2026-07-06' + 7 * unnest(range(8))::INTEGER AS week FROM markets)
        JOIN service_orders USING (market_id)
        GROUP BY 1, 2 HAVING min(ordered_at) < '2026-07-06'""",
}


@pytest.mark.parametrize("plan", OUTCOME_QUERIES)
def test_prediction_keys_and_outcomes_match_reference_query(spark, odd_dir, plan):
    result = plan(spark, odd_dir)
    exact_columns = [name for name, data_type in result.dtypes if data_type != "double"]
    assert_same_rows(
        result.select(exact_columns),
        collect_tuples(query(odd_dir, OUTCOME_QUERIES[plan])),
    )


@pytest.mark.parametrize(
    "plan",
    [
        *OUTCOME_QUERIES,
        predictions.pii_column_classifier,
        predictions.board_value_anomalies,
    ],
)
def test_empty_input_produces_no_predictions(spark, empty_dir, plan):
    assert collect_tuples(plan(spark, empty_dir)) == []


def test_reloaded_model_reproduces_scores(spark, odd, tmp_path):
    run = first_orders(odd, odd.orders).save(str(tmp_path))
    scored = run.predictions.select("user_id", "score")
    rescored = PipelineModel.load(str(tmp_path / "model")).transform(
        build_signup_features(odd.signups)
    )
    assert_same_rows(
        rescored.join(scored, "user_id", "left_semi").select("user_id", "score"),
        collect_tuples(scored),
    )
    assert (
        json.loads(spark.read.text(str(tmp_path / "report")).first()[0]) == run.report
    )


def test_rejects_label_horizon_overlapping_scoring_period(odd):
    with pytest.raises(ValueError, match="horizon"):
        predict_first_orders(
            odd.signups, odd.orders, date(2025, 12, 1), *schedule.SCORED_SIGNUPS
        )


def test_propensity_weights_balance_groups_and_reduce_naive_effect(large):
    run = adoption(large, large.orders)
    _, adopted, before, after, propensity, weight = map(
        np.array, zip(*collect_tuples(run.predictions))
    )
    assert ((propensity > 0) & (propensity < 1)).all()
    assert weight == pytest.approx(np.where(adopted, 1, propensity / (1 - propensity)))
    assert np.average(before[~adopted], weights=weight[~adopted]) == pytest.approx(
        before[adopted].mean()
    )
    effect = after[adopted].mean() - np.average(
        after[~adopted], weights=weight[~adopted]
    )
    assert run.report["effect"] == pytest.approx(effect)
    assert effect < run.report["effect_unweighted"]


@pytest.mark.parametrize("weeks_earlier", [0, 13, 20])
def test_forecast_outperforms_recent_mean_baseline(large, weeks_earlier):
    start = schedule.FORECAST_START - timedelta(weeks=weeks_earlier)
    report = forecast_weekly_orders(large.orders, large.markets, start).report
    assert report["forecast_error"] < report["baseline_error"]


def test_anomaly_scoring_flags_tenfold_errors_but_not_seasonal_peaks(spark):
    def make_value(month):
        return Decimal(
            (1000 + 17 * (month % 5))
            * (4 if month % 12 == 11 else 1)
            * (10 if month == 16 else 1)
        )

    rows = [
        ("d", date(2023 + month // 12, month % 12 + 1, 1), "s", "m", make_value(month))
        for month in range(36)
    ]
    rows += [
        ("d", date(2023, month - 12, 1), "short", "m", make_value(month))
        for month in range(13, 18)
    ]
    rows += [("d", date(2023, 1, 1), "s", "a single point", make_value(0))]
    metrics = create_df(
        spark,
        rows,
        "dataset string, period date, segment string, metric string, value decimal(18,2)",
    )
    scored = score_anomalies(metrics)
    assert scored.filter("score IS NOT NULL").count() == len(rows)
    assert sorted(
        collect_tuples(
            scored.filter("is_anomaly").select("segment", "period", "expected_value")
        )
    ) == [
        ("s", date(2024, 5, 1), pytest.approx(1030, rel=0.05)),
        ("short", date(2023, 4, 1), pytest.approx(1030, rel=0.05)),
    ]


def test_logistic_model_learns_high_cardinality_categorical_feature(spark):
    df = spark.range(6000).selectExpr("id % 300 AS kind", "id % 2 = 0 AS outcome")
    train_df = select_features(df, ["kind", "outcome"], {}, {"kind": F.col("kind")})
    scored = fit_logistic(train_df, "outcome").transform(train_df)
    assert (
        scored.filter("(score > 0.5) = outcome").select("kind").distinct().count()
        >= 297
    )


def test_forecast_is_stable_with_extra_week_of_history(spark):
    start = datetime(2026, 7, 6)
    days = [
        start - timedelta(weeks=age)
        for age in range(1, 79)
        for _ in range(round(200 * 0.98**age))
    ]
    orders = create_df(
        spark,
        [(i, i, 1, "s", day, day) for i, day in enumerate(days)],
        "service_orders",
    )
    final_week_forecasts = []
    for n_weeks in (77, 78):
        history = orders.filter(f"ordered_at >= '{start - timedelta(weeks=n_weeks)}'")
        run = forecast_weekly_orders(
            history, create_df(spark, [(1, "m")], "markets"), start.date()
        )
        final_week_forecasts.append(
            max(
                collect_tuples(run.predictions.select("week_start", "forecast_orders"))
            )[1]
        )
    assert final_week_forecasts[0] == pytest.approx(final_week_forecasts[1], rel=0.005)
    assert final_week_forecasts[0] == pytest.approx(200 / 0.98**7, rel=0.03)


def test_detects_injected_anomalies(spark, generated_dir):
    tables = Warehouse(spark, generated_dir)
    metrics = merge_by_key(tables.sources, tables.files).select(*METRIC_KEY, "value")
    with_anomalies = metrics.withColumn(
        "planted", F.pmod(F.xxhash64(*METRIC_KEY), F.lit(200)) == 0
    ).withColumn("value", F.expr("if(planted, 10 * value, value)"))
    scored = score_anomalies(with_anomalies).filter("score IS NOT NULL")
    flag_rates = dict(
        collect_tuples(
            scored.groupBy("planted").agg(F.avg(F.col("is_anomaly").cast("int")))
        )
    )
    assert flag_rates[True] > 0.9
    assert flag_rates[False] < 0.005


def test_detects_pii_columns_with_generic_headers(spark, generated_dir):
    # These names, addresses and device IDs are synthetic and do not appear in any table.
    lines = [
        f'김{"가나다라마"[n % 5]}{"바사아자차카"[n // 5]},"시험로 {n + 10}, {n + 101}호",'
        f"{n:08x}-12ab-34cd-56ef-{7919 * n:012x},{n * 3},{['express', 'bulky'][n % 2]}"
        for n in range(30)
    ]
    tables = Warehouse(spark, generated_dir)
    files = tables.files.union(
        create_files_df(spark, {"disguised": "\n".join(["a,b,c,d,e", *lines])})
    )
    run = classify_columns(files, tables.signups)
    column_predictions = run.predictions
    assert run.report["n_held_out"] > 100 and run.report["held_out_accuracy"] > 0.95
    assert_same_rows(
        column_predictions.filter("path = 'disguised'").select(
            "label", "predicted_kind", "is_hidden"
        ),
        zip(
            "abcde",
            ["name", "address", "device_id", "harmless", "harmless"],
            [True, True, True, False, False],
        ),
    )
    assert column_predictions.filter(
        "is_hidden AND label IN ('period', 'segment', 'metric', 'value')"
    ).isEmpty()
