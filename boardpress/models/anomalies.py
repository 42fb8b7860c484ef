"""Anomaly detection for dashboard metrics, catching errors such as a misplaced decimal point or a missing load.

Level, seasonality and spread are all estimated with medians, so they are robust to the anomalies being
detected. They are computed on a log scale, where a tenfold error has the same size in every series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.operators.extracts.metric_rows import SERIES_KEY
from boardpress.operators.skew import broadcast_if_small, repartition_by_size
from boardpress.sources.scratch import materialize

# The level is a centered rolling median over the current point and this many points on either side.
_NEIGHBOURS = 6
# Converts a median absolute deviation to a standard deviation, assuming normal noise.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the spread of any series, about 5% from point to point.
_MIN_SPREAD = 0.05
# Weight, in data points, of a metric's pooled spread when blended with a series' own spread.
_POOLED_POINTS = 3


def _to_log_scale(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _from_log_scale(log_value: Column) -> Column:
    return F.signum(log_value) * F.expm1(F.abs(log_value))


def score_anomalies(metrics: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Add ``expected_value``, a robust z-score (``score``) and an ``is_anomaly`` flag to each metric value.

    ``metrics`` has one ``value`` per dataset, segment, metric and ``period``, so each window partition is
    bounded by the number of periods. Daily series use weekly seasonality and all others yearly. Every
    non-null value is scored: each series' spread is shrunk towards its metric's pooled spread, so short
    series rely more on the pooled estimate.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    rolling_window = series_window.orderBy("period").rowsBetween(
        -_NEIGHBOURS, _NEIGHBOURS
    )
    phase_window = Window.partitionBy(*SERIES_KEY, "phase")
    log_value = _to_log_scale(F.col("value"))
    n_points = F.count("*").over(series_window)
    is_daily = (
        F.datediff(
            F.max("period").over(series_window), F.min("period").over(series_window)
        )
        < 3 * n_points
    )
    non_null = materialize(metrics.filter(F.col("value").isNotNull()))
    with_level = repartition_by_size(non_null, SERIES_KEY).withColumns(
        {
            "phase": F.when(is_daily, F.dayofweek("period")).otherwise(
                F.month("period")
            ),
            "level": F.percentile(log_value, 0.5).over(rolling_window),
        }
    )

    # Seasonality needs at least two points per phase. With two, use the smaller deviation, or zero if signs differ.
    detrended = log_value - F.col("level")
    n_phase_points = F.count("*").over(phase_window)
    two_point_seasonal = F.greatest(
        F.min(detrended).over(phase_window),
        F.least(F.max(detrended).over(phase_window), F.lit(0)),
    )
    seasonal = (
        F.when(n_phase_points > 2, F.median(detrended).over(phase_window))
        .when(n_phase_points == 2, two_point_seasonal)
        .otherwise(0)
    )
    fitted = with_level.withColumn("expected", F.col("level") + seasonal)

    # A point that is itself the median has a zero residual, so exclude it from the spread estimate.
    # Small counts have Poisson noise of about their square root.
    residual = log_value - F.col("expected")
    abs_residual = F.when(F.abs(residual) > 1e-9, F.abs(residual))
    with_mad = materialize(
        fitted.withColumns(
            {
                "n_misses": F.count(abs_residual).over(series_window),
                "log_miss": F.log(F.median(abs_residual).over(series_window)),
            }
        )
    )
    pooled = broadcast_if_small(
        materialize(
            with_mad.groupBy("metric").agg(F.avg("log_miss").alias("pooled_log_miss"))
        )
    )
    weighted_log_mad = F.zeroifnull(F.col("n_misses") * F.col("log_miss"))
    blended_mad = F.exp(
        (weighted_log_mad + _POOLED_POINTS * F.col("pooled_log_miss"))
        / (F.col("n_misses") + _POOLED_POINTS)
    )
    poisson_noise = F.exp(-F.abs("expected") / 2)
    spread = F.greatest(_MAD_TO_SIGMA * blended_mad, poisson_noise, F.lit(_MIN_SPREAD))
    scored = with_mad.join(pooled, "metric", "left").select(
        *metrics.columns,
        _from_log_scale(F.col("expected")).alias("expected_value"),
        (residual / spread).alias("score"),
    )
    return scored.withColumn("is_anomaly", F.abs("score") > threshold)
