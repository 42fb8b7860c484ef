"""Logistic regression training and evaluation for the propensity models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed number of hash buckets for categorical features. Each value is hashed twice, so values that
# collide in one bucket remain distinguishable. L2 regularisation shrinks the weights of rare values.
NUM_HASH_FEATURES = 512

_NUMERIC_FEATURE_PREFIX = "x_"


def select_features(
    df: DataFrame,
    keep: Sequence[str],
    numbers: Mapping[str, Column],
    traits: Mapping[str, Column],
) -> DataFrame:
    """Select the ``keep`` columns plus numeric (``numbers``) and categorical (``traits``) features.

    Numeric nulls become zero. Categorical nulls form their own category.
    """
    tokens = (
        F.concat_ws("=", F.lit(name + salt), traits[name].cast("string"))
        for name in traits
        for salt in "12"
    )
    return df.select(
        *keep,
        *(
            F.zeroifnull(col.cast("double")).alias(_NUMERIC_FEATURE_PREFIX + name)
            for name, col in numbers.items()
        ),
        F.array(*tokens).alias("traits"),
    )


def fit_logistic(
    examples: DataFrame, label_col: str, reg_param: float = 0.002
) -> PipelineModel:
    """Fit a logistic regression for the boolean ``label_col`` on materialized ``select_features`` output.

    The model adds the predicted probability as ``score`` and its logit as ``log_odds``.
    Iteratively reweighted least squares converges in a few passes, where gradient descent takes
    dozens. One near-zero pseudo-observation per class is added, as in Laplace smoothing. This keeps
    the fit finite for small or single-class training sets, and defined for all-zero features.
    """
    numeric_cols = [
        name for name in examples.columns if name.startswith(_NUMERIC_FEATURE_PREFIX)
    ]
    encoders = [
        HashingTF(
            inputCol="traits", outputCol="hashed_traits", numFeatures=NUM_HASH_FEATURES
        ),
        VectorAssembler(
            inputCols=[*numeric_cols, "hashed_traits"], outputCol="features"
        ),
    ]
    encoded = PipelineModel(encoders).transform(examples)
    labelled = encoded.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    prior_features = array_to_vector(
        F.array_repeat(F.lit(0.001), len(numeric_cols) + NUM_HASH_FEATURES)
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        prior_features, F.col("id").cast("double")
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=reg_param,
        tol=1e-4,
        predictionCol="score",
        linkPredictionCol="log_odds",
    )
    return PipelineModel([*encoders, regression.fit(labelled.union(prior))])


def evaluate_scores(predictions: DataFrame, label_col: str) -> dict[str, float | None]:
    """Return ROC AUC and calibration metrics for ``score`` against ``label_col``."""
    labelled = predictions.select(
        "score", F.col(label_col).cast("double").alias("label")
    )
    metrics = labelled.agg(
        F.count("*").alias("n_rows"),
        F.avg("label").alias(f"share_{label_col}"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("brier_score"),
    ).first()
    has_both_classes = 0 < (metrics[f"share_{label_col}"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return {**metrics.asDict(), "area_under_roc": auc}
