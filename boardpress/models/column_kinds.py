"""Detect PII columns from their values, independently of their headers.

Training needs no manual labelling: extract columns are weakly labelled from header tokens, and the
signups table supplies columns of known kind. Headers are not used as features, so the model
generalises to PII columns with harmless-looking headers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.findings import first_matching_code
from boardpress.functions.periods import truncate_to_period
from boardpress.functions.pii import EMAIL, PHONE, TOKENS_BY_KIND, PiiRules
from boardpress.models.results import ModelRun
from boardpress.operators.extracts.records import NUMBER_PATTERN, read_columns
from boardpress.sources.scratch import materialize

HARMLESS = "harmless"
KINDS = (HARMLESS, *TOKENS_BY_KIND)

_SIGNUP_KINDS = {
    "user_id": "account_id",
    "name": "name",
    "phone": "phone",
    "email": "email",
    "address": "address",
    "birth_date": "birth",
    "advertising_id": "device_id",
    "market_id": HARMLESS,
    "channel": HARMLESS,
    "platform": HARMLESS,
}
# Each pattern yields one feature: the fraction of a column's values that match it. The patterns are
# independent of Unicode script, so the model generalises to names in other languages.
_VALUE_PATTERNS = {
    "has a letter": r"\p{L}",
    "has a digit": r"[0-9]",
    "has a hyphen": r"-",
    "words only": r"\A[\p{L} .'-]++\z",
    "a word, then a number": r"\p{L},? [0-9]",
    "a number": NUMBER_PATTERN,
    "a long integer": r"\A[0-9]{7,}+\z",
    "a date before 2010": r"\A(19..|200.)-..-..",
}
# Cardinality cap. Higher distinct counts reflect file length rather than column kind.
_MANY_VALUES = 20
# Smoothing term for the uniqueness ratio. A few all-distinct values do not imply a personal identifier.
_FEW_VALUES = 5


def _feature_aggregates(n_values: Column, n_distinct: Column) -> list[Column]:
    """Return a column's features as fixed-size aggregates, so that no ``value`` is shuffled."""
    value = F.col("value")
    matches = [
        *map(value.rlike, _VALUE_PATTERNS.values()),
        PHONE.found_in(value),
        EMAIL.found_in(value),
    ]
    return [
        *(F.avg(match.cast("int")) for match in matches),
        F.avg(F.log(F.length(value))),
        F.stddev_pop(F.log(F.length(value))),
        n_distinct / (n_values + _FEW_VALUES),
        F.least(n_distinct, F.lit(_MANY_VALUES)).cast("double"),
    ]


def _profile_extract_columns(files: DataFrame) -> DataFrame:
    """Compute features from each column's distinct values and derive its kind from its header."""
    header_matches = {
        kind: F.size(PiiRules(tokens).tokens_in(F.col("label"))) > 0
        for kind, tokens in TOKENS_BY_KIND.items()
    }
    return (
        read_columns(files)
        .withColumn("n_values", F.size("values").cast("long"))
        .withColumn("value", F.explode(F.array_distinct("values")))
        .groupBy("path", "field_no", "label", "n_values")
        .agg(
            F.array(*_feature_aggregates(F.col("n_values"), F.count("*"))).alias(
                "features"
            )
        )
        .withColumn("header_kind", first_matching_code(header_matches, HARMLESS))
    )


def _build_reference_examples(signups: DataFrame) -> DataFrame:
    """Build one training example per signup week and column, plus one harmless all-zero example.

    The extra example keeps the fit defined when there is no other training data.
    """
    cells = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in _SIGNUP_KINDS))
    )
    features = _feature_aggregates(F.count("*"), F.approx_count_distinct("value", 0.1))
    weekly_examples = (
        signups.select(
            truncate_to_period("signup_at", "week").alias("week"),
            cells.alias("position", "value"),
        )
        .filter(F.col("value") != "")
        .groupBy("week", "position")
        .agg(F.array(*features).alias("features"))
        .select(
            F.lit(list(_SIGNUP_KINDS.values()))[F.col("position")].alias("kind"),
            "features",
        )
    )
    empty_example = signups.sparkSession.range(0, 1, 1, 1).select(
        F.lit(HARMLESS), F.lit([0.0] * len(features))
    )
    return weekly_examples.union(empty_example)


def classify_columns(files: DataFrame, signups: DataFrame) -> ModelRun:
    """Assign a ``predicted_kind`` and ``personal_score`` to every non-empty extract column.

    ``is_hidden`` flags columns to review: their values look like PII but their header does not.
    No data values are returned. A fifth of the files are held out of training by path hash, and
    the report measures how often their predicted kinds match the header-derived kinds.
    """
    is_held_out = F.pmod(F.xxhash64("path"), F.lit(5)) == 0
    profiles = materialize(_profile_extract_columns(files))
    kinds = F.lit(list(KINDS))
    examples = materialize(
        _build_reference_examples(signups)
        .union(profiles.filter(~is_held_out).select("header_kind", "features"))
        .select(
            (F.array_position(kinds, F.col("kind")) - 1).alias("kind_no"), "features"
        )
    )
    # L2 regularisation spreads weight across all discriminative features. Trees would overfit to a
    # single one, such as an exact length, and miss columns that differ only in that feature.
    regression = LogisticRegression(
        labelCol="kind_no", family="multinomial", regParam=0.002, maxIter=30
    )
    model = regression.fit(examples.withColumn("features", array_to_vector("features")))

    is_personal = F.col("predicted_kind") != HARMLESS
    is_flagged = F.col("header_kind") != HARMLESS
    predictions = (
        model.transform(profiles.withColumn("features", array_to_vector("features")))
        .select(
            "path",
            "field_no",
            "label",
            "n_values",
            "header_kind",
            kinds[F.col("prediction").cast("int")].alias("predicted_kind"),
            (1 - vector_to_array("probability")[0]).alias("personal_score"),
        )
        .withColumn("is_hidden", is_personal & ~is_flagged)
    )
    matches_header = (F.col("predicted_kind") == F.col("header_kind")).cast("int")
    report = predictions.agg(
        F.count("*").alias("n_columns"),
        F.count_if(is_flagged).alias("n_flagged_by_header"),
        F.count_if(is_flagged & is_personal).alias("n_confirmed_by_values"),
        F.count_if("is_hidden").alias("n_hidden"),
        F.count_if(is_held_out).alias("n_held_out"),
        F.avg(F.when(is_held_out, matches_header)).alias("held_out_accuracy"),
        F.avg(F.when(is_held_out & is_flagged, is_personal.cast("int"))).alias(
            "held_out_recall"
        ),
    )
    return ModelRun(predictions, report.first().asDict(), model)
