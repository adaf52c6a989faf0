"""Linear models fitted with MLlib and returned as native Column expressions.

Fitting only aggregates sums over the rows, so unlike sampled trees these models don't depend on
partitioning. Scoring needs neither vectors nor a UDF. Features, labels and weights are SQL expressions;
null features are imputed with 0.
"""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Just enough regularisation to keep constant or collinear features from breaking a fit.
L2_PENALTY = 1e-4
MAX_ITERATIONS = 20
# MLlib rejects labels whose variance is numerically zero.
MIN_LABEL_SPREAD = 1e-4
# Digits beyond this precision are floating-point noise from summation order.
COEFFICIENT_DECIMALS = 5


def fit_logistic(
    df: DataFrame, features: Mapping[str, str], label: str, weight: str = "1"
) -> Column:
    """Fit a logistic regression and return P(`label`), or the smoothed positive rate if either class is missing."""
    train_df = _build_training_data(df, features, label, weight)
    total_weight, positive_weight = train_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if positive_weight in (0, total_weight):
        return F.lit((positive_weight + 1) / (total_weight + 2))
    model = LogisticRegression(
        weightCol="weight", regParam=L2_PENALTY, maxIter=MAX_ITERATIONS
    ).fit(train_df)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def fit_linear_no_intercept(
    df: DataFrame, features: Mapping[str, str], label: str, weight: str = "1"
) -> Column | None:
    """Fit least squares without an intercept and return the prediction, or None if `label` is nearly constant."""
    train_df = _build_training_data(df, features, label, weight)
    if not train_df.selectExpr(
        f"stddev_pop(label) > {MIN_LABEL_SPREAD} * abs(avg(label))"
    ).first()[0]:
        return None
    model = GeneralizedLinearRegression(
        fitIntercept=False, weightCol="weight", regParam=L2_PENALTY
    ).fit(train_df)
    return _linear_predictor(model, features)


def _feature_expressions(features: Mapping[str, str]) -> list[str]:
    return [f"coalesce(double({expression}), 0)" for expression in features.values()]


def _build_training_data(
    df: DataFrame, features: Mapping[str, str], label: str, weight: str
) -> DataFrame:
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(_feature_expressions(features))})")
    ).alias("features")
    return df.select(
        feature_vector,
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    )


def _linear_predictor(
    model: LogisticRegressionModel | GeneralizedLinearRegressionModel,
    features: Mapping[str, str],
) -> Column:
    weights = [
        f"{weight:.{COEFFICIENT_DECIMALS}f}"
        for weight in (model.intercept, *model.coefficients)
    ]
    log.info("Learned weights: %s", dict(zip(["intercept", *features], weights)))
    return F.expr(
        " + ".join(
            f"{weight}D * {term}"
            for weight, term in zip(weights, ["1", *_feature_expressions(features)])
        )
    )
