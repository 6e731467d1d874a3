"""Linear models, fitted by MLlib and applied as column expressions that score rows without leaving SQL."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, greatest, least, lit

# The ridge penalty weighs as much as this many rows, so it steadies a small fit and fades in a large one.
_PRIOR_ROWS = 5.0
_MAX_LOG_ODDS = 30.0


class LinearModel(NamedTuple):
    """An intercept and one weight per feature."""

    intercept: float
    weights: Sequence[float]

    def term(self, features: Sequence[Column]) -> Column:
        """The model's value for features that are listed as they were for fitting."""
        products = [
            weight * feature
            for weight, feature in zip(self.weights, features, strict=True)
        ]
        return sum(products, lit(self.intercept))


def fit_logistic_regression(
    rows: DataFrame, features: Sequence[Column], label: str
) -> LinearModel:
    """The log-odds that a 0/1 label is 1, by logistic regression. With one class or none, a smoothed constant."""
    count, positives = rows.agg(F.count("*"), count_if(col(label) == 1)).first()
    if positives in (0, count):
        return LinearModel(
            math.log((positives + 1) / (count - positives + 1)), [0.0] * len(features)
        )
    return _fit(
        LogisticRegression(regParam=_PRIOR_ROWS / count, tol=1e-5),
        rows,
        features,
        col(label),
    )


def fit_least_squares(
    rows: DataFrame, features: Sequence[Column], target: Column
) -> LinearModel:
    """The target's estimate by linear regression, solved from one pass over at least one row."""
    return _fit(
        LinearRegression(regParam=1e-6, solver="normal"), rows, features, target
    )


def sigmoid(log_odds: Column) -> Column:
    """The probability for the log-odds, strictly between 0 and 1."""
    return 1 / (
        1 + exp(-least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)))
    )


def _fit(
    learner: Estimator, rows: DataFrame, features: Sequence[Column], label: Column
) -> LinearModel:
    training = rows.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = learner.fit(training)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())
