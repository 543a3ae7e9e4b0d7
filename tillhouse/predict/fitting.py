"""Fit small regression models on Spark features and score them as column expressions."""

import math
from collections.abc import Mapping
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import cached

# Ridge penalty in pseudo-observations. It stabilises small or collinear training sets and barely affects large ones.
_PRIOR_ROWS = 20


def fit_glm(
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: Literal["binomial", "poisson"],
) -> Column:
    """Fit a logistic or Poisson regression and return an expression for the predicted probability or count.

    Null features are treated as 0. Returns a constant if the label is constant or the training set is empty.
    """
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features.values()
    ]
    examples = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )
    with cached(examples):
        row_count, min_label, max_label = examples.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return F.lit(min_label or 0.0)
        model = GeneralizedLinearRegression(
            family=family, regParam=_PRIOR_ROWS / row_count
        ).fit(examples)
    weights = model.coefficients.toArray().tolist()
    linear_predictor = sum(
        (col * weight for col, weight in zip(feature_cols, weights, strict=True)),
        F.lit(model.intercept),
    )
    if family == "binomial":
        return 1 / (1 + F.exp(-linear_predictor))
    # Cap the prediction, since it grows exponentially for features outside the training range.
    return F.exp(F.least(linear_predictor, F.lit(math.log(2 * max_label))))


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Shrink a mean towards `prior` using `prior_weight` pseudo-observations. Returns the prior if there is no data."""
    return (F.coalesce(total, F.lit(0)) + F.lit(prior) * prior_weight) / (
        F.coalesce(count, F.lit(0)) + prior_weight
    )


def clipped_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


def decay_weight(age_days: Column, half_life_days: float) -> Column:
    """Return an exponential decay weight that starts at 1 and halves every `half_life_days`."""
    return F.exp(age_days * (-math.log(2) / half_life_days))
