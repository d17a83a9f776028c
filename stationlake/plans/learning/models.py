"""Helpers for feature engineering and for fitting small linear models with Spark ML.

Linear models train in one or a few passes over the data and reduce to a few coefficients.
This keeps training as cheap as an aggregation, regardless of the number of stations.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.storage.folders import checkpoint

log = logging.getLogger(__name__)

RIDGE_PENALTY = 20.0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range so a faulty sensor cannot dominate a fit. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def null_if_out_of_range(value: Column | str, low: float, high: float) -> Column:
    """Return the value if it is within the inclusive range, otherwise null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.between(low, high), value)


def daily_harmonics(hour_of_day: Column) -> list[Column]:
    """Return the sine and cosine terms of the first two harmonics of the daily cycle."""
    angles = [hour_of_day * (2 * math.pi * harmonic / 24) for harmonic in (1, 2)]
    return [trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)]


def rolling_mean(
    column: str, keys: Sequence[str], order_col: str, start: int, end: int
) -> Column:
    """Average a column over a range window from ``start`` to ``end``, in time steps, not rows."""
    return F.avg(column).over(
        Window.partitionBy(*keys).orderBy(order_col).rangeBetween(start, end)
    )


def build_examples(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Select ``passthrough_cols``, a ``label`` and a ``features`` array with missing values as 0.

    Models train only on rows with a non-null label, so set it to null to hold a row out.
    """
    feature_cols = [
        feature.cast("double").alias(f"_{n}") for n, feature in enumerate(features)
    ]
    imputed_exprs = [
        f"if(abs(_{n}) < double('inf'), _{n}, 0)" for n in range(len(features))
    ]
    return df.select(
        *passthrough_cols, label.cast("double").alias("label"), *feature_cols
    ).select(
        *passthrough_cols,
        "label",
        F.expr(f"array({', '.join(imputed_exprs)})").alias("features"),
    )


class _TrainingSet(NamedTuple):
    rows: DataFrame
    size: int
    # The constant label to predict when there are fewer than two distinct labels, otherwise None.
    only_label: float | None


def _build_training_set(
    examples_df: DataFrame, pooled: bool, default_label: float
) -> _TrainingSet:
    labelled_df = examples_df.dropna(subset="label").select("label", "features")
    if pooled:
        weighted_df = checkpoint(labelled_df.groupBy("label", "features").count())
    else:
        weighted_df = labelled_df.withColumn("count", F.lit(1))
    size, min_label, max_label = weighted_df.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).first()
    log.info("learning from %d examples", size or 0)
    train_df = weighted_df.withColumn("features", array_to_vector("features"))
    if not size:
        return _TrainingSet(train_df, 0, default_label)
    return _TrainingSet(train_df, size, min_label if min_label == max_label else None)


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor as a SQL expression, which compiles with the rest of a query."""
    weights = model.coefficients.toArray().tolist()
    terms = [f"{weight!r}D * features[{n}]" for n, weight in enumerate(weights)]
    return F.expr(" + ".join(terms)) + model.intercept


def fit_ridge_regression(
    examples_df: DataFrame, effective_sample_size: int | None = None
) -> Column:
    """Fit a ridge regression and return its prediction as a column expression.

    The penalty is divided by ``effective_sample_size`` (by default the number of training
    examples), so regularisation is only significant when there is little training data.
    """
    training_set = _build_training_set(examples_df, pooled=False, default_label=0.0)
    if training_set.only_label is not None:
        return F.lit(training_set.only_label)
    reg_param = RIDGE_PENALTY / (effective_sample_size or training_set.size)
    estimator = LinearRegression(solver="normal", regParam=reg_param)
    return _linear_predictor(estimator.fit(training_set.rows))


def fit_logistic_regression(examples_df: DataFrame, pooled: bool = False) -> Column:
    """Fit a logistic regression and return the positive-class probability as a column expression.

    For low-cardinality features, set ``pooled`` to aggregate identical examples into weighted
    rows before the iterative fit.
    """
    training_set = _build_training_set(examples_df, pooled, default_label=0.5)
    if training_set.only_label is not None:
        return F.lit(training_set.only_label)
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=10_000, tol=1e-4
    )
    return 1 / (1 + F.exp(-_linear_predictor(estimator.fit(training_set.rows))))
