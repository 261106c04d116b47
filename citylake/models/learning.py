"""Shared helpers for feature engineering, time-based train/test splits and prediction."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.runtime import materialize


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip a non-null ``value`` to a range so that sensor outliers cannot distort a model."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def encode_cyclical(value: Column, period: float) -> list[Column]:
    """Encode a cyclical value as sine and cosine features that wrap around at ``period``."""
    angle = value * (2 * math.pi / period)
    return [F.sin(angle), F.cos(angle)]


def split_by_time(
    examples: DataFrame,
    passthrough_cols: Sequence[str],
    features: Sequence[Column],
    day: Column,
    start: date,
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set before ``start`` and a test set from ``start`` onwards.

    Both contain ``passthrough_cols`` and a ``features`` vector.
    """
    feature_array = F.array(*[feature.cast("double") for feature in features]).alias(
        "features"
    )
    features_df = materialize(
        examples.select(
            *passthrough_cols, feature_array, (day < start).alias("is_past")
        )
    )
    features_df = features_df.withColumn("features", array_to_vector(F.col("features")))
    return features_df.filter("is_past").drop("is_past"), features_df.filter(
        "NOT is_past"
    ).drop("is_past")


def predict_probability(
    train_df: DataFrame, test_df: DataFrame, penalty: float
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add its ``probability`` to ``test_df``.

    The label column is ``actual``. The probability is null if the training set is empty.
    """
    if train_df.isEmpty():
        return test_df.drop("features").withColumn(
            "probability", F.lit(None).cast("double")
        )
    estimator = LogisticRegression(
        family="binomial", regParam=penalty, maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        train_df.select("features", F.col("actual").cast("double").alias("label"))
    )
    probability = F.get(vector_to_array(F.col("probability")), 1).alias("probability")
    return (
        model.transform(test_df).select(*test_df.columns, probability).drop("features")
    )
