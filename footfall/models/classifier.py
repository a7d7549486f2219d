"""Logistic regression shared by the prediction models."""

import json
import logging
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    from_json,
    get,
    lit,
    pmod,
    stddev_pop,
    zeroifnull,
)

log = logging.getLogger(__name__)

_BUCKETS_PER_CATEGORY = 1_024
_REG_PARAM = 0.005
_MAX_ITERATIONS = 200

# Floating-point sums depend on row order, so round the output to keep it reproducible.
_DIGITS = 6


def fit_probability_column(
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> Column:
    """Fit a model and return an expression for the probability that the binary ``label_col`` is 1.

    Categorical features use feature hashing, so the model size is fixed, and regularisation limits
    the influence of rare values. If the training data is empty or has only one class, return the
    Laplace-smoothed positive rate.
    """
    num_examples, num_positives, *stddevs = train_df.agg(
        count("*"), count_if(col(label_col) == 1), *map(stddev_pop, numeric_cols)
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    scaled = {
        name: col(name) / (stddev or 1.0) for name, stddev in zip(numeric_cols, stddevs)
    }
    buckets = {
        name: pmod(F.hash(name), lit(_BUCKETS_PER_CATEGORY))
        for name in categorical_cols
    }
    features_df = train_df.withColumns(scaled | buckets)
    one_hot_cols = []
    category_sizes = []
    if categorical_cols:
        one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
        encoder = OneHotEncoder(
            inputCols=list(categorical_cols), outputCols=one_hot_cols, dropLast=False
        )
        encoder_model = encoder.fit(features_df)
        features_df = encoder_model.transform(features_df)
        category_sizes = encoder_model.categorySizes
    features_df = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    ).transform(features_df)
    model = LogisticRegression(
        labelCol=label_col,
        regParam=_REG_PARAM,
        standardization=False,
        tol=1e-5,
        maxIter=_MAX_ITERATIONS,
    ).fit(features_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "the model of %s has not converged after %d steps",
            label_col,
            _MAX_ITERATIONS,
        )

    numeric_weights, *categorical_weights = np.split(
        model.coefficients.toArray(), np.cumsum([len(numeric_cols), *category_sizes])
    )
    terms = [
        feature * weight
        for feature, weight in zip(scaled.values(), numeric_weights.tolist())
    ]
    for bucket, bucket_weights in zip(buckets.values(), categorical_weights):
        coefficients = from_json(
            lit(json.dumps(bucket_weights.tolist())), "array<double>"
        )
        terms.append(zeroifnull(get(coefficients, bucket)))
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), _DIGITS)
