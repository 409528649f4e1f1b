"""Fit small linear models with MLlib and return their predictions as column expressions.

Both solvers make a few passes over the data, each aggregating a feature-by-feature Gram matrix. They are
deterministic, so scores depend only on the training rows and not on their partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.session import materialize

# Default train/test split, 2025-03-16 00:00 UTC. Models train on earlier rows and are evaluated on later ones.
CUTOFF = 1_742_083_200

# The L2 penalty is divided by the row count, so regularization weakens as the training set grows.
_L2_PENALTY = 20.0
_MAX_LOG_ODDS = 20.0


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability, strictly between 0 and 1.

    One pseudo-observation per class is added, so that empty or single-class data can still be fitted.
    """
    prior_rows = [([0.0] * len(features), prior_label) for prior_label in (0.0, 1.0)]
    training_data = materialize(
        _build_training_data(train_df, features, label, F.lit(1.0), prior_rows)
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY / training_data.count()
    ).fit(training_data)
    log_odds = F.least(
        F.greatest(_linear_predictor(model, features), F.lit(-_MAX_LOG_ODDS)),
        F.lit(_MAX_LOG_ODDS),
    )
    return 1 / (1 + F.exp(-log_odds))


def fit_linear_regression(
    train_df: DataFrame,
    prior_coefficients: Mapping[str, float],
    label: Column,
    weight: Column,
) -> Column:
    """Fit weighted least squares without an intercept and return its prediction.

    ``prior_coefficients`` maps each feature column to the coefficient it shrinks toward when data is scarce.
    """
    features = [F.col(name) for name in prior_coefficients]
    prior_rows = [
        ([float(name == other) for other in prior_coefficients], coefficient)
        for name, coefficient in prior_coefficients.items()
    ]
    estimator = GeneralizedLinearRegression(
        family="gaussian", fitIntercept=False, weightCol="weight"
    )
    return _linear_predictor(
        estimator.fit(
            _build_training_data(train_df, features, label, weight, prior_rows)
        ),
        features,
    )


def _build_training_data(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    prior_rows: Sequence[tuple[list[float], float]],
) -> DataFrame:
    observed_df = train_df.select(
        F.array(*features).cast("array<double>"), label.cast("double"), weight
    )
    pseudo_observations = F.array(
        *(
            F.struct(F.lit(values), F.lit(prior_label), F.lit(1.0))
            for values, prior_label in prior_rows
        )
    )
    training_data = observed_df.union(
        train_df.sparkSession.tvf.inline(pseudo_observations)
    ).toDF("features", "label", "weight")
    return training_data.withColumn("features", array_to_vector(F.col("features")))


def _linear_predictor(
    model: GeneralizedLinearRegressionModel, features: Sequence[Column]
) -> Column:
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
