"""Linear and logistic regression on named features, with Spark ML.

Categorical features are hashed, so null and unseen values need no special handling. Examples with
identical features are aggregated into one weighted row before training, so the solver iterates
over distinct feature combinations instead of every leg.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column
from skytally.sources.scratch import staged

# Small enough for the normal equations, which take a few passes where gradient methods take dozens.
HASH_BUCKETS = 1024


@dataclass(frozen=True)
class Features:
    """Model input features. ``numbers`` should be roughly unit scale; nulls are imputed as 0."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, ColumnOrName] = field(default_factory=dict)

    @cached_property
    def columns(self) -> dict[str, Column]:
        numeric_cols = {
            f"_number_{name}": F.coalesce(value.cast("double"), F.lit(0.0))
            for name, value in self.numbers.items()
        }
        categorical_cols = {
            f"_category_{name}": as_column(value).cast("string")
            for name, value in self.categories.items()
        }
        return numeric_cols | categorical_cols

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Assemble the feature columns, which ``df`` must have, into a ``_features`` vector."""
        input_cols = [f"_number_{name}" for name in self.numbers]
        if self.categories:
            categorical_cols = [f"_category_{name}" for name in self.categories]
            hasher = FeatureHasher(
                inputCols=categorical_cols,
                outputCol="_hashed",
                numFeatures=HASH_BUCKETS,
            )
            df = hasher.transform(df)
            input_cols = [*input_cols, "_hashed"]
        return VectorAssembler(inputCols=input_cols, outputCol="_features").transform(
            df
        )


@dataclass(frozen=True)
class Model:
    """A fitted model, or a constant if the training data was empty or its labels did not vary."""

    features: Features
    fitted: GeneralizedLinearRegressionModel | float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as the column ``output_col``."""
        if isinstance(self.fitted, float):
            return df.withColumn(output_col, F.lit(self.fitted))
        features_df = self.features.with_vector(df.withColumns(self.features.columns))
        prediction = F.col("_prediction").alias(output_col)
        return self.fitted.transform(features_df).select(*df.columns, prediction)


def fit_logistic_regression(
    train_df: DataFrame, features: Features, outcome: Column, ridge: float
) -> Model:
    """Fit a logistic regression to a boolean outcome. Predicts 0.5 if ``train_df`` is empty.

    ``ridge`` is the L2 regularisation strength, expressed as the number of examples at which a
    category's observed effect is shrunk by half.
    """
    return _fit(
        train_df, features, outcome.cast("int"), ridge, family="binomial", prior=0.5
    )


def fit_linear_regression(
    train_df: DataFrame, features: Features, outcome: Column, ridge: float
) -> Model:
    """Fit a least-squares regression to a numeric outcome. Predicts 0 if ``train_df`` is empty."""
    return _fit(train_df, features, outcome, ridge, family="gaussian", prior=0.0)


def _fit(
    train_df: DataFrame,
    features: Features,
    outcome: Column,
    ridge: float,
    family: str,
    prior: float,
) -> Model:
    weighted_df = (
        train_df.withColumns(features.columns)
        .groupBy(*features.columns)
        .agg(F.avg(outcome).alias("_label"), F.count("*").alias("_examples"))
    )
    with staged(train_df.sparkSession, weighted_df) as staged_df:
        num_examples, min_label, max_label = staged_df.agg(
            F.sum("_examples"), F.min("_label"), F.max("_label")
        ).first()
        if min_label == max_label:
            return Model(features, min_label if num_examples else prior)
        estimator = GeneralizedLinearRegression(
            family=family,
            featuresCol="_features",
            labelCol="_label",
            weightCol="_examples",
            predictionCol="_prediction",
            regParam=ridge / num_examples,
            maxIter=12,
            tol=0.01,
        )
        return Model(features, estimator.fit(features.with_vector(staged_df)))
