"""Linear models over numeric and categorical features, fitted with MLlib.

Categorical features are hashed, so every value has a weight and no vocabulary is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    count_if,
    lit,
)

NUM_HASHED_FEATURES = 2**16


class FeatureSpec(NamedTuple):
    """Model inputs: non-null numeric features (`numbers`) and an array of categorical tokens (`traits`)."""

    numbers: Sequence[Column]
    traits: Column

    def added_to(self, df: DataFrame) -> DataFrame:
        numeric_vector = array_to_vector(
            array(*(feature.cast("double") for feature in self.numbers))
        )
        inputs = df.withColumns({"_numbers": numeric_vector, "_traits": self.traits})
        hashed = HashingTF(
            inputCol="_traits", outputCol="_hashed", numFeatures=NUM_HASHED_FEATURES
        ).transform(inputs)
        return VectorAssembler(
            inputCols=["_numbers", "_hashed"], outputCol="features"
        ).transform(hashed)


def categorical_features(*columns: str) -> Column:
    """Build an array with a `name=value` token for each column, skipping nulls."""
    return array_compact(array(*(concat(lit(f"{name}="), name) for name in columns)))


def with_predicted_value(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    features: FeatureSpec,
    label: Column,
) -> DataFrame:
    """Add a ridge regression prediction of `label`, or null if there is no labeled training data."""
    mean, has_variance = train_df.agg(avg(label), F.min(label) != F.max(label)).first()
    if not has_variance:
        return df.withColumn(output_col, lit(mean).cast("double"))
    ridge = LinearRegression(solver="l-bfgs", regParam=0.1, maxIter=25, tol=1e-4)
    model = ridge.fit(_prepare_training_data(train_df, features, label))
    return model.transform(features.added_to(df)).select(
        *df.columns, col("prediction").alias(output_col)
    )


def with_predicted_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    features: FeatureSpec,
    label: Column,
) -> DataFrame:
    """Add the logistic regression probability of `label`, or a smoothed rate if only one class is present."""
    num_positives, num_examples = train_df.agg(count_if(label), count("*")).first()
    if num_positives in (0, num_examples):
        return df.withColumn(output_col, lit((num_positives + 1) / (num_examples + 2)))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
        _prepare_training_data(train_df, features, label)
    )
    return model.transform(features.added_to(df)).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def _prepare_training_data(
    train_df: DataFrame, features: FeatureSpec, label: Column
) -> DataFrame:
    return features.added_to(train_df).select(
        "features", label.cast("double").alias("label")
    )
