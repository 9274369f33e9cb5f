"""Predict an opportunity's win probability from its first version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, log, struct, when, zeroifnull

from quayside.functions.columns import all_not_null
from quayside.functions.dates import timestamp_ntz_literal
from quayside.operators.regression import (
    FeatureSpec,
    categorical_features,
    with_predicted_probability,
)
from quayside.plans.opportunities.dimension import OPPORTUNITY_KEY, STATUS, VALUE
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

# Low-cardinality attributes. Names, customers and territories are too sparse to use as features.
CATEGORICAL_COLUMNS = [
    STATUS,
    "sls_chnl_rte_nm",
    "sls_oppty_fcst_catg_nm",
    "sls_oppty_pipeln_xclsn_ind",
    "src_sys_nm",
]


def get_first_versions(history: DataFrame) -> DataFrame:
    """Return each opportunity's `first_seen` timestamp, initial attributes and eventual outcome (`won`)."""
    outcome = when(col(STATUS).isin("Won", "Lost"), col(STATUS) == "Won")
    version_struct = struct(
        col("inserted_timestamp").alias("first_seen"), *CATEGORICAL_COLUMNS, VALUE
    )
    return (
        history.filter(all_not_null([*OPPORTUNITY_KEY, "inserted_timestamp"]))
        .groupBy(OPPORTUNITY_KEY)
        .agg(F.min(version_struct).alias("first"), F.max(outcome).alias("won"))
        .select(*OPPORTUNITY_KEY, "first.*", "won")
    )


def predict_wins(training_data: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Add `win_probability` using a logistic regression fitted on the won and lost opportunities in `training_data`.

    Null and unseen categorical values have zero weight.
    """
    log_value = log(col(VALUE).cast("double"))
    features = FeatureSpec(
        [zeroifnull(log_value), log_value.isNull()],
        categorical_features("geo_nm", *CATEGORICAL_COLUMNS),
    )
    return with_predicted_probability(
        opportunities, "win_probability", training_data, features, col("won")
    )


def win_probabilities(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2023, 9, 1)
) -> DataFrame:
    """Score every opportunity, training only on won or lost opportunities first seen before `test_from`."""
    dataset_split = (
        when(isnull("won"), "open")
        .when(col("first_seen") < timestamp_ntz_literal(test_from), "train")
        .otherwise("test")
    )
    opportunities = materialize(
        get_first_versions(read_table(spark, data_dir, "oppty_target")).withColumn(
            "role", dataset_split
        )
    )
    scored = predict_wins(opportunities.filter(col("role") == "train"), opportunities)
    return scored.select(*OPPORTUNITY_KEY, "role", "won", "win_probability")
