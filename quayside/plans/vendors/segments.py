"""Cluster vendors by their sales data delivery patterns to prioritize data quality work."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    log,
    stddev_pop,
    struct,
    to_date,
)

from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table


def compute_delivery_features(landed_sales: DataFrame) -> DataFrame:
    """Compute each vendor's landed row count, missing-quantity rate and late-arrival rate."""
    return (
        landed_sales.filter(isnotnull("vendor_id"))
        .groupBy("vendor_id")
        .agg(
            count("*").alias("landed_rows"),
            (count_if(isnull("quantity_sold")) / count("*")).alias("missing_share"),
            (count_if(to_date("sale_date") < col("dump_date")) / count("*")).alias(
                "late_share"
            ),
        )
    )


def vendor_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each vendor's metrics and k-means `segment`, based on log volume, missing rate and late rate."""
    metrics = materialize(
        compute_delivery_features(read_table(spark, data_dir, "sales_landing"))
    )
    features = _standardise_features(
        metrics, [log("landed_rows"), col("missing_share"), col("late_share")]
    )
    if not features:
        return metrics.withColumn("segment", lit(0))
    features_df = metrics.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    stats = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
