"""Distinct counts, quantiles and frequent values for the feed, computed from compact, mergeable summaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from quayside.functions.aggregates import sum_or_zero
from quayside.operators.validation import value_counts
from quayside.sinks.versioned import VersionedTable
from quayside.sources.scratch import new_scratch_path
from quayside.sources.tables import read_table

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


class VendorSketches:
    """Stores HyperLogLog sketches of sale and product IDs per vendor and dump, mergeable across dumps."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, key=["dump_date"])

    def summarise(self, landing_df: DataFrame) -> None:
        """Write summaries for the dumps in `landing_df`, overwriting only those dump dates."""

        def build_sketch(column_name: str) -> Column:
            # Hash the values first: empty strings must be counted, but the sketch would ignore them.
            return hll_sketch_agg(
                when(isnotnull(column_name), xxhash64(column_name)), SKETCH_BITS
            )

        self.table.add(
            landing_df.filter(isnotnull("vendor_id"))
            .groupBy("dump_date", "vendor_id")
            .agg(
                count("*").alias("landed_rows"),
                build_sketch("sale_id").alias("sales"),
                build_sketch("product_id").alias("products"),
            )
        )

    def estimate(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Estimate distinct sales and products per vendor over a dump date range. A null vendor is the grand total."""
        summaries_df = self.table.read().filter(
            col("dump_date").between(start_date.isoformat(), end_date.isoformat())
        )
        # A rollup of empty input has no grand total, so add an all-null row that does not affect the measures.
        return (
            summaries_df.unionByName(
                self.table.spark.range(1).select(), allowMissingColumns=True
            )
            .rollup("vendor_id")
            .agg(
                sum_or_zero("landed_rows").alias("landed_rows"),
                hll_sketch_estimate(hll_union_agg("sales")).alias("distinct_sales"),
                hll_sketch_estimate(hll_union_agg("products")).alias(
                    "distinct_products"
                ),
                ((grouping("vendor_id") == 1) | isnotnull("vendor_id")).alias(
                    "is_shown"
                ),
            )
            .filter("is_shown")
            .drop("is_shown")
        )


def estimate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every dump, then estimate distinct sales and products from the summaries alone."""
    sketches = VendorSketches(spark, new_scratch_path(spark, "vendor-sketches"))
    sketches.summarise(read_table(spark, data_dir, "sales_landing"))
    return sketches.estimate()


def amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate sale amount percentiles per currency, with a relative rank error of at most 1/10,000."""
    percentiles = percentile_approx(
        "sale_amount", [percent / 100 for percent in percents], accuracy=10_000
    )
    return (
        read_table(spark, data_dir, "sales_landing")
        .filter(F.abs("sale_amount") < float("inf"))
        .groupBy("sale_currency")
        .agg(count("*").alias("row_count"), percentiles.alias("amounts"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percents)), "amounts")).alias(
                "percent", "amount"
            ),
        )
        .select("sale_currency", "percent", "row_count", "amount")
    )


def find_frequent_values(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find the vendors, products and currencies that appear in at least `min_percent` percent of the feed's rows.

    Map-side aggregation reduces the counts to one row per value, so exact counts cost no more than a sketch.
    """
    landing_df = read_table(spark, data_dir, "sales_landing")
    return (
        value_counts(landing_df, ["vendor_id", "product_id", "sale_currency"])
        .withColumn("total_rows", landing_df.agg(count("*")).scalar())
        .filter(
            isnotnull("value") & (100 * col("rows") >= min_percent * col("total_rows"))
        )
        .withColumnRenamed("rows", "estimated_rows")
    )
