"""The sales mart (one row per sale, priced according to the business rules) and its reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    to_date,
    unix_date,
    zeroifnull,
)

from quayside.functions.aggregates import last_non_null, sum_or_zero
from quayside.functions.columns import all_not_null
from quayside.operators.dedup import deduplicate_by_max
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import top_k
from quayside.plans.retail.enrichment import (
    MasterTables,
    report_rows,
    with_amounts,
    with_rate_as_of_sale_date,
)
from quayside.plans.retail.layout import SALE_HOLD, SALE_VALUES
from quayside.sources.scratch import new_scratch_path
from quayside.sources.tables import read_table, register_view, write_table

LOCATION_COLUMNS = ["vendor_add_country", "vendor_add_state", "vendor_add_city"]


def merge_and_price_sales(landing_df: DataFrame, masters: MasterTables) -> DataFrame:
    """Merge each sale's lines and price it at the rate as of the sale date, using the POS amount if present."""
    sales_df = (
        landing_df.filter(isnotnull("sale_id"))
        .groupBy("sale_id")
        .agg(*(last_non_null(name, "line_id").alias(name) for name in SALE_VALUES))
        .filter(SALE_HOLD.reason().isNull())
    )
    products_df = deduplicate_by_max(
        masters.products, ["product_id"], ["product_updated_date"]
    )
    sales_with_rates_df = with_rate_as_of_sale_date(
        sales_df, masters.rates, "sale_currency"
    )
    return with_amounts(
        lookup_join(sales_with_rates_df, products_df, ["product_id"]),
        keep_landed_amounts=True,
    )


def with_latest_vendor(df: DataFrame, masters: MasterTables) -> DataFrame:
    """Join each row to its latest vendor record, leaving nulls where there is no match."""
    return lookup_join(
        df,
        deduplicate_by_max(masters.vendors, ["vendor_id"], ["vendor_updated_date"]),
        ["vendor_id"],
    )


def build_mart(landing_df: DataFrame, masters: MasterTables) -> DataFrame:
    """Build one report row per sale. Missing or duplicate master records never drop or duplicate a sale."""
    return report_rows(
        with_latest_vendor(merge_and_price_sales(landing_df, masters), masters)
    )


def publish_mart(
    mart_df: DataFrame, path: str, view_name: str = "sales_mart"
) -> DataFrame:
    """Write the mart to a new path and register it as a SQL view."""
    return register_view(write_table(mart_df, path), view_name)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, MasterTables]:
    return read_table(spark, data_dir, "sales_landing"), MasterTables.from_tables(
        spark, data_dir
    )


def _build_measures() -> list[Column]:
    return [
        F.sum("quantity_sold").alias("units"),
        count("*").alias("sale_count"),
        sum_or_zero("sale_amount_usd").alias("revenue_usd"),
        count_if(isnull("sale_amount_usd")).alias("unpriced_sales"),
    ]


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the mart, then register it as the `sales_mart` view."""
    return publish_mart(
        build_mart(*_read_inputs(spark, data_dir)),
        new_scratch_path(spark, "sales-mart"),
    )


def build_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, units and USD revenue by vendor country, state and city. Level 0 is the grand total."""
    landing_df, masters = _read_inputs(spark, data_dir)
    # Pre-aggregate by vendor to shrink the vendor join and avoid a distinct count.
    totals_df = with_latest_vendor(
        merge_and_price_sales(landing_df, masters)
        .groupBy("vendor_id")
        .agg(*_build_measures()),
        masters,
    )
    # A rollup of empty input has no grand total, so add an all-null row that does not affect the measures.
    padded_df = totals_df.unionByName(spark.range(1).select(), allowMissingColumns=True)
    rollup_df = padded_df.rollup(*LOCATION_COLUMNS).agg(
        (len(LOCATION_COLUMNS) - bit_count(grouping_id())).alias("level"),
        sum_or_zero("sale_count").alias("sale_count"),
        sum_or_zero("units").alias("units"),
        count("vendor_id").alias("vendor_count"),
        sum_or_zero("revenue_usd").alias("revenue_usd"),
        sum_or_zero("unpriced_sales").alias("unpriced_sales"),
    )
    is_total_or_nonempty = (col("level") == 0) | (col("vendor_count") > 0)
    return rollup_df.filter(is_total_or_nonempty).select(
        "level", *rollup_df.drop("level").columns
    )


def get_top_products(
    spark: SparkSession, data_dir: str, limit_per_country: int = 10
) -> DataFrame:
    """Return the top products by units sold for each vendor country."""
    totals_df = (
        build_mart(*_read_inputs(spark, data_dir))
        .filter(all_not_null(["vendor_add_country", "product_id"]))
        .groupBy("vendor_add_country", "product_id", "product_name")
        .agg(*_build_measures())
    )
    return top_k(
        totals_df,
        ["vendor_add_country"],
        [desc("units"), "product_id"],
        limit_per_country,
    ).select(
        "vendor_add_country",
        "rank",
        "product_id",
        "product_name",
        "units",
        "sale_count",
        "revenue_usd",
    )


def vendor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per vendor, excluding returns, with rolling seven-day and running totals."""
    daily_df = (
        merge_and_price_sales(*_read_inputs(spark, data_dir))
        .filter(isnotnull("sale_date") & (col("quantity_sold") > 0))
        .groupBy("vendor_id", to_date("sale_date").alias("sale_day"))
        .agg(*_build_measures())
    )
    # Partition skew is not a concern: each vendor is already aggregated to one row per calendar day.
    vendor_window = Window.partitionBy("vendor_id").orderBy(unix_date("sale_day"))
    previous_day_units = zeroifnull(
        F.sum("units").over(vendor_window.rangeBetween(-1, -1))
    )
    return daily_df.select(
        "vendor_id",
        "sale_day",
        "units",
        "revenue_usd",
        F.sum("revenue_usd")
        .over(vendor_window.rangeBetween(-6, 0))
        .alias("revenue_7d_usd"),
        F.sum("revenue_usd").over(vendor_window).alias("running_revenue_usd"),
        (col("units") - previous_day_units).alias("units_change"),
    )
