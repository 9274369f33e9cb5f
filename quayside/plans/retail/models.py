"""Quantity imputation for held sales and demand forecasting for the next daily dump."""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from quayside.functions.aggregates import sum_or_zero
from quayside.functions.columns import finite_or_null
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import materialize
from quayside.sources.tables import collect_distinct_dates, read_table


def _positive_or_null(column: Column) -> Column:
    return when(finite_or_null(column) > 0, column)


def estimate_quantities(training_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Add `estimated_quantity` to `sales_df`, fitted on `training_df`, whose quantities must be positive.

    The estimate is the sale amount divided by the unit price inferred from POS data for that product
    and currency. If either is missing, fall back to the product's mean quantity, then to the global
    mean. Geometric means keep bulk orders from dominating.
    """
    stats_df = materialize(
        training_df.groupBy("product_id", "sale_currency").agg(
            exp(
                avg(log(_positive_or_null(col("sale_amount") / col("quantity_sold"))))
            ).alias("unit_price"),
            F.sum(log("quantity_sold")).alias("log_quantities"),
            count("*").alias("sales"),
        )
    )
    geomean_quantity = exp(F.sum("log_quantities") / F.sum("sales")).alias(
        "usual_quantity"
    )
    means_df = stats_df.groupBy("product_id").agg(geomean_quantity)
    implied_quantity = _positive_or_null(try_divide("sale_amount", "unit_price"))
    estimate = rint(
        coalesce(
            implied_quantity, "usual_quantity", stats_df.agg(geomean_quantity).scalar()
        )
    )
    joined_df = lookup_join(
        lookup_join(sales_df, stats_df, ["product_id", "sale_currency"]),
        means_df,
        ["product_id"],
    )
    return joined_df.select(
        *sales_df.columns, greatest(estimate, lit(1.0)).alias("estimated_quantity")
    )


def quantity_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all missing quantities, plus the latest dump's positive quantities as a held-out test set."""
    landing_df = read_table(spark, data_dir, "sales_landing")
    (latest_date,) = landing_df.agg(F.max("dump_date")).first()
    is_latest_dump = col("dump_date") == lit(latest_date)
    has_positive_quantity = col("quantity_sold") > 0
    role = when(isnull("quantity_sold"), "missing").when(
        is_latest_dump & has_positive_quantity, "test"
    )
    scoring_df = landing_df.withColumn("role", role).filter(isnotnull("role"))
    return estimate_quantities(
        landing_df.filter(~is_latest_dump & has_positive_quantity), scoring_df
    ).select("line_id", "role", "quantity_sold", "estimated_quantity")


def forecast_units(history_df: DataFrame, forecast_date: date) -> DataFrame:
    """Compute each vendor's `forecast_units` for `forecast_date` from its historical `units` per `dump_date`.

    A vendor's daily volume is noisy, but its share of the total is stable and the total has weekly
    seasonality. The forecast is that share multiplied by the mean total for the same weekday.
    """
    volumes = dict(history_df.groupBy("dump_date").agg(F.sum("units")).collect())
    weekday_volumes = [
        units
        for dump_date, units in volumes.items()
        if dump_date.weekday() == forecast_date.weekday()
    ]
    scale_factor = (
        fmean(weekday_volumes or volumes.values()) / sum(volumes.values())
        if volumes
        else 0.0
    )
    return history_df.groupBy("vendor_id").agg(
        (F.sum("units") * scale_factor).alias("forecast_units")
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each vendor's units in the latest dump from earlier dumps, and return them with the actuals."""
    landing_df = read_table(spark, data_dir, "sales_landing")
    previous_date, latest_date = [
        None,
        None,
        *collect_distinct_dates(landing_df, "dump_date"),
    ][-2:]
    daily_df = materialize(
        landing_df.filter(isnotnull("vendor_id") & (col("quantity_sold") > 0))
        .groupBy("vendor_id", "dump_date")
        .agg(F.sum("quantity_sold").alias("units"))
    )

    def sum_units_on(dump_date: date | None) -> Column:
        return sum_or_zero(when(col("dump_date") == lit(dump_date), col("units")))

    actuals_df = daily_df.groupBy("vendor_id").agg(
        sum_units_on(previous_date).alias("previous_units"),
        sum_units_on(latest_date).alias("actual_units"),
    )
    return actuals_df.join(
        forecast_units(
            daily_df.filter(col("dump_date") < lit(latest_date)), latest_date
        ),
        "vendor_id",
    )
