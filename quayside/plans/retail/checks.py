"""Data quality checks on the raw sales feed, to catch issues before they distort the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    trim,
    upper,
    when,
    zeroifnull,
)

from quayside.functions.columns import finite_or_null
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import running_total, with_running_aggregates
from quayside.operators.validation import profile_columns, value_counts
from quayside.plans.retail.enrichment import (
    MasterTables,
    get_latest_prices,
    list_amount,
)
from quayside.plans.retail.layout import SALE_COLUMNS, SALE_HOLD
from quayside.sources.delimited import nullify_empty_strings
from quayside.sources.tables import read_table


def profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct values, rows with the most frequent value and padded strings, per dump and column."""
    return profile_columns(
        read_table(spark, data_dir, "sales_landing"), SALE_COLUMNS, by=["dump_date"]
    )


def _read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_empty_strings(read_table(spark, data_dir, "sales_landing")).filter(
        SALE_HOLD.reason().isNull()
    )


def _count_master_rows_by_key(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Map each sales foreign key column to its master table's row count (`master_rows`) per key `value`."""
    products, rates, vendors = MasterTables.from_tables(spark, data_dir)
    master_keys = {
        "product_id": products.select("product_id"),
        "sale_currency": rates.select("currency_symbol"),
        "vendor_id": vendors.select("vendor_id"),
    }
    return {
        column: nullify_empty_strings(df.toDF("value"))
        .groupBy("value")
        .agg(count("*").alias("master_rows"))
        for column, df in master_keys.items()
    }


def find_join_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales that the daily report's joins drop or duplicate, with match counts per master table."""
    sales = _read_valid_sales(spark, data_dir).select(
        "line_id", "sale_id", "product_id", "vendor_id", "sale_currency"
    )
    count_columns = {
        "product_id": "product_rows",
        "sale_currency": "rate_rows",
        "vendor_id": "vendor_rows",
    }
    for join_key, counts in _count_master_rows_by_key(spark, data_dir).items():
        count_column = count_columns[join_key]
        sales = lookup_join(
            sales, counts.toDF(join_key, count_column), [join_key]
        ).withColumn(count_column, zeroifnull(count_column))
    return (
        sales.withColumn(
            "report_rows", col("product_rows") * col("rate_rows") * col("vendor_rows")
        )
        .filter(col("report_rows") != 1)
        .withColumn(
            "outcome", when(col("report_rows") == 0, "dropped").otherwise("multiplied")
        )
    )


def find_master_data_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and currencies to fix, each with the number of valid `sales` it drops or duplicates.

    `defect` identifies who owns the fix. Head office owns `repeated` and `unlisted` values. The point
    of sale owns `absent` values and `misspelt` ones, which match only after trimming and uppercasing.
    """
    counts_by_column = _count_master_rows_by_key(spark, data_dir)
    master_counts = reduce(
        DataFrame.union,
        (
            df.withColumn("column_name", lit(name))
            for name, df in counts_by_column.items()
        ),
    )
    sales_counts = value_counts(
        _read_valid_sales(spark, data_dir), list(counts_by_column)
    )
    invalid_keys = (
        lookup_join(sales_counts, master_counts, ["column_name", "value"])
        .fillna(0)
        .filter(col("master_rows") != 1)
    )
    normalized_lookup = master_counts.withColumnsRenamed(
        {"value": "tidied", "master_rows": "tidied_rows"}
    )
    defect = (
        when(isnull("value"), "absent")
        .when(col("master_rows") > 1, "repeated")
        .when(isnotnull("tidied_rows"), "misspelt")
        .otherwise("unlisted")
    )
    return lookup_join(
        invalid_keys.withColumn("tidied", upper(trim("value"))),
        normalized_lookup,
        ["column_name", "tidied"],
    ).select(
        "column_name",
        "value",
        defect.alias("defect"),
        "master_rows",
        col("rows").alias("sales"),
    )


def find_amount_variances(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Return the sales whose amount differs from the list amount in the same currency by more than `tolerance`."""
    products = read_table(spark, data_dir, "product_master").withColumn(
        "product_price", finite_or_null("product_price")
    )
    prices = get_latest_prices(products).withColumnRenamed(
        "product_price_currency", "sale_currency"
    )
    sales = read_table(spark, data_dir, "sales_landing").withColumn(
        "sale_amount", finite_or_null("sale_amount")
    )
    return (
        lookup_join(sales, prices, ["product_id", "sale_currency"], "inner")
        .select(
            "line_id",
            "sale_id",
            "vendor_id",
            "product_id",
            "sale_currency",
            "sale_amount",
            list_amount().alias("list_amount"),
            (col("sale_amount") - list_amount()).alias("difference"),
        )
        .filter(F.abs("difference") > tolerance)
    )


def find_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a quantity more than three interquartile ranges above the product's upper quartile.

    The quartiles are exact, and are computed from a per-product histogram rather than from individual rows.
    """
    sales = (
        read_table(spark, data_dir, "sales_landing")
        .filter(isnotnull("product_id") & (col("quantity_sold") > 0))
        .select("line_id", "sale_id", "product_id", "quantity_sold")
    )
    histogram = with_running_aggregates(
        sales.groupBy("product_id", "quantity_sold").count(),
        ["product_id"],
        ["quantity_sold"],
        up_to=running_total("count"),
        from_here=running_total("count", from_end=True),
    )
    total_count = col("up_to") + col("from_here") - col("count")

    def quartile(n: int) -> Column:
        return F.min(when(4 * col("up_to") >= n * total_count, col("quantity_sold")))

    iqr = greatest(col("q3") - col("q1"), lit(1)).cast("bigint")
    fences = (
        histogram.groupBy("product_id")
        .agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
        .withColumn("upper_fence", col("q3") + 3 * iqr)
    )
    # The upper fence is at least 1 + 3 * 1, so most sales can be filtered out before the join.
    candidates = sales.filter(col("quantity_sold") > 4)
    return lookup_join(candidates, fences, ["product_id"], "inner").filter(
        col("quantity_sold") > col("upper_fence")
    )


def compute_late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business day's cumulative sales count per dump, showing the effect of late-arriving sales."""
    arrivals = (
        read_table(spark, data_dir, "sales_landing")
        .filter(isnotnull("sale_id"))
        .groupBy("sale_id")
        .agg(
            F.min(
                struct("dump_date", "line_id", to_date("sale_date").alias("sale_day"))
            ).alias("first")
        )
        .filter(isnotnull("first.sale_day"))
        .groupBy("first.sale_day", "first.dump_date")
        .agg(count("*").alias("new_sales"))
    )
    sale_day_window = Window.partitionBy("sale_day")
    cumulative_sales = F.sum("new_sales").over(sale_day_window.orderBy("dump_date"))
    return arrivals.select(
        "sale_day",
        "dump_date",
        datediff("dump_date", "sale_day").alias("lag_days"),
        "new_sales",
        cumulative_sales.alias("known_sales"),
        (cumulative_sales / F.sum("new_sales").over(sale_day_window)).alias(
            "known_share"
        ),
    )
