"""Sales enrichment: pricing, USD conversion and vendor details."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, try_divide

from quayside.operators.asof import join_as_of
from quayside.operators.dedup import deduplicate_by_max
from quayside.plans.retail.layout import REPORT_SCHEMA
from quayside.sources.schema_text import schema_from_text
from quayside.sources.tables import read_table


class MasterTables(NamedTuple):
    """Master data from head office: product prices, exchange rates and vendors."""

    products: DataFrame
    rates: DataFrame
    vendors: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> MasterTables:
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("product_master", "usd_rates", "vendor_master")
            )
        )


def list_amount() -> Column:
    """Return the sale amount at list price."""
    return col("quantity_sold") * col("product_price")


def with_amounts(priced_sales: DataFrame, keep_landed_amounts: bool) -> DataFrame:
    """Add the sale-currency and USD amounts to sales already joined to their price and exchange rate."""
    amount = (
        coalesce("sale_amount", list_amount()) if keep_landed_amounts else list_amount()
    )
    amount_columns = {
        "sale_amount_currency": amount,
        "sale_amount_usd": try_divide(amount, "exchange_value"),
    }
    return priced_sales.withColumns(amount_columns)


def report_rows(enriched_sales: DataFrame) -> DataFrame:
    """Select the report columns from sales enriched with amounts, product and vendor details."""
    return enriched_sales.select(schema_from_text(REPORT_SCHEMA).names)


def enrich(
    sales: DataFrame, masters: MasterTables, keep_landed_amounts: bool = False
) -> DataFrame:
    """Build the daily report by joining each sale to every matching product, rate and vendor row.

    The joins ignore effective dates. Unmatched sales are dropped and duplicate master rows cause
    fan-out; `checks.find_join_exceptions` lists both. Spark broadcasts a master table if it is small
    enough and otherwise splits skewed vendor and product partitions. Rates are joined last to
    avoid shuffling a sale once for every historical rate of its currency.
    """
    joined_sales = (
        sales.join(masters.products, "product_id")
        .join(masters.vendors, "vendor_id")
        .join(
            masters.rates.withColumnRenamed("currency_symbol", "sale_currency"),
            "sale_currency",
        )
    )
    return report_rows(with_amounts(joined_sales, keep_landed_amounts))


def get_price_history(products: DataFrame) -> DataFrame:
    """Return the price list rows with a non-null price."""
    return products.filter(isnotnull("product_price")).select(
        "product_id", "product_updated_date", "product_price", "product_price_currency"
    )


def get_latest_prices(products: DataFrame) -> DataFrame:
    """Return each product's latest price, breaking date ties by the highest price."""
    return deduplicate_by_max(
        get_price_history(products), ["product_id"], ["product_updated_date"]
    )


def get_rate_history(rates: DataFrame, currency_column: str) -> DataFrame:
    """Return the positive rates, which are safe to divide by, with the currency code in `currency_column`."""
    return rates.filter(col("exchange_value") > 0).select(
        col("currency_symbol").alias(currency_column), "exchange_date", "exchange_value"
    )


def with_rate_as_of_sale_date(
    sales: DataFrame, rates: DataFrame, currency_column: str
) -> DataFrame:
    """Add the `exchange_value` for `currency_column` as of each sale's date."""
    return join_as_of(
        sales,
        get_rate_history(rates, currency_column),
        currency_column,
        "sale_date",
        "exchange_date",
    )


def reprice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each raw sale using the product's price and its currency's exchange rate as of the sale date."""
    sales = (
        read_table(spark, data_dir, "sales_landing")
        .filter(isnotnull("quantity_sold"))
        .select("line_id", "sale_id", "product_id", "quantity_sold", "sale_date")
    )
    prices = get_price_history(read_table(spark, data_dir, "product_master"))
    priced_sales = join_as_of(
        sales, prices, "product_id", "sale_date", "product_updated_date"
    )
    return with_rate_as_of_sale_date(
        priced_sales, read_table(spark, data_dir, "usd_rates"), "product_price_currency"
    ).select(
        "line_id",
        "sale_id",
        "product_id",
        col("product_price").alias("unit_price"),
        col("product_price_currency").alias("price_currency"),
        "exchange_value",
        (list_amount() / col("exchange_value")).alias("list_amount_usd"),
    )
