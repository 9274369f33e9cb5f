"""Structured Streaming jobs for the point-of-sale feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.aggregates import last_non_null, sum_or_zero
from quayside.functions.columns import is_true, all_not_null
from quayside.functions.dates import start_of_hour
from quayside.functions.partitions import id_block
from quayside.operators.dedup import deduplicate_by_max
from quayside.operators.joins import lookup_join
from quayside.plans.retail.enrichment import (
    get_latest_prices,
    list_amount,
    get_rate_history,
)
from quayside.plans.retail.holds import released_date
from quayside.plans.retail.layout import SALE_COLUMNS, SALE_VALUES
from quayside.sources.scratch import (
    materialize,
    new_scratch_path,
    materialize_unless_small,
)
from quayside.sources.tables import read_table
from quayside.streaming.dedup import append_new_rows
from quayside.streaming.job import StreamJob
from quayside.streaming.runner import for_each_batch

LINE_SCHEMA = (
    "line_id bigint, sale_id string, product_id string, quantity_sold int, vendor_id string, "
    "sale_date timestamp_ntz, sale_amount double, sale_currency string, dump_date date"
)
HOURLY_KEY = ["hour_start", "sale_currency"]
HOURLY_MEASURES = ["line_count", "units", "revenue_usd", "unpriced_lines"]


class SaleLineDeduplicator(StreamJob):
    """Appends each distinct sale line once, dropping duplicates no matter how late they arrive."""

    feed_schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lines = self.table("lines", partition_by=to_date("sale_date"))

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            stream_df.select(SALE_COLUMNS), self._append, self.checkpoint, interval
        )

    def result(self) -> DataFrame:
        return self.lines.read()

    def _append(self, batch_df: DataFrame, batch_label: str) -> None:
        append_new_rows(self.lines, batch_df, ["sale_date", "sale_id"], batch_label)


class HourlyRevenue(StreamJob):
    """Maintains units and USD revenue per hour and currency, using the latest prices and rates.

    Each micro-batch is priced and aggregated as a batch query, so adaptive query execution can handle
    product skew. The results are then merged into the stored totals for the affected hours.
    """

    feed_schema = LINE_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, rates: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.hours = self.table("hours", key=HOURLY_KEY)
        # Materialize once so that every batch uses the same master data and Spark has size statistics.
        self._prices = materialize(
            get_latest_prices(products).select("product_id", "product_price")
        )
        valid_rates_df = get_rate_history(rates, "sale_currency")
        self._rates = materialize(
            deduplicate_by_max(valid_rates_df, ["sale_currency"], ["exchange_date"])
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        sales_df = stream_df.filter(
            all_not_null(["quantity_sold", "vendor_id", "sale_date"])
        ).select(
            start_of_hour("sale_date").alias("hour_start"),
            "sale_currency",
            "product_id",
            "quantity_sold",
        )
        return for_each_batch(sales_df, self._merge, self.checkpoint, interval)

    def result(self) -> DataFrame:
        return self.hours.read()

    def _merge(self, batch_df: DataFrame, batch_label: str) -> None:
        priced_df = lookup_join(
            lookup_join(batch_df, self._prices, ["product_id"]),
            self._rates,
            ["sale_currency"],
        )
        revenue = list_amount() / col("exchange_value")
        measures_df = priced_df.select(
            *HOURLY_KEY,
            lit(1).alias("line_count"),
            col("quantity_sold").alias("units"),
            revenue.alias("revenue_usd"),
            revenue.isNull().cast("int").alias("unpriced_lines"),
        )
        self.hours.merge(
            materialize(_aggregate_hourly_measures(measures_df)),
            _aggregate_hourly_measures,
            batch_label,
        )


def _aggregate_hourly_measures(parts: DataFrame) -> DataFrame:
    return parts.groupBy(HOURLY_KEY).agg(
        *(sum_or_zero(name).alias(name) for name in HOURLY_MEASURES)
    )


class HoldAndRelease(StreamJob):
    """Holds incomplete sales and appends each sale once, on the day it becomes complete.

    Assumes that dumps arrive whole and in order. The hold table has one merged row per pending sale.
    """

    feed_schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.released = self.table("released", partition_by=id_block("sale_id"))
        self.held = self.table("held")

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        lines_df = stream_df.filter(isnotnull("sale_id")).select(
            *SALE_COLUMNS, "dump_date", "line_id"
        )
        return for_each_batch(lines_df, self._release, self.checkpoint, interval)

    def result(self) -> DataFrame:
        return self.released.read()

    def _release(self, lines_df: DataFrame, batch_label: str) -> None:
        if self.held.exists():
            lines_df = lines_df.unionByName(self.held.read())
        sales_df = _merge_lines_until_release(lines_df)
        # Releases are committed first. If the job stops before the hold table is committed, the replayed
        # batch excludes them with this anti join and produces the same hold table.
        if self.released.exists():
            sales_df = sales_df.join(
                self.released.rows_for(lines_df.select("sale_id")),
                "sale_id",
                "left_anti",
            )
        sales_df = materialize(sales_df)
        is_released = isnotnull("released_date")
        days_held = datediff("released_date", "dump_date").alias("days_held")
        self.released.add(
            sales_df.filter(is_released).select(
                *SALE_COLUMNS, "released_date", days_held
            ),
            batch_label,
        )
        self.held.overwrite(
            sales_df.filter(~is_released).drop("released_date"), batch_label
        )


def _merge_lines_until_release(lines_df: DataFrame) -> DataFrame:
    """Return one row per sale with its earliest `dump_date` and latest non-null values up to `released_date`."""
    cutoffs_df = (
        lines_df.groupBy("sale_id")
        .agg(released_date(), F.max("dump_date").alias("last_date"))
        .filter(col("released_date") < col("last_date"))
        .select("sale_id", col("released_date").alias("cutoff"))
    )
    return (
        lookup_join(lines_df, materialize_unless_small(cutoffs_df), ["sale_id"])
        .filter(~is_true(col("dump_date") > col("cutoff")))
        .groupBy("sale_id")
        .agg(
            *(
                last_non_null(name, "dump_date", "line_id").alias(name)
                for name in SALE_VALUES
            ),
            F.min("dump_date").alias("dump_date"),
            F.min("line_id").alias("line_id"),
            released_date(),
        )
    )


def deduplicate_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return the distinct sale lines."""
    job = SaleLineDeduplicator(spark, new_scratch_path(spark, "distinct-lines"))
    return job.replay(read_table(spark, data_dir, "sales_landing"), "dump_date")


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return units and USD revenue per hour and currency."""
    masters = (
        read_table(spark, data_dir, name) for name in ("product_master", "usd_rates")
    )
    job = HourlyRevenue(spark, new_scratch_path(spark, "hourly-revenue"), *masters)
    return job.replay(read_table(spark, data_dir, "sales_landing"), "dump_date")


def released_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed as a stream and return each complete sale as of its release date."""
    job = HoldAndRelease(spark, new_scratch_path(spark, "hold-and-release"))
    return job.replay(read_table(spark, data_dir, "sales_landing"), "dump_date")
