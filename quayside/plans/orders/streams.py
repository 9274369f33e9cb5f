"""Load order files incrementally with Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.partitions import id_block
from quayside.plans.orders.staging import (
    MONEY_TOTAL_TYPE,
    ORDER_LINE_KEY,
    get_valid_lines,
    get_rejected_lines,
    stage,
    winners,
)
from quayside.session import run_concurrently
from quayside.sources.scratch import materialize, new_scratch_path
from quayside.sources.tables import read_text_table
from quayside.streaming.job import StreamJob
from quayside.streaming.runner import for_each_batch


class OrderTotals(StreamJob):
    """Streaming job that upserts order lines into the fact table and updates totals for the affected orders.

    Totals are recomputed from each order's fact rows, so corrections replace earlier values and
    duplicates are not double-counted, regardless of arrival order.
    """

    feed_schema = "line_id bigint, file_name string, line string"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.quarantine = self.table("quarantine")
        self.facts = self.table(
            "order_lines", key=ORDER_LINE_KEY, partition_by=id_block("order_no")
        )
        self.totals = self.table("totals", key=["order_no"])

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(stream, self._merge, self.checkpoint, interval)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _merge(self, lines: DataFrame, batch_label: str) -> None:
        staged = materialize(stage(lines))
        run_concurrently(
            self.spark,
            lambda: self.quarantine.add(get_rejected_lines(staged), batch_label),
            lambda: self.facts.merge(get_valid_lines(staged), winners, batch_label),
        )
        self.totals.add(
            _aggregate_order_totals(
                self.facts.rows_for(get_valid_lines(staged).select("order_no"))
            ),
            batch_label,
        )


def _aggregate_order_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order_no").agg(
        F.min("order_date").alias("order_date"),
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount"),
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order files as a stream, including duplicates and corrections, and return the final totals per order."""
    job = OrderTotals(spark, new_scratch_path(spark, "order-totals"))
    return job.replay(read_text_table(spark, data_dir, "order_file_lines"), "line_id")
