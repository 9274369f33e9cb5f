"""A current-state sales table, maintained by upserting partial updates and corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from quayside.functions.aggregates import last_non_null
from quayside.functions.partitions import id_block
from quayside.plans.retail.layout import SALE_COLUMNS, SALE_VALUES
from quayside.sinks.versioned import VersionedTable
from quayside.sources.scratch import materialize, new_scratch_path, scratch_scope
from quayside.sources.tables import collect_distinct_dates, read_table

# Dumps are merged in order, so a stored row must sort before every line of the next dump.
MIN_LINE_ID = -(2**63)


class CurrentSales:
    """One row per sale with the latest non-null value of each column. Each dump is merged in one commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, key=["sale_id"], partition_by=id_block("sale_id")
        )

    @scratch_scope()
    def merge_dump(self, lines: DataFrame, day: date) -> None:
        """Merge one dump's numbered lines. Dumps must arrive in date order; already merged dumps are skipped."""
        merged_labels = self.table.labels()
        label = day.isoformat()
        if label not in merged_labels and any(
            merged_label > label for merged_label in merged_labels
        ):
            raise ValueError(
                f"The dump of {day} is older than the last one merged, {max(merged_labels)}"
            )
        updates = lines.filter(isnotnull("sale_id")).select(
            *SALE_COLUMNS,
            lit(day).alias("first_dump_date"),
            lit(day).alias("last_dump_date"),
            lit(1).cast("bigint").alias("landed_rows"),
            "line_id",
        )
        self.table.merge(updates, _merge_sale_states, label)

    def read(self) -> DataFrame:
        """Return each sale's state as of the last merged dump."""
        return self.table.read().drop("line_id")


def _merge_sale_states(states: DataFrame) -> DataFrame:
    return states.groupBy("sale_id").agg(
        *(last_non_null(name, "line_id").alias(name) for name in SALE_VALUES),
        F.min("first_dump_date").alias("first_dump_date"),
        F.max("last_dump_date").alias("last_dump_date"),
        F.sum("landed_rows").alias("landed_rows"),
        lit(MIN_LINE_ID).alias("line_id"),
    )


def upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all dumps in order, and return each sale's final state."""
    raw_sales = materialize(read_table(spark, data_dir, "sales_landing"), "dump_date")
    current_sales = CurrentSales(spark, new_scratch_path(spark, "current-sales"))
    for day in collect_distinct_dates(raw_sales, "dump_date") or [date.today()]:
        current_sales.merge_dump(raw_sales.filter(col("dump_date") == day), day)
    return current_sales.read()
