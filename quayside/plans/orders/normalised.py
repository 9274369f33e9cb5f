"""Normalise flat order files into relational staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.functions.aggregates import last_non_null
from quayside.functions.columns import is_true
from quayside.operators.constraints import (
    TableKeys,
    check_constraints,
    summarize_violations,
)
from quayside.plans.orders.staging import (
    ORDER_LINE_KEY,
    get_valid_lines,
    get_rejected_lines,
    stage,
    winners,
)
from quayside.session import run_concurrently
from quayside.sources.folders import join_path
from quayside.sources.scratch import materialize, new_scratch_path
from quayside.sources.tables import read_text_table, write_table

TABLE_KEYS = {
    "customers": TableKeys(["customer_no"]),
    "products": TableKeys(["product_no"]),
    "orders": TableKeys(["order_no"], parents=["customers"]),
    "order_lines": TableKeys(ORDER_LINE_KEY, parents=["orders", "products"]),
}

# Columns repeated on every flat file line, grouped by the table whose primary key should determine them.
DENORMALISED_COLUMNS = {
    "customers": ["customer_name", "city"],
    "products": ["category"],
    "orders": ["customer_no", "order_date"],
}


def normalise(lines: DataFrame) -> dict[str, DataFrame]:
    """Split deduplicated order lines into customers, products, orders and order lines, in third normal form.

    When lines have conflicting values for a column, keep the latest non-null value and set `<column>_disputed`.
    """
    tables = {
        name: lines.groupBy(*TABLE_KEYS[name].primary).agg(
            *(
                last_non_null(column, "order_date", "line_id").alias(column)
                for column in columns
            ),
            *(
                is_true(F.min(column) != F.max(column)).alias(f"{column}_disputed")
                for column in columns
            ),
        )
        for name, columns in DENORMALISED_COLUMNS.items()
    }
    return tables | {
        "order_lines": lines.select(
            *ORDER_LINE_KEY, "product_no", "quantity", "unit_price", "line_id"
        )
    }


def load_staging_database(raw_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the normalised tables and `rejects` to a new directory, then check constraints on the written data.

    Returns one row per constraint. Key constraints hold by construction, so a violation indicates a
    faulty load. Each `one ... per ...` row counts entities with conflicting values in the source files.
    """
    staged = materialize(stage(raw_lines))
    tables = normalise(materialize(winners(get_valid_lines(staged)))) | {
        "rejects": get_rejected_lines(staged)
    }
    write_tasks = (
        partial(write_table, df, join_path(output_dir, name))
        for name, df in tables.items()
    )
    written_tables = dict(
        zip(tables, run_concurrently(raw_lines.sparkSession, *write_tasks))
    )

    report = check_constraints(written_tables, TABLE_KEYS)
    for name, columns in DENORMALISED_COLUMNS.items():
        for column in columns:
            entities = written_tables[name].select(
                lit(1).alias("count"), col(f"{column}_disputed").alias("violates")
            )
            report = report.union(
                summarize_violations(
                    entities,
                    name,
                    f"one {column} per {', '.join(TABLE_KEYS[name].primary)}",
                )
            )
    return report


def staging_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files into a new staging database and return its constraint report."""
    lines = read_text_table(spark, data_dir, "order_file_lines")
    return load_staging_database(lines, new_scratch_path(spark, "staging"))
