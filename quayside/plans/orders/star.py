"""Load a star schema from separate extracts of orders, lines, customers, parts and suppliers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from quayside.operators.dedup import deduplicate_by_min
from quayside.operators.validation import first_failed_rule
from quayside.session import run_concurrently
from quayside.sources.folders import join_path
from quayside.sources.scratch import new_scratch_path, materialize_unless_small
from quayside.sources.tables import read_table, write_table

LINE_KEY = ["l_orderkey", "l_linenumber"]
LINE_PRECEDENCE = [
    "l_shipdate",
    "l_partkey",
    "l_suppkey",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
]

# Each dimension's primary key and the corresponding foreign key in the fact table.
DIMENSIONS = {
    "customer": ("c_custkey", "o_custkey"),
    "part": ("p_partkey", "l_partkey"),
    "supplier": ("s_suppkey", "l_suppkey"),
}


def classify_lines(
    lines: DataFrame, orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate order lines, adding a `copies` count and a `status`: `loaded` or the first failed foreign key check."""
    copy_count = count("*").alias("copies")
    deduplicated = deduplicate_by_min(
        lines.select(*LINE_KEY, *LINE_PRECEDENCE), LINE_KEY, LINE_PRECEDENCE, copy_count
    )
    facts = deduplicated.join(orders, col("l_orderkey") == col("o_orderkey"), "left")
    rules = {"no_order": isnotnull("o_orderkey")}
    for name, (primary_key, foreign_key) in DIMENSIONS.items():
        # There are far fewer orphan keys than dimension rows, so joining to them rarely shuffles the fact table.
        referenced_keys = (
            (orders if foreign_key in orders.columns else lines)
            .select(foreign_key)
            .distinct()
        )
        orphan_keys = referenced_keys.join(
            dimensions[name], col(foreign_key) == col(primary_key), "left_anti"
        )
        facts = facts.join(
            materialize_unless_small(
                orphan_keys.withColumn(f"lacks_{name}", lit(True))
            ),
            foreign_key,
            "left",
        )
        rules[f"no_{name}"] = isnotnull(foreign_key) & isnull(f"lacks_{name}")
    return facts.select(
        *LINE_KEY,
        "o_custkey",
        "l_partkey",
        "l_suppkey",
        to_date("o_orderdate").alias("order_date"),
        "l_quantity",
        (col("l_extendedprice") * (1 - col("l_discount"))).alias("net_amount"),
        "copies",
        coalesce(first_failed_rule(rules), lit("loaded")).alias("status"),
    )


def load_star(
    lines: DataFrame,
    orders: DataFrame,
    dimensions: Mapping[str, DataFrame],
    output_dir: str,
) -> DataFrame:
    """Write the dimensions, `lines/table=facts` and `lines/table=quarantine` to a new directory.

    A single partitioned write routes facts and orphan rows to their tables. Returns both, read back from storage.
    """
    target_table = when(col("status") == "loaded", "facts").otherwise("quarantine")
    routed_lines = classify_lines(lines, orders, dimensions).withColumn(
        "table", target_table
    )
    written_lines, *_ = run_concurrently(
        lines.sparkSession,
        partial(write_table, routed_lines, join_path(output_dir, "lines"), "table"),
        *(
            partial(write_table, df, join_path(output_dir, name))
            for name, df in dimensions.items()
        ),
    )
    return written_lines.drop("table")


def build_star_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts in `data_dir` into a new star schema and return each order line with its load status."""
    lines = read_table(spark, data_dir, "lineitem")
    orders = read_table(spark, data_dir, "orders")
    dimensions = {name: read_table(spark, data_dir, name) for name in DIMENSIONS}
    return load_star(lines, orders, dimensions, new_scratch_path(spark, "star"))
