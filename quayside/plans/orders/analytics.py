"""Sales analytics on validated, deduplicated order lines."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    first,
    months_between,
    trunc,
)

from quayside.operators.cooccurrence import find_frequent_pairs
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import running_total, with_running_aggregates
from quayside.plans.orders.staging import MONEY_TOTAL_TYPE, read_deduplicated_lines
from quayside.sources.scratch import materialize


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, category and city. `rolled_up` is the grouping ID, one bit per dimension."""
    dimensions = ["order_month", "category", "city"]
    lines = read_deduplicated_lines(
        spark,
        data_dir,
        "order_date",
        "category",
        "city",
        "customer_no",
        "quantity",
        "amount",
    )
    lines = materialize(
        lines.withColumn("order_month", trunc("order_date", "month")).drop(
            "order_date", "line_id"
        )
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")

    # The cube expands each row into eight, so pre-aggregate or deduplicate the input for each measure.
    sums = (
        lines.groupBy(dimensions)
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("revenue"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id,
            *(F.sum(name).alias(name) for name in ("line_count", "units", "revenue")),
        )
    )
    distinct_counts = (
        lines.select(*dimensions, key)
        .distinct()
        .cube(*dimensions)
        .agg(grouping_id, count_distinct(key).alias(name))
        for name, key in {
            "order_count": "order_no",
            "customer_count": "customer_no",
        }.items()
    )
    measures = ("line_count", "order_count", "customer_count", "units", "revenue")
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            distinct_counts,
            sums,
        )
        .groupBy("rolled_up", *dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def customer_scores(
    spark: SparkSession, data_dir: str, num_quantiles: int = 5
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to `num_quantiles` for each customer.

    Each score is a quantile bucket based on the fraction of customers ranked strictly lower, so ties score equally.
    """
    totals = materialize(
        read_deduplicated_lines(spark, data_dir, "order_date", "customer_no", "amount")
        .groupBy("customer_no")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_no").alias("order_count"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )
    customer_count, as_of_date = (
        totals.agg(expr).scalar() for expr in (count("*"), F.max("last_order_date"))
    )
    recency = datediff(as_of_date, "last_order_date").alias("recency_days")
    scored = customer_metrics = materialize(
        totals.select("customer_no", recency, "order_count", "revenue")
    )
    rfm_metrics = {
        "recency": -col("recency_days"),
        "frequency": col("order_count"),
        "monetary": col("revenue"),
    }
    for name, metric in rfm_metrics.items():
        # Rank only distinct values, regardless of how many customers share each one.
        value_counts = customer_metrics.groupBy(metric.alias("merit")).count()
        ranked = with_running_aggregates(
            value_counts, [], ["merit"], up_to=running_total("count")
        )
        score = 1 + call_function(
            "div", num_quantiles * (col("up_to") - col("count")), customer_count
        )
        score_lookup = ranked.select("merit", score.cast("int").alias(f"{name}_score"))
        scored = lookup_join(
            scored.withColumn("merit", metric), score_lookup, ["merit"], "inner"
        ).drop("merit")
    return scored


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    monthly_revenue = (
        read_deduplicated_lines(spark, data_dir, "order_date", "customer_no", "amount")
        .groupBy("customer_no", trunc("order_date", "month").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
    )
    # In both windows, a partition has at most one row per calendar month, regardless of customer or cohort size.
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return (
        monthly_revenue.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_no"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
        .select(
            "cohort_month",
            "month_offset",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with confidence and lift."""
    lines = read_deduplicated_lines(spark, data_dir, "product_no")
    baskets = materialize(
        lines.select("order_no", "product_no").distinct().toDF("group", "item")
    )
    item_counts = baskets.groupBy("item").count()
    pairs = find_frequent_pairs(baskets, min_baskets).toDF(
        "product_a", "product_b", "together"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
            "inner",
        )
    confidence = col("together") / col("orders_a")
    basket_count = baskets.agg(count_distinct("group")).scalar()
    return pairs.withColumns(
        {"confidence": confidence, "lift": confidence * basket_count / col("orders_b")}
    )
