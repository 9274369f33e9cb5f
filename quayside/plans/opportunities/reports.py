"""Reports on opportunity history and sales territories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    make_ym_interval,
    min_by,
    nullif,
    sequence,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from quayside.functions.aggregates import sum_or_zero
from quayside.functions.columns import is_true, all_not_null
from quayside.functions.dates import MICROS_PER_DAY, epoch_micros
from quayside.operators.dedup import deduplicate_by_max
from quayside.operators.hierarchy import roll_up
from quayside.operators.history import drop_unchanged_rows
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import previous_non_null, with_running_aggregates
from quayside.operators.scd2 import is_current
from quayside.plans.opportunities.dimension import (
    CLOSE_DATE,
    OPPORTUNITY_KEY,
    STATUS,
    VALUE,
)
from quayside.sources.tables import read_table

MONEY_TOTAL_TYPE = "decimal(28,2)"


def month_end_value(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2024, 2, 1),
) -> DataFrame:
    """Return the opportunity count and total value by region and status as of each month end."""
    # A row is active at each month end from the month it was inserted through the month before it was closed.
    start_month = trunc(
        greatest(to_date("inserted_timestamp"), lit(first_month)), "month"
    )
    end_month = trunc(
        least(add_months(to_date("updated_timestamp"), -1), lit(last_month)), "month"
    )
    months = when(
        start_month <= end_month,
        sequence(start_month, end_month, make_ym_interval(months=lit(1))),
    )
    order_cols = ["inserted_timestamp", "version", STATUS, VALUE]
    active_rows = (
        read_table(spark, data_dir, "oppty_target")
        .filter(all_not_null([*OPPORTUNITY_KEY, "inserted_timestamp"]))
        .select(*OPPORTUNITY_KEY, *order_cols, explode(months).alias("month"))
    )
    return (
        deduplicate_by_max(active_rows, [*OPPORTUNITY_KEY, "month"], order_cols)
        .groupBy(last_day("month").alias("month_end"), "geo_nm", STATUS)
        .agg(
            count("*").alias("opportunities"),
            sum_or_zero(VALUE).cast(MONEY_TOTAL_TYPE).alias("value_usd"),
        )
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each status transition, and the mean days spent in the previous status."""
    status_history = (
        read_table(spark, data_dir, "oppty_target")
        .filter(all_not_null([*OPPORTUNITY_KEY, STATUS, "inserted_timestamp"]))
        .select(
            *OPPORTUNITY_KEY,
            epoch_micros("inserted_timestamp").alias("at"),
            col(STATUS).alias("status"),
        )
        .distinct()
    )
    order_cols = ["at", "status"]
    status_changes = drop_unchanged_rows(
        status_history, OPPORTUNITY_KEY, order_cols, ["status"]
    )
    transitions = (
        with_running_aggregates(
            status_changes,
            OPPORTUNITY_KEY,
            order_cols,
            before=previous_non_null(struct(*order_cols)),
        )
        .filter(isnotnull("before"))
        .groupBy(
            col("before.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            avg((col("at") - col("before.at")) / MICROS_PER_DAY).alias("mean_days"),
        )
    )
    outgoing_totals = transitions.groupBy("from_status").agg(
        F.sum("transitions").alias("departures")
    )
    return lookup_join(transitions, outgoing_totals, ["from_status"], "inner").select(
        *transitions.columns, (col("transitions") / col("departures")).alias("share")
    )


def value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's monthly change in open value into opened, revalued, won and lost amounts.

    A won or lost opportunity is deducted at its last open value, and may be reopened later.
    """
    timestamp_col = "inserted_timestamp"
    history = read_table(spark, data_dir, "oppty_target").select(
        *OPPORTUNITY_KEY, timestamp_col, "version", STATUS, VALUE
    )
    versions = deduplicate_by_max(
        history.filter(all_not_null([*OPPORTUNITY_KEY, timestamp_col])),
        [*OPPORTUNITY_KEY, timestamp_col],
        ["version", STATUS],
    )
    open_value = when(~is_true(col(STATUS).isin("Won", "Lost")), zeroifnull(VALUE))
    with_previous = with_running_aggregates(
        versions,
        OPPORTUNITY_KEY,
        [timestamp_col],
        before=previous_non_null(struct(open_value.alias("open_value"))),
    )
    previous_value = col("before.open_value")
    movements = {
        "opened_usd": when(previous_value.isNull(), open_value),
        "revalued_usd": open_value - previous_value,
        "won_usd": when(col(STATUS) == "Won", previous_value),
        "lost_usd": when(col(STATUS) == "Lost", previous_value),
    }
    monthly_totals = with_previous.groupBy(
        "geo_nm", trunc(to_date(timestamp_col), "month").alias("month_start")
    ).agg(
        *(sum_or_zero(movement).alias(name) for name, movement in movements.items()),
        F.sum(zeroifnull(open_value) - zeroifnull(previous_value)).alias("change"),
    )
    # Window partitions are small: each region has one row per calendar month at this point.
    closing_balance = F.sum("change").over(
        Window.partitionBy("geo_nm").orderBy("month_start")
    )
    bridge = {
        "opening_usd": closing_balance - col("change"),
        **{name: col(name) for name in movements},
        "closing_usd": closing_balance,
    }
    amounts = (
        amount.cast("decimal(38,2)").alias(name) for name, amount in bridge.items()
    )
    return monthly_totals.select("geo_nm", "month_start", *amounts)


def close_date_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities whose close date changed, with totals for stale rows still current under previous dates."""
    per_close_date = (
        read_table(spark, data_dir, "oppty_target")
        .filter(
            is_current()
            & all_not_null([*OPPORTUNITY_KEY, CLOSE_DATE, "inserted_timestamp"])
        )
        .groupBy(*OPPORTUNITY_KEY, CLOSE_DATE)
        .agg(
            F.min("inserted_timestamp").alias("first_seen"),
            F.max("inserted_timestamp").alias("last_seen"),
            count("*").alias("rows"),
            sum_or_zero(VALUE).alias("value"),
        )
    )
    latest_close_date = col("latest")[CLOSE_DATE]
    return (
        per_close_date.groupBy(OPPORTUNITY_KEY)
        .agg(
            count("*").alias("close_dates"),
            F.min(struct("first_seen", CLOSE_DATE))[CLOSE_DATE].alias(
                "first_close_date"
            ),
            F.max(struct("last_seen", CLOSE_DATE, "rows", "value")).alias("latest"),
            F.sum("rows").alias("rows"),
            F.sum("value").cast(MONEY_TOTAL_TYPE).alias("value"),
        )
        .filter(col("close_dates") > 1)
        .select(
            *OPPORTUNITY_KEY,
            "close_dates",
            "first_close_date",
            latest_close_date.alias("latest_close_date"),
            datediff(latest_close_date, "first_close_date").alias("slip_days"),
            (col("rows") - col("latest.rows")).alias("stale_rows"),
            (col("value") - col("latest.value"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("stale_value_usd"),
        )
    )


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each territory's root and sum opportunity value over the territory's subtree.

    Source rows can have conflicting parents for a territory, so the most frequent parent is used.
    """
    edges = (
        read_table(spark, data_dir, "oppty_source")
        .groupBy(
            col("sls_tty_id").alias("node"), col("top_prnt_sls_tty_id").alias("parent")
        )
        .agg(count("*").alias("rows"), F.sum(VALUE).alias("value"))
    )
    parents = edges.select(col("parent").alias("node"))
    most_frequent_parent = min_by(
        "parent", when(isnotnull("parent"), struct(-col("rows"), "parent"))
    )
    territories = (
        edges.unionByName(parents, allowMissingColumns=True)
        .filter(isnotnull("node"))
        .groupBy("node")
        .agg(
            most_frequent_parent.alias("parent"),
            sum_or_zero("value").cast("decimal(38,2)").alias("value"),
        )
        .withColumn("parent", nullif("parent", "node"))
    )
    return roll_up(territories).select(
        col("node").alias("territory_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        col("value").cast(MONEY_TOTAL_TYPE).alias("own_value_usd"),
        col("total").alias("tree_value_usd"),
    )
