"""Reports on held sales: outstanding records, aging and daily movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    desc,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from quayside.functions.aggregates import sum_or_zero
from quayside.functions.columns import all_not_null
from quayside.operators.hold import refine
from quayside.operators.joins import null_safe_join, lookup_join
from quayside.operators.validation import first_failed_rule
from quayside.plans.retail.layout import SALE_COLUMNS, SALE_HOLD
from quayside.sources.delimited import nullify_empty_strings
from quayside.sources.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_unless_small,
)
from quayside.sources.tables import read_table

# Ledger columns that count a sale's rows with a missing quantity, a missing vendor, and both missing.
_MISSING_VALUE_COUNTERS = ("no_quantity", "no_vendor", "neither")


def _first_non_null_date(column_name: str) -> Column:
    return F.min(when(isnotnull(column_name), col("dump_date")))


def released_date() -> Column:
    """Aggregate a sale's lines to the first dump date by which all required values have arrived."""
    first_seen_dates = [_first_non_null_date(name) for name in SALE_HOLD.reasons]
    return when(all_not_null(first_seen_dates), greatest(*first_seen_dates)).alias(
        "released_date"
    )


def hold_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each incomplete sale was held for a missing quantity or vendor, and which are still held."""
    raw_sales = read_table(spark, data_dir, "sales_landing")
    held_date = F.min("dump_date")
    reason = first_failed_rule(
        {
            reason: _first_non_null_date(name) == held_date
            for name, reason in SALE_HOLD.reasons.items()
        }
    )
    end_date = coalesce("released_date", raw_sales.agg(F.max("dump_date")).scalar())
    return (
        raw_sales.filter(isnotnull("sale_id"))
        .groupBy("sale_id")
        .agg(held_date.alias("held_date"), released_date(), reason.alias("hold_reason"))
        .filter(isnotnull("hold_reason"))
        .withColumn("days_held", datediff(end_date, "held_date"))
    )


def _filter_sales_with_incomplete_lines(raw_sales: DataFrame) -> DataFrame:
    """Return all lines of sales with at least one incomplete line. No other sale is ever held."""
    incomplete_ids = (
        raw_sales.filter(SALE_HOLD.reason().isNotNull()).select("sale_id").distinct()
    )
    return null_safe_join(
        raw_sales, materialize_unless_small(incomplete_ids), ["sale_id"], "left_semi"
    )


def lossless_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows still held after the last dump, assuming null sale ids never reset the hold.

    Sales are then independent, and a dump in which all of a sale's rows are complete clears its
    hold. So only each sale's trailing run of incomplete dumps is refined, and the n-th dumps of
    all sales are refined together rather than one calendar day at a time.
    """
    raw_sales = nullify_empty_strings(read_table(spark, data_dir, "sales_landing"))
    candidates = materialize(
        _filter_sales_with_incomplete_lines(raw_sales).select(
            "line_id", "dump_date", *SALE_COLUMNS
        )
    )
    sale_window = Window.partitionBy("sale_id")
    steps = (
        candidates.filter(isnotnull("sale_id"))
        .groupBy("sale_id", "dump_date")
        .agg(bool_and(SALE_HOLD.reason().isNull()).alias("clears"))
        .withColumn(
            "cleared", bool_or("clears").over(sale_window.orderBy(desc("dump_date")))
        )
        .filter(~col("cleared"))
        .select(
            "sale_id",
            "dump_date",
            row_number().over(sale_window.orderBy("dump_date")).alias("step"),
        )
    )
    pending_rows = materialize(
        lookup_join(candidates, steps, ["sale_id", "dump_date"], "inner")
    )
    (last_step,) = pending_rows.agg(zeroifnull(F.max("step"))).first()

    hold = refine(pending_rows.filter(col("step") == 1), None, SALE_HOLD).hold
    checkpoint = RollingCheckpoint()
    for step in range(2, last_step + 1):
        hold = checkpoint.save(
            refine(
                pending_rows.filter(col("step") == step), hold, SALE_HOLD, lossless=True
            ).hold
        )
    return hold.drop("step").unionByName(
        refine(candidates.filter(isnull("sale_id")), None, SALE_HOLD).hold
    )


def build_hold_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for each day's refinement: rows landed, valid, held, carried forward and lost.

    Only counts are needed, so incoming and held rows are never joined. Each sale's dumps are aggregated
    to missing-value counts, which are folded to track its hold state without looping over the days.
    """
    raw_sales = nullify_empty_strings(read_table(spark, data_dir, "sales_landing"))
    no_quantity = isnull("quantity_sold")
    no_vendor = isnull("vendor_id")
    dump_stats = raw_sales.groupBy("dump_date").agg(
        count("*").alias("landed_rows"),
        bool_or(isnull("sale_id")).alias("empties_hold"),
    )
    reset_dates = (
        dump_stats.filter("empties_hold").agg(collect_list("dump_date")).scalar()
    )
    sale_histories = (
        _filter_sales_with_incomplete_lines(raw_sales)
        .groupBy("sale_id", "dump_date")
        .agg(
            count("*").alias("rows"),
            count_if(no_quantity).alias("no_quantity"),
            count_if(no_vendor).alias("no_vendor"),
            count_if(no_quantity & no_vendor).alias("neither"),
        )
        .groupBy("sale_id")
        .agg(
            sort_array(
                collect_list(struct("dump_date", "rows", *_MISSING_VALUE_COUNTERS))
            ).alias("dumps")
        )
        .withColumn("emptying_days", reset_dates)
    )
    held_count = _count_held_rows(col("step"))
    movements = (
        sale_histories.select(
            "sale_id",
            explode(_compute_hold_steps(col("dumps"), col("emptying_days"))).alias(
                "step"
            ),
        )
        .groupBy("step.dump_date")
        .agg(
            F.sum("step.matched").alias("matched_rows"),
            F.sum(col("step.rows") * greatest(col("step.matched") - 1, lit(0))).alias(
                "extra_pairs"
            ),
            F.sum(held_count).alias("newly_held_rows"),
            sum_or_zero(when(isnull("sale_id"), held_count)).alias("held_without_id"),
        )
    )
    return _with_balances(dump_stats.join(movements, "dump_date", "left").fillna(0))


def _count_held_rows(step: Column) -> Column:
    return step["no_quantity"] + step["no_vendor"] - step["neither"]


def _compute_hold_steps(dumps: Column, reset_dates: Column) -> Column:
    """Return one step per dump of a sale, counting the `matched` held rows and the joined rows missing each value."""

    def add_step(acc: Column, dump: Column) -> Column:
        previous_step = try_element_at(acc, lit(-1))
        was_reset = exists(
            reset_dates,
            lambda day: (previous_step["dump_date"] < day) & (day < dump["dump_date"]),
        )
        matches_hold = (
            isnotnull("sale_id") & (_count_held_rows(previous_step) > 0) & ~was_reset
        )
        step = struct(
            dump["dump_date"].alias("dump_date"),
            dump["rows"].alias("rows"),
            when(matches_hold, _count_held_rows(previous_step))
            .otherwise(0)
            .alias("matched"),
            # A joined row is missing a value only if both the incoming and the held row are missing it.
            *(
                (
                    dump[counter]
                    * when(matches_hold, previous_step[counter]).otherwise(1)
                ).alias(counter)
                for counter in _MISSING_VALUE_COUNTERS
            ),
        )
        return concat(acc, array(step))

    count_fields = ", ".join(
        f"{name} bigint" for name in ("rows", "matched", *_MISSING_VALUE_COUNTERS)
    )
    return aggregate(
        dumps, array().cast(f"array<struct<dump_date date, {count_fields}>>"), add_step
    )


def _with_balances(daily_movements: DataFrame) -> DataFrame:
    """Add the hold's opening and closing balances to `daily_movements`, which has one row per dump."""
    date_window = Window.orderBy("dump_date")
    since_reset_window = Window.partitionBy("times_emptied").orderBy("dump_date")
    newly_held_rows = col("newly_held_rows")
    matched_rows = col("matched_rows")
    # Rows with a null id are held for one day only, so exclude them from the running balance.
    net_change = (
        newly_held_rows
        - col("held_without_id")
        - when(col("empties_hold"), 0).otherwise(matched_rows)
    )
    carried_rows = col("closing_rows") - newly_held_rows
    return (
        daily_movements.withColumn(
            "times_emptied", count_if("empties_hold").over(date_window)
        )
        .withColumn(
            "closing_rows",
            F.sum(net_change).over(since_reset_window) + col("held_without_id"),
        )
        .withColumn("opening_rows", lag("closing_rows", default=0).over(date_window))
        .select(
            "dump_date",
            "landed_rows",
            "opening_rows",
            "matched_rows",
            carried_rows.alias("carried_rows"),
            (col("opening_rows") - matched_rows - carried_rows).alias("lost_rows"),
            (col("landed_rows") + col("extra_pairs") - newly_held_rows).alias(
                "valid_rows"
            ),
            "newly_held_rows",
            "closing_rows",
        )
    )
