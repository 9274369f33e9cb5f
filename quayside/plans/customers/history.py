"""Data quality checks, history rebuild and point-in-time joins for the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    greatest,
    isnull,
    lit,
    to_date,
)

from quayside.functions.columns import all_of, is_true, all_not_null
from quayside.operators.asof import join_period
from quayside.operators.dedup import deduplicate_by_max
from quayside.operators.history import build_versions, find_period_issues
from quayside.operators.joins import lookup_join
from quayside.operators.scd2 import is_current
from quayside.operators.scd2_merge import (
    OPEN_END_DATE,
    flag_key_conflicts,
    compute_merge_changes,
)
from quayside.operators.validation import triggered_checks
from quayside.plans.customers.merge import CUSTOMERS
from quayside.plans.opportunities.dimension import OPPORTUNITIES
from quayside.sinks.versioned import VersionedTable
from quayside.sources.scratch import materialize, new_scratch_path
from quayside.sources.tables import read_table


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows that a merge would skip or ignore, or that would corrupt history, one row per `issue`."""
    source = read_table(spark, data_dir, "customer_source")
    distinct_rows = source.groupBy(source.columns).agg(count("*").alias("copies"))
    prior_loads_window = (
        Window.partitionBy("id")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    load_stats = (
        distinct_rows.groupBy("id", "load_date")
        .agg(count("*").alias("variants"), F.max("start_date").alias("loaded_start"))
        .withColumn("loaded_start", F.max("loaded_start").over(prior_loads_window))
    )
    target_stats = (
        read_table(spark, data_dir, "customer_target")
        .groupBy("id")
        .agg(
            bool_or(is_true(is_current())).alias("is_open"),
            F.max("start_date").alias("stored_start"),
        )
    )
    issues = triggered_checks(
        {
            "null_id": isnull("id"),
            "null_start": isnull("start_date"),
            "repeat": col("copies") > 1,
            "conflict": col("variants") > 1,
            "closed_id": ~col("is_open"),
            "backdated": col("start_date") < greatest("stored_start", "loaded_start"),
        }
    )
    enriched = lookup_join(
        distinct_rows, load_stats.join(target_stats, "id", "left"), ["id", "load_date"]
    )
    return enriched.select(*distinct_rows.columns, explode(issues).alias("issue"))


def interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and empty periods in the target dimension's validity intervals."""
    return find_period_issues(
        read_table(spark, data_dir, "customer_target"), "id", "start_date", "end_date"
    )


def _union_dated_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    shared_cols = ["id", "start_date", *CUSTOMERS.tracked]
    combined = source.select(*shared_cols, "load_date").unionByName(
        target.select(shared_cols), allowMissingColumns=True
    )
    return combined.filter(all_not_null(["id", "start_date"]))


def rebuild_dimension(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rebuild the dimension in effective-date order so that backdated changes are sequenced correctly.

    Rows with the same id and start date are deduplicated to the latest load; target rows rank as the oldest.
    """
    deduplicated = deduplicate_by_max(
        _union_dated_rows(source, target), ["id", "start_date"], ["load_date"]
    )
    return (
        build_versions(
            deduplicated.drop("load_date"), ["id"], "start_date", CUSTOMERS.tracked
        )
        .withColumns(
            {
                "hash_value": CUSTOMERS.hash(),
                "end_date": coalesce("valid_to", lit(OPEN_END_DATE)),
            }
        )
        .select(target.columns)
    )


def rebuilt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the target dimension with its rebuilt history in one atomic commit."""
    target = VersionedTable(spark, new_scratch_path(spark, "customers"))
    target.overwrite(read_table(spark, data_dir, "customer_target"))
    target.overwrite(
        rebuild_dimension(read_table(spark, data_dir, "customer_source"), target.read())
    )
    return target.read()


def stale_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that a merge would leave with stale values, alongside their latest effective values.

    A merge makes the last row loaded current, even if an existing change has a later effective date.
    """
    source, target = (
        read_table(spark, data_dir, name)
        for name in ("customer_source", "customer_target")
    )
    valid_rows = (
        flag_key_conflicts(source, ["id", "load_date"])
        .filter(~col("has_rivals"))
        .drop("has_rivals")
    )
    value_cols = ["start_date", *CUSTOMERS.tracked]
    inserted = (
        compute_merge_changes(materialize(valid_rows), target, CUSTOMERS)
        .filter(is_current())
        .select("id", "load_date", *value_cols)
    )
    latest_effective = deduplicate_by_max(
        _union_dated_rows(source, target), ["id"], ["start_date", "load_date"]
    ).select("id", *(col(name).alias(f"latest_{name}") for name in value_cols))
    matches_latest = all_of(
        equal_null(name, f"latest_{name}") for name in CUSTOMERS.tracked
    )
    merged = deduplicate_by_max(inserted, ["id"], ["load_date"])
    return merged.join(latest_effective, "id").filter(
        (col("start_date") < col("latest_start_date")) & ~matches_latest
    )


def customers_of_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each opportunity version to its customer's job and address as of the version's insert date."""
    opportunity_cols = [*OPPORTUNITIES.keys, "version", "inserted_timestamp"]
    opportunities = read_table(spark, data_dir, "oppty_target").select(
        *opportunity_cols,
        col("othr_party_site_instnc_id").alias("party"),
        to_date("inserted_timestamp").alias("day"),
    )
    customers = (
        read_table(spark, data_dir, "customer_target")
        .withColumn("party", col("id").cast("string"))
        .withColumnsRenamed({"id": "customer_id", "version": "customer_version"})
    )
    customer_cols = ["customer_id", "customer_version", "job", "address"]
    joined = join_period(
        opportunities,
        customers,
        "party",
        "day",
        "start_date",
        "end_date",
        customer_cols,
    )
    return joined.select(*opportunity_cols, *customer_cols)
