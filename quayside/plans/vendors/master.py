"""Address history and duplicate detection for head office vendor master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower

from quayside.functions.columns import all_not_null
from quayside.functions.text import clean
from quayside.operators.dedup import deduplicate_by_max
from quayside.operators.graph import connected_components
from quayside.operators.history import build_versions
from quayside.operators.joins import lookup_join
from quayside.operators.similarity import find_fuzzy_matches
from quayside.sources.tables import read_table

DETAIL_COLUMNS = [
    "vendor_name",
    "vendor_add_street",
    "vendor_add_city",
    "vendor_add_state",
    "vendor_add_country",
    "vendor_add_zip",
]
POSTAL_AREA_KEY = ["vendor_add_country", "vendor_add_zip"]


def build_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension with validity periods from dated vendor master records."""
    version_key = ["vendor_id", "valid_from"]
    updates = (
        read_table(spark, data_dir, "vendor_master")
        .withColumnRenamed("vendor_updated_date", "valid_from")
        .filter(all_not_null(version_key))
    )
    versions = build_versions(
        deduplicate_by_max(updates, version_key, DETAIL_COLUMNS),
        ["vendor_id"],
        "valid_from",
        DETAIL_COLUMNS,
    )
    return versions.select(
        "vendor_id", "version", *DETAIL_COLUMNS, "valid_from", "valid_to", "flag"
    )


def find_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group vendor IDs that share a postal area and have names within edit distance 2."""
    vendors = read_table(spark, data_dir, "vendor_master").filter(
        isnotnull("vendor_id")
    )
    match_key = [*POSTAL_AREA_KEY, "text"]
    normalized = vendors.select(
        "vendor_id", *POSTAL_AREA_KEY, lower(clean("vendor_name")).alias("text")
    )

    # Keep one representative ID per match key so that a frequently repeated name is compared only once.
    distinct_names = (
        normalized.filter(all_not_null(match_key))
        .groupBy(match_key)
        .agg(F.min("vendor_id").alias("node"))
    )
    exact_matches = (
        lookup_join(normalized, distinct_names, match_key, "inner")
        .select("vendor_id", "node")
        .toDF("src", "dst")
    )
    edges = exact_matches.unionByName(
        find_fuzzy_matches(distinct_names, POSTAL_AREA_KEY)
    )

    nodes = vendors.select(col("vendor_id").alias("node")).distinct()
    return connected_components(nodes, edges).toDF(
        "vendor_id", "group_id", "group_size"
    )
