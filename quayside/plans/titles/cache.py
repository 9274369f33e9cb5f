"""Maintain the response cache and identify documents that need to be fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from quayside.functions.aggregates import sum_positive
from quayside.functions.columns import is_true
from quayside.operators.joins import lookup_join
from quayside.plans.titles.documents import (
    filter_title_requests,
    parse_details_documents,
    parse_similar_documents,
    get_title_links,
)
from quayside.sinks.versioned import VersionedTable
from quayside.sources.scratch import materialize, new_scratch_path, scratch_scope
from quayside.sources.tables import collect_distinct_dates, read_table

CACHE_KEY = ["endpoint", "title"]


class ResponseCache:
    """Cache of the latest response body per endpoint and title, with fetch and lookup counts.

    Each entry stores daily counts, which are deduplicated by day on merge rather than summed.
    Merges are therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, key=CACHE_KEY)

    @scratch_scope()
    def merge_days(self, calls: DataFrame) -> None:
        """Upsert one or more complete days of calls in a single commit."""
        calls_with_title = calls.filter(isnotnull("title"))
        # Count calls without their bodies so that the bodies are shuffled only once.
        bodies = calls_with_title.filter(isnotnull("body")).select(
            *CACHE_KEY, struct("call_id", "fetched_at", "body").alias("newest")
        )
        daily_counts = (
            calls_with_title.select(
                *CACHE_KEY,
                "call_id",
                to_date("fetched_at").alias("day"),
                isnull("body").alias("is_lookup"),
            )
            .distinct()
            .groupBy(*CACHE_KEY, "day")
            .agg(
                count_if(~col("is_lookup")).alias("fetches"),
                count_if("is_lookup").alias("lookups"),
            )
            .select(
                *CACHE_KEY, array(struct("day", "fetches", "lookups")).alias("days")
            )
        )
        self.table.merge(
            bodies.unionByName(materialize(daily_counts), allowMissingColumns=True),
            _merge_entries,
        )

    def read(self) -> DataFrame:
        """Return the entries that have a body. The result can replace the call log as a document source."""
        totals = (
            sum_positive(col("days")[name]).alias(name)
            for name in ("fetches", "lookups")
        )
        return (
            self.table.read()
            .filter(isnotnull("newest"))
            .select(*CACHE_KEY, "newest.*", *totals)
        )


def _merge_entries(entries: DataFrame) -> DataFrame:
    def is_max_for_day(counts: Column, index: Column) -> Column:
        return ~get("days", index + 1)["day"].eqNullSafe(counts["day"])

    return (
        entries.groupBy(CACHE_KEY)
        .agg(
            F.max("newest").alias("newest"),
            sort_array(flatten(collect_list("days"))).alias("days"),
        )
        .withColumn("days", F.filter("days", is_max_for_day))
    )


def build_merged_cache(
    spark: SparkSession, data_dir: str, days_per_merge: int = 7
) -> DataFrame:
    """Merge the call log into a new cache in batches of `days_per_merge` days and return its entries."""
    calls = materialize(
        read_table(spark, data_dir, "title_calls").withColumn(
            "day", to_date("fetched_at")
        ),
        "day",
    )
    cache = ResponseCache(spark, new_scratch_path(spark, "response-cache"))
    days = collect_distinct_dates(calls, "day")
    for offset in range(0, max(len(days), 1), days_per_merge):
        cache.merge_days(
            calls.filter(col("day").isin(days[offset : offset + days_per_merge]))
        )
    return cache.read()


def compute_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required documents that are missing or malformed, with the number of `requests` waiting on each."""
    calls = read_table(spark, data_dir, "title_calls")
    requested_titles = filter_title_requests(calls).select("request_id", "title")

    def find_cache_misses(
        required_titles: DataFrame, endpoint: str, documents: DataFrame
    ) -> DataFrame:
        reason = when(isnull("is_json"), "missing").otherwise("unreadable")
        return (
            lookup_join(
                required_titles,
                documents.select(col("title").alias("needed"), "is_json"),
                ["needed"],
            )
            .filter(~is_true(col("is_json")))
            .select(
                *required_titles.columns,
                lit(endpoint).alias("endpoint"),
                reason.alias("reason"),
            )
        )

    similar_misses = find_cache_misses(
        requested_titles.withColumn("needed", col("title")),
        "similar",
        parse_similar_documents(calls),
    )
    # Filter links before joining to requests, since nearly all of them are cache hits.
    links = get_title_links(calls).select("title", explode("links").alias("needed"))
    details_misses = lookup_join(
        requested_titles,
        find_cache_misses(links, "details", parse_details_documents(calls)),
        ["title"],
        "inner",
    )
    return (
        similar_misses.unionByName(details_misses)
        .groupBy("endpoint", col("needed").alias("title"), "reason")
        .agg(count_distinct("request_id").alias("requests"))
    )
