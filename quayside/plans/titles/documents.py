"""Extract user requests and the latest document per endpoint and title from the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    isnotnull,
    max_by,
    posexplode,
    struct,
)

from quayside.functions.columns import all_not_null
from quayside.functions.documents import parse_json_document
from quayside.sources.tables import read_table

SIMILAR_SCHEMA = "struct<Similar: struct<Results: array<struct<Name: string>>>>"
DETAILS_SCHEMA = "struct<Year: string, Genre: string, Ratings: array<struct<Source: string, Value: string>>>"

# Maximum number of results to treat as related to each title.
RELATED_PER_TITLE = 5


def filter_title_requests(calls: DataFrame) -> DataFrame:
    """Return calls to the `similar` endpoint that have a `request_id` and a `title`."""
    return calls.filter(
        (col("endpoint") == "similar") & all_not_null(["request_id", "title"])
    )


def get_requested_titles(calls: DataFrame) -> DataFrame:
    """Return the distinct titles per request, each with its earliest `call_id`."""
    return (
        filter_title_requests(calls)
        .groupBy("request_id", "title")
        .agg(F.min("call_id").alias("call_id"))
    )


def _parse_documents(calls: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Return the latest document per title, parsing bodies first so that only the schema's fields are shuffled."""
    return (
        calls.filter((col("endpoint") == endpoint) & all_not_null(["title", "body"]))
        .select("title", "call_id", parse_json_document("body", schema))
        .groupBy("title")
        .agg(max_by(struct("is_json", "document"), "call_id").alias("newest"))
        .select("title", "newest.*")
    )


def parse_similar_documents(calls: DataFrame) -> DataFrame:
    """Return the `is_json` flag and `related` names for each `title`. Missing names are null."""
    related_titles = F.slice(
        "document.Similar.Results.Name", 1, RELATED_PER_TITLE
    ).alias("related")
    return _parse_documents(calls, "similar", SIMILAR_SCHEMA).select(
        "title", "is_json", related_titles
    )


def parse_details_documents(calls: DataFrame) -> DataFrame:
    """Return the `is_json` flag, `Year`, `Genre` and `Ratings` for each `title`."""
    return _parse_documents(calls, "details", DETAILS_SCHEMA).select(
        "title", "is_json", "document.*"
    )


def get_title_links(calls: DataFrame) -> DataFrame:
    """Return distinct related titles as `links` for each `title` with a document; null if parsing fails."""
    return parse_similar_documents(calls).select(
        "title", array_distinct(array_compact("related")).alias("links")
    )


def get_related_edges(calls: DataFrame) -> DataFrame:
    """Return one row per `title` and `related_title`, with its 1-based `position` in the document."""
    return (
        parse_similar_documents(calls)
        .select("title", posexplode("related").alias("position", "related_title"))
        .filter(isnotnull("related_title"))
        .withColumn("position", col("position") + 1)
    )


def build_related_title_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge list of related titles from the cached responses."""
    return get_related_edges(read_table(spark, data_dir, "title_calls"))
