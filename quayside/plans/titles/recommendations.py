"""Recommend titles related to each request's films, ranked by critics' rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.partitions import id_block
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import position, with_running_aggregates
from quayside.plans.titles.documents import (
    filter_title_requests,
    get_related_edges,
    get_title_links,
)
from quayside.plans.titles.ratings import get_title_ratings
from quayside.sources.scratch import materialize, new_scratch_path
from quayside.sources.tables import read_table
from quayside.streaming.job import StreamJob
from quayside.streaming.runner import for_each_batch


def get_rated_links(calls: DataFrame) -> DataFrame:
    """Join each link to its `related_title`'s `rating`, 0 if unrated. The lookup runs once for all requests."""
    links = get_title_links(calls).select(
        "title", explode("links").alias("related_title")
    )
    ratings = get_title_ratings(calls).withColumnRenamed("title", "related_title")
    return lookup_join(links, ratings, ["related_title"]).withColumn(
        "rating", zeroifnull("rating")
    )


def get_recommendation_candidates(
    requested_titles: DataFrame, rated_links: DataFrame
) -> DataFrame:
    """Join requested titles (`request_id`, `title`) to the output of `get_rated_links`, retaining duplicates."""
    return lookup_join(
        requested_titles.select("request_id", "title"), rated_links, ["title"], "inner"
    ).select("request_id", col("related_title").alias("title"), "rating")


def rank(suggestions: DataFrame) -> DataFrame:
    """Deduplicate suggestions and add a `rank` per request, ordered by rating, then title, both descending."""
    ranked_df = with_running_aggregates(
        suggestions.distinct(),
        ["request_id"],
        ["rating", "title"],
        rank=position(from_end=True),
    )
    return ranked_df.withColumn("rank", col("rank").cast("int"))


def recommend(requested_titles: DataFrame, calls: DataFrame) -> DataFrame:
    """Return ranked recommendations for requested titles (`request_id`, `title`) using the documents in `calls`."""
    return rank(get_recommendation_candidates(requested_titles, get_rated_links(calls)))


class Recommendations(StreamJob):
    """Streaming job that updates each request's ranked list as its titles arrive, using a static document snapshot."""

    feed_schema = "request_id bigint, endpoint string, title string"

    def __init__(self, spark: SparkSession, folder: str, calls: DataFrame) -> None:
        super().__init__(spark, folder)
        self.lists = self.table(
            "recommendations", key=["request_id"], partition_by=id_block("request_id")
        )
        self._links = materialize(get_rated_links(calls))

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(
            filter_title_requests(stream).select("request_id", "title"),
            self._merge,
            self.checkpoint,
            interval,
        )

    def result(self) -> DataFrame:
        return self.lists.read()

    def _merge(self, batch_df: DataFrame, batch_label: str) -> None:
        self.lists.merge(
            materialize(get_recommendation_candidates(batch_df, self._links)),
            rank,
            batch_label,
        )


def rank_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's distinct related titles, ranked by descending rating."""
    calls = read_table(spark, data_dir, "title_calls")
    return recommend(filter_title_requests(calls), calls)


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requested titles as a stream and return each request's final ranked list."""
    calls = read_table(spark, data_dir, "title_calls")
    job = Recommendations(spark, new_scratch_path(spark, "recommendations"), calls)
    return job.replay(calls.drop("body"), "call_id")


def get_related_titles_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's distinct related titles, numbered in order of first occurrence."""
    calls = read_table(spark, data_dir, "title_calls")
    occurrence = struct(
        "call_id", col("position").alias("place"), col("title").alias("asked_title")
    )
    first_occurrences = (
        lookup_join(
            filter_title_requests(calls), get_related_edges(calls), ["title"], "inner"
        )
        .groupBy("request_id", "related_title")
        .agg(F.min(occurrence).alias("first"))
        .select("request_id", col("related_title").alias("title"), "first.*")
    )
    return with_running_aggregates(
        first_occurrences, ["request_id"], ["call_id", "place"], position=position()
    ).select("request_id", "title", col("position").cast("int"), "asked_title")
