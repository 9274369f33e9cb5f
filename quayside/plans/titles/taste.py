"""Item-to-item film recommendations based on co-occurrence in user requests, with no external service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    isnull,
    length,
    lit,
    sequence,
    when,
)

from quayside.operators.cooccurrence import find_top_partners
from quayside.operators.joins import lookup_join, salted_join
from quayside.operators.ordered import position, top_k, with_running_aggregates
from quayside.plans.titles.documents import get_requested_titles
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table


def _materialize_basket_items(requested_titles: DataFrame) -> DataFrame:
    return materialize(
        requested_titles.select(
            col("request_id").alias("group"), col("title").alias("item")
        )
    )


def _count_item_requests(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(count("*").alias("requests"))


def find_co_requested_titles(
    spark: SparkSession, data_dir: str, per_title: int = 5
) -> DataFrame:
    """Return the titles most frequently requested together with each title."""
    basket_items = _materialize_basket_items(
        get_requested_titles(read_table(spark, data_dir, "title_calls"))
    )
    confidence = (col("together") / col("requests")).alias("confidence")
    return lookup_join(
        find_top_partners(basket_items, per_title),
        _count_item_requests(basket_items),
        ["item"],
        "inner",
    ).select(
        col("item").alias("title"),
        "rank",
        col("partner").alias("other_title"),
        "together",
        confidence,
    )


def recommend_by_cooccurrence(requested_titles: DataFrame, k: int = 10) -> DataFrame:
    """Recommend and rank `k` new titles per request, given distinct (`request_id`, `title`) rows.

    A candidate's score is its maximum association confidence over the request's titles: the fraction
    of requests for that title that also contain the candidate. Ties are broken by popularity.
    Requests with too few candidates fall back to the most popular titles.
    """
    basket_items = _materialize_basket_items(requested_titles)
    item_counts = _count_item_requests(basket_items).withColumn(
        "rarity", -col("requests")
    )
    popularity = materialize(
        with_running_aggregates(
            item_counts, [], ["rarity", "item"], chart_place=position()
        ).drop("rarity")
    )
    candidates = (
        _get_related_candidates(basket_items, popularity, k)
        .unionByName(
            _get_popular_candidates(basket_items, popularity, k),
            allowMissingColumns=True,
        )
        .unionByName(
            basket_items.withColumn("known", lit(True)), allowMissingColumns=True
        )
        .groupBy("group", "item")
        .agg(
            F.max("score").alias("score"),
            F.min("chart_place").alias("chart_place"),
            F.max("known").alias("known"),
        )
        .filter(isnull("known"))
    )
    recommendations = top_k(
        candidates, ["group"], [desc("score"), asc_nulls_last("chart_place"), "item"], k
    )
    return recommendations.select("group", "rank", "item").toDF(
        "request_id", "rank", "title"
    )


def _get_related_candidates(
    basket_items: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the top k + n co-occurring titles per item in a basket of n; lower ranks cannot reach its top k."""
    depths = basket_items.groupBy("group").agg((k + count("*")).alias("depth"))
    max_depth = depths.agg(F.max("depth")).first()[0] or k
    # Use popularity rank as the item ID so that ties break the same way as in the final candidate ranking.
    indexed_items = materialize(
        lookup_join(basket_items, popularity, ["item"], "inner").select(
            "group", col("chart_place").alias("item"), "requests"
        )
    )
    pairs = find_top_partners(
        indexed_items.drop("requests"), max_depth
    ).withColumnRenamed("partner", "chart_place")
    ranked_pairs = materialize(
        lookup_join(
            pairs,
            popularity.select("chart_place", col("item").alias("partner")),
            ["chart_place"],
        )
    )
    # Add the rank's bit length to the join key so that small baskets skip a popular title's low-ranked pairs.
    rank_buckets = explode(sequence(lit(1), length(F.bin("depth"))))
    bucketed_items = lookup_join(indexed_items, depths, ["group"]).withColumn(
        "digits", rank_buckets
    )
    score = (col("together") / col("requests")).alias("score")
    return (
        salted_join(
            bucketed_items,
            ranked_pairs.withColumn("digits", length(F.bin("rank"))),
            ["item", "digits"],
        )
        .filter(col("rank") <= col("depth"))
        .select("group", col("partner").alias("item"), score, "chart_place")
    )


def _get_popular_candidates(
    basket_items: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the k + n most popular titles for each basket of n, so at least k are not already in it."""
    item_position = col("place")
    ranks = sequence(
        when(item_position == 1, item_position).otherwise(item_position + k),
        item_position + k,
    )
    candidate_ranks = with_running_aggregates(
        basket_items, ["group"], ["item"], place=position()
    ).select("group", explode(ranks).alias("chart_place"))
    return lookup_join(
        candidate_ranks, popularity.drop("requests"), ["chart_place"], "inner"
    )


def taste_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten titles per request. Requests with three or more titles hold out the last for evaluation."""
    requested_titles = with_running_aggregates(
        get_requested_titles(read_table(spark, data_dir, "title_calls")),
        ["request_id"],
        ["call_id"],
        place=position(),
        place_from_end=position(from_end=True),
    )
    return recommend_by_cooccurrence(
        requested_titles.filter((col("place") < 3) | (col("place_from_end") > 1))
    )
