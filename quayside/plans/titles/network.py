"""Graph analysis of the catalogue's related-title links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from quayside.operators.graph import connected_components, page_rank, reach
from quayside.plans.titles.documents import filter_title_requests, get_title_links
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table


def _explode_edges(links: DataFrame) -> DataFrame:
    return links.select(col("title").alias("src"), explode("links").alias("dst"))


def find_reachable_titles(
    spark: SparkSession, data_dir: str, max_hops: int = 3
) -> DataFrame:
    """Find the titles reachable within `max_hops` per request, with the requested title each was reached from."""
    calls = read_table(spark, data_dir, "title_calls")
    source_nodes = filter_title_requests(calls).select(
        "request_id", col("title").alias("node")
    )
    adjacency = materialize(get_title_links(calls).toDF("node", "neighbours"))
    reachable_nodes = reach(source_nodes, adjacency, "request_id", max_hops).filter(
        col("hops") > 0
    )
    return reachable_nodes.toDF("request_id", "title", "hops", "asked_title")


def compute_title_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the related-title graph, as a fallback ranking when ratings are missing."""
    edges = _explode_edges(
        get_title_links(read_table(spark, data_dir, "title_calls"))
    ).filter(col("src") != col("dst"))
    return page_rank(edges, iterations, damping).select(
        col("node").alias("title"), "score", "in_links", col("out_links").cast("int")
    )


def find_title_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the related-title graph. Recommendations never cross components."""
    links = materialize(get_title_links(read_table(spark, data_dir, "title_calls")))
    edges = _explode_edges(links)
    nodes = (
        links.select(col("title").alias("node")).union(edges.select("dst")).distinct()
    )
    return connected_components(nodes, edges).toDF("title", "family", "family_size")
