"""Graph algorithms built on joins and aggregations, without collecting any node's neighbours in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.operators.joins import lookup_join
from quayside.operators.skew import find_hot_keys
from quayside.session import get_shuffle_partitions
from quayside.sources.scratch import RollingCheckpoint, materialize
from quayside.sources.tables import is_broadcastable


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with its `component` (the smallest node in it) and the component's `size`.

    `edges` (`src`, `dst`) are undirected. Each iteration merges every node into a neighbour chosen
    by hash, which shrinks the graph by a constant factor regardless of topology, so even a long chain
    takes a logarithmic number of progressively cheaper iterations (randomised contraction; Bögeholz,
    Brand and Todor, ICDE 2020).
    """
    contractions = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "src", leaders), "dst", leaders))
        )

    # Compose the mappings in reverse order so that the large early ones are joined only once.
    labelled = nodes.select("node", col("node").alias("leader"))
    final_leaders = contractions.pop() if contractions else None
    for leaders in reversed(contractions):
        final_leaders = _relabel(leaders, "leader", final_leaders)
    if final_leaders is not None:
        labelled = materialize(_relabel(labelled, "leader", final_leaders))
    components = labelled.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labelled, components, ["leader"], "inner").drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a leader by taking two hops, each to the lowest-hash node in the neighbourhood."""

    def hash_node(node: Column | str) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_endpoint = when(hash_node("src") < hash_node("dst"), col("src")).otherwise(
        col("dst")
    )
    leaders = (
        edges.select(
            explode(array("src", "dst")).alias("node"),
            min_hash_endpoint.alias("leader"),
        )
        .groupBy("node")
        .agg(min_by("leader", hash_node("leader")).alias("leader"))
    )
    return _relabel(leaders, "leader", leaders)


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    new_labels = leaders.select(
        col("node").alias(column), col("leader").alias("_new_label")
    )
    return (
        lookup_join(df, new_labels, [column])
        .withColumn(column, coalesce("_new_label", column))
        .drop("_new_label")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each `node`'s PageRank `score`, `in_links` and `out_links` from distinct edges (`src`, `dst`).

    Scores start uniform and always sum to 1: the score of dangling nodes is redistributed evenly.
    Each iteration stores only the contributions sent along links, keyed by numeric id; the uniform
    base score is tracked as a scalar.
    """
    edges = materialize(edges)
    endpoints = edges.select(posexplode(array("src", "dst")).alias("is_target", "node"))
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(
            F.sum("is_target").alias("in_links"),
            F.sum(1 - col("is_target")).alias("out_links"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"), "in_links", "out_links")

    src_nodes = nodes.select(col("node").alias("src"), "id", "out_links")
    dst_nodes = nodes.select(col("node").alias("dst"), col("id").alias("receiver"))
    indexed_edges = lookup_join(
        lookup_join(edges, src_nodes, ["src"], "inner"), dst_nodes, ["dst"], "inner"
    )

    links = materialize(indexed_edges.drop("src", "dst"))
    if not is_broadcastable(links) and find_hot_keys(links, ["id"]) is None:
        # Partition and sort by the join key once to avoid shuffling the links in every iteration.
        links = (
            links.repartition(get_shuffle_partitions(links.sparkSession), "id")
            .sortWithinPartitions("id")
            .persist()
        )

    checkpoint = RollingCheckpoint()
    contributions = nodes.select("id", lit(0.0).alias("inflow")).filter(lit(False))
    base_score = 1 / node_count

    def with_scores(df: DataFrame) -> DataFrame:
        return df.join(contributions, "id", "left").withColumn(
            "score", base_score + damping * zeroifnull("inflow")
        )

    try:
        for _ in range(iterations):
            observation = Observation()
            contributions = checkpoint.save(
                with_scores(links)
                .groupBy(col("receiver").alias("id"))
                .agg(F.sum(col("score") / col("out_links")).alias("inflow"))
                .observe(observation, F.sum("inflow").alias("total"))
            )
            base_score = (1 - damping * observation.get["total"]) / node_count
    finally:
        links.unpersist()
    return with_scores(nodes).select("node", "score", "in_links", "out_links")


def reach(
    start_nodes: DataFrame, adjacency: DataFrame, group_col: str, max_hops: int
) -> DataFrame:
    """Return each `node` within `max_hops` of a group's start nodes, with its `hops` and nearest `origin`.

    `adjacency` has one row per `node` with a short array of `neighbours`. Start nodes are returned
    with 0 hops. Ties between equidistant origins are broken by the smallest origin.
    """
    visited = start_nodes.select(
        group_col, "node", lit(0).alias("hops"), col("node").alias("origin")
    )
    for hop in range(max_hops):
        next_nodes = when(
            (col("hops") == hop) & isnotnull("neighbours"), col("neighbours")
        ).otherwise(array())
        visited = (
            lookup_join(visited, adjacency, ["node"])
            .select(
                group_col,
                "hops",
                "origin",
                posexplode(concat(array("node"), next_nodes)).alias("step", "node"),
            )
            .withColumn("hops", col("hops") + (col("step") > 0).cast("int"))
            .groupBy(group_col, "node")
            .agg(F.min(struct("hops", "origin")).alias("nearest"))
            .select(group_col, "node", "nearest.*")
        )
    return visited
