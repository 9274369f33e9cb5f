"""Connected components for graphs that are already nearly star-shaped, such as graphs of duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from quayside.operators.joins import lookup_join
from quayside.sources.scratch import RollingCheckpoint, cached
from quayside.sources.tables import estimate_size_bytes

EDGE_BYTES_PER_TASK = 2**22


def contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Rewrite edges (`doc_id`, `partner`) so that each node has a single edge, to the smallest id in its component.

    Root nodes get no row. In each iteration a node takes its smallest neighbour as parent, shortcuts
    to its grandparent (pointer jumping), and moves its other edges to the parents of their endpoints.
    Stars need no iterations, and each iteration halves long chains (Liu and Tarjan, SOSA 2019).
    """
    checkpoint = RollingCheckpoint()
    edges_df = checkpoint.save(_orient_edges(edges_df, col("doc_id"), col("partner")))
    # Edges are far smaller than the texts that the session's partition count is tuned for.
    num_partitions = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(edges_df) // EDGE_BYTES_PER_TASK,
    )
    while (
        parents_df := cached(_find_unconverged_nodes(edges_df).coalesce(num_partitions))
    ).count():
        with_src_parent_df = lookup_join(
            edges_df, parents_df.toDF("doc_id", "own"), ["doc_id"]
        )
        with_both_parents_df = lookup_join(
            with_src_parent_df, parents_df.toDF("partner", "partners"), ["partner"]
        )
        new_src = when(col("own") != col("partner"), col("own")).otherwise(
            col("doc_id")
        )
        edges_df = checkpoint.save(
            _orient_edges(
                with_both_parents_df, new_src, coalesce("partners", "partner")
            ).coalesce(num_partitions)
        )
    return edges_df


def assign_clusters(edges_df: DataFrame) -> DataFrame:
    """Return each connected `doc_id` with its `cluster`, the smallest id in its component."""
    stars_df = contract_to_stars(edges_df).toDF("doc_id", "cluster")
    return stars_df.union(
        stars_df.select("cluster").distinct().select("cluster", "cluster")
    )


def _orient_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("doc_id"), least(src, dst).alias("partner")
    return edges_df.filter(src != dst).select(*endpoints).distinct()


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star, each with its smallest neighbour."""
    endpoints_df = edges_df.union(edges_df.select("partner", lit(None)))
    return (
        endpoints_df.groupBy("doc_id")
        .agg(F.min("partner").alias("parent"), count("*").alias("links"))
        .filter(isnotnull("parent") & (col("links") > 1))
        .drop("links")
    )
