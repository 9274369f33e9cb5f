"""Link similar sets without enumerating all similar pairs.

A set is a row of `doc_id`, `size` and sorted `values`. A sketch holds only the smallest values.
The functions here return just enough edges (`doc_id`, `partner`) to form the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.llm.batches import flatten_lists
from quayside.llm.components import assign_clusters
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import materialize

# Upper bound on the probability that sketches reject a pair that meets the similarity threshold.
FALSE_NEGATIVE_RATE = 1e-9
# Limits on what a task compares at once: sketches per posting list, and sets or values in each of two blocks.
LIST_SKETCHES = 1024
BLOCK_SETS = 256
BLOCK_VALUES = 2**19

# Takes a member's index and candidate indices within a group, and returns a mask of the candidates linked to it.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def find_candidate_links(
    sketches: DataFrame, similarity: Fraction, sketch_size: int
) -> DataFrame:
    """Link sets that may meet the `similarity` threshold according to their bottom-k sketches.

    Sketches are grouped by an inverted index on their values, and each pair is tested on the sketch of its
    union. A posting list too long for one task is linked in full and deferred to the exact comparison.
    """
    min_overlap = least(
        _ceil_fraction(col("size"), similarity),
        lit(_min_sketch_overlap(similarity, sketch_size)),
    )
    sketches = sketches.select("doc_id", "size", "values", min_overlap.alias("needed"))
    postings = materialize(_build_inverted_index(sketches))
    is_short = col("holders") <= LIST_SKETCHES
    members = (
        postings.filter(is_short)
        .groupBy("value")
        .agg(sort_array(collect_list("doc_id")).alias("members"))
        .filter(F.size("members") > 1)
        .groupBy("members")
        .agg(F.min("value").alias("group"))
        .select("group", explode("members").alias("doc_id"))
    )
    predicate_factory = partial(
        _build_sketch_predicate, similarity=similarity, sketch_size=sketch_size
    )
    return _link_groups(members.join(sketches, "doc_id"), predicate_factory).union(
        _link_posting_lists(postings.filter(~is_short))
    )


def find_exact_links(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Link the full sets in each `cluster` into the same components as an all-pairs Jaccard `similarity` join."""
    large_clusters = materialize(
        sets.groupBy("cluster")
        .agg(_block_count(lit(True)).alias("blocks"), F.min("size").alias("least_size"))
        .filter(col("blocks") > 1)
    )
    small_cluster_sets = lookup_join(
        sets, large_clusters, ["cluster"], "left_anti"
    ).withColumnRenamed("cluster", "group")
    links = _link_groups(
        small_cluster_sets, partial(_build_exact_predicate, similarity=similarity)
    )
    if large_clusters.isEmpty():
        return links
    large_cluster_sets = _split_large_clusters(
        lookup_join(sets, large_clusters, ["cluster"], "inner"), similarity
    )
    return links.union(_link_via_representatives(large_cluster_sets, similarity))


def _min_sketch_overlap(similarity: Fraction, sketch_size: int) -> int:
    """Return the overlap that two similar sets reach in their union's sketch, up to `FALSE_NEGATIVE_RATE`."""
    probs = (
        math.comb(sketch_size, overlap)
        * similarity**overlap
        * (1 - similarity) ** (sketch_size - overlap)
        for overlap in range(sketch_size + 1)
    )
    min_overlap = sum(
        cumulative_prob <= FALSE_NEGATIVE_RATE for cumulative_prob in accumulate(probs)
    )
    if not min_overlap:
        raise ValueError(
            f"Sketches of {sketch_size} values are too small for a similarity of {float(similarity)}"
        )
    return min_overlap


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return `ceil(count * fraction)` using exact integer arithmetic."""
    return call_function(
        "div",
        count * fraction.numerator + fraction.denominator - 1,
        lit(fraction.denominator),
    )


def _build_inverted_index(sets: DataFrame) -> DataFrame:
    """Index each set by its values, skipping the `needed` - 1 with the highest document frequency (`holders`).

    This is prefix filtering: two sets with the overlap that both require still share the posting list of
    their rarest common value, while boilerplate, which would produce the longest lists, is almost always skipped.
    """
    postings = sets.select("doc_id", "needed", explode("values").alias("value"))
    shared_values = (
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "value")
    return (
        lookup_join(postings, shared_values, ["value"], "inner")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= col("needed"))
        .drop("needed")
    )


def _link_posting_lists(postings: DataFrame) -> DataFrame:
    min_doc_ids = postings.groupBy("value").agg(F.min("doc_id").alias("partner"))
    return lookup_join(postings, min_doc_ids, ["value"], "inner").select(
        "doc_id", "partner"
    )


def _split_large_clusters(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Split large clusters with an inverted index over full sets, which prunes far more pairs than sketches can.

    Sets with no postings cannot match and are dropped. The rest get a `typicality` column.
    """
    size = col("size")
    overlap_with_smallest = _ceil_fraction(
        size + col("least_size"), similarity / (1 + similarity)
    )
    min_overlap = greatest(_ceil_fraction(size, similarity), overlap_with_smallest)
    postings = materialize(
        _build_inverted_index(sets.withColumn("needed", min_overlap))
    )
    overlap_stats = postings.groupBy("doc_id").agg(
        F.max("place").alias("shared"), F.min("holders").alias("rarest")
    )
    return materialize(
        sets.select("doc_id", "size", "values")
        .join(assign_clusters(_link_posting_lists(postings)), "doc_id")
        .join(overlap_stats, "doc_id")
        .withColumn(
            "typicality",
            struct((col("shared") / size).alias("share"), "rarest", "doc_id"),
        )
    )


def _link_via_representatives(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Compare each set with its cluster's most typical set, then only the unmatched sets with the whole cluster."""
    representative = max_by(struct("doc_id", "size", "values"), "typicality").alias(
        "centre"
    )
    overlap = F.size(array_intersect("values", "centre.values")).cast("long")
    is_similar = _meets_similarity_threshold(
        overlap, col("size") + col("centre.size"), similarity
    )
    compared_sets = materialize(
        lookup_join(
            sets, sets.groupBy("cluster").agg(representative), ["cluster"], "inner"
        ).select(
            "cluster",
            "doc_id",
            "size",
            "values",
            when(is_similar, col("centre.doc_id")).alias("partner"),
        )
    )
    block_links = _link_groups(
        _assign_block_pairs(compared_sets),
        partial(_build_exact_predicate, similarity=similarity),
    )
    return compared_sets.select("doc_id", "partner").dropna().union(block_links)


def _assign_block_pairs(sets: DataFrame) -> DataFrame:
    """Assign sets to block pairs so that each set without a `partner` is compared with its whole cluster."""
    is_unmatched = isnull("partner")
    block_counts = sets.groupBy("cluster").agg(
        _block_count(is_unmatched).alias("open"),
        _block_count(~is_unmatched).alias("linked"),
    )
    doc_hash = xxhash64("doc_id")
    unmatched_blocks = col("open")
    block_id = when(is_unmatched, pmod(doc_hash, "open")).otherwise(
        unmatched_blocks + pmod(doc_hash, "linked")
    )
    blocks_to_compare = when(is_unmatched, unmatched_blocks + col("linked")).otherwise(
        unmatched_blocks
    )
    block_pair = struct(
        "cluster",
        least("own", "other").alias("one"),
        greatest("own", "other").alias("other"),
    )
    return (
        lookup_join(
            sets, block_counts.filter(unmatched_blocks > 0), ["cluster"], "inner"
        )
        .withColumns(
            {"own": block_id, "other": explode(sequence(lit(0), blocks_to_compare - 1))}
        )
        .filter(col("own") != col("other"))
        .select(block_pair.alias("group"), "doc_id", "size", "values")
    )


def _block_count(condition: Column) -> Column:
    num_values = F.sum(when(condition, col("size")))
    return ceil(greatest(count_if(condition) / BLOCK_SETS, num_values / BLOCK_VALUES))


def _meets_similarity_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, similarity: Fraction
) -> Column | np.ndarray:
    """Return whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (
        overlap * similarity.denominator >= (size_sum - overlap) * similarity.numerator
    )


def _link_groups(
    members: DataFrame, make_test: Callable[[pa.StructArray], LinkPredicate]
) -> DataFrame:
    """Link each member of a `group` to the lowest `doc_id` in its component. Each group must fit in one task."""

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [group.values for group in batch["members"]]
            ids_by_group = [group.field("doc_id") for group in groups]
            root_ids = [
                doc_ids.take(_label_components(len(doc_ids), make_test(group)))
                for doc_ids, group in zip(ids_by_group, groups)
            ]
            yield pa.record_batch(
                [pa.concat_arrays(ids_by_group), pa.concat_arrays(root_ids)],
                ["doc_id", "partner"],
            )

    member = struct("doc_id", *members.drop("group", "doc_id").columns)
    groups = (
        members.groupBy("group")
        .agg(sort_array(collect_list(member)).alias("members"))
        .drop("group")
    )
    return groups.mapInArrow(
        link_batches, members.select("doc_id", col("doc_id").alias("partner")).schema
    )


def _label_components(num_nodes: int, is_linked: LinkPredicate) -> np.ndarray:
    """Label connected components with a graph search that tests each node only against unvisited nodes."""
    labels = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            linked = is_linked(frontier.pop(), unvisited)
            labels[unvisited[linked]] = root
            frontier += unvisited[linked].tolist()
            unvisited = unvisited[~linked]
    return labels


def _build_sketch_predicate(
    group: pa.StructArray, similarity: Fraction, sketch_size: int
) -> LinkPredicate:
    """Build a predicate that accepts sets of similar size with enough overlap in their union's bottom-k sketch."""
    values, lengths = flatten_lists(group.field("values"))
    sizes = group.field("size").to_numpy()
    min_overlaps = group.field("needed").to_numpy()
    ranks = np.arange(1, sketch_size + 1)
    # Value codes start at 1; 0 pads the sketches of small sets.
    codes = np.zeros((len(group), sketch_size), np.int64)
    codes[ranks <= lengths[:, None]] = np.unique(values, return_inverse=True)[1] + 1

    def may_be_similar(node: int, candidates: np.ndarray) -> np.ndarray:
        rank_by_code = np.zeros(len(values) + 1, np.int32)
        rank_by_code[codes[node, : lengths[node]]] = ranks[: lengths[node]]
        matched_ranks = rank_by_code[codes[candidates]]
        union_ranks = ranks + matched_ranks - np.cumsum(matched_ranks > 0, axis=1)
        overlap = np.count_nonzero(
            (matched_ranks > 0) & (union_ranks <= sketch_size), axis=1
        )
        has_similar_size = _meets_similarity_threshold(
            np.minimum(sizes[node], sizes[candidates]),
            sizes[node] + sizes[candidates],
            similarity,
        )
        return has_similar_size & (
            overlap >= np.maximum(min_overlaps[node], min_overlaps[candidates])
        )

    return may_be_similar


def _build_exact_predicate(
    group: pa.StructArray, similarity: Fraction
) -> LinkPredicate:
    values = flatten_lists(group.field("values"))[0]
    sizes = group.field("size").to_numpy()
    distinct_values, codes = np.unique(values, return_inverse=True)
    offsets = np.cumsum(sizes) - sizes

    def is_similar(node: int, candidates: np.ndarray) -> np.ndarray:
        membership_mask = np.zeros(len(distinct_values), bool)
        membership_mask[codes[offsets[node] : offsets[node] + sizes[node]]] = True
        overlap = np.add.reduceat(membership_mask[codes], offsets, dtype=np.int64)[
            candidates
        ]
        return _meets_similarity_threshold(
            overlap, sizes[node] + sizes[candidates], similarity
        )

    return is_similar
