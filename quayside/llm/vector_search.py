"""Exact top-k vector search, pruned by segment statistics.

For two vectors split into the same segments, the squared distance is at least the sum, over segments,
of length x ((difference of means)^2 + (difference of standard deviations)^2), and finer segments
give a tighter bound (Hwang, Han and Ahn, CVPR 2012). Since the norms are known, the same statistics
give an upper bound on the inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
)
from pyspark.sql.types import IntegralType

from quayside.functions.columns import finite_or_null
from quayside.llm.batches import flatten_lists
from quayside.operators.ordered import top_k

INNER_PRODUCT = "inner_product"
SQUARED_DISTANCE = "squared_distance"

# Bounds are widened by this fraction of the squared norms so that rounding error never prunes a tie.
ROUNDING_TOLERANCE = 1e-9
INT64_LIMITS = np.iinfo(np.int64)


def find_nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    block_values: int = 2**19,
) -> DataFrame:
    """Return the `k` nearest `vectors` for each query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have an integer `vec_id` and an `embedding`. Results are ranked by highest inner product
    or lowest squared distance, with ties broken by the smaller id. A query never matches its own id.
    For integer vectors, scores are exact longs clamped to that type's range; otherwise they are doubles.

    Both inputs are hash-partitioned into blocks of about `block_values` elements. Each task searches one
    vector block for one query block, so neither input has to fit in memory.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Duplicate ids keep
    the greatest vector. Shorter vectors, including empty ones, are zero-padded. A query returns fewer
    than `k` rows if there are too few candidates. Other columns are ignored.
    """
    if metric not in (INNER_PRODUCT, SQUARED_DISTANCE) or k < 1:
        raise ValueError(
            f"Expected k of 1 or more, and the metric {INNER_PRODUCT!r} or {SQUARED_DISTANCE!r}"
        )
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, vectors = _filter_valid_vectors(
        queries, element_type
    ), _filter_valid_vectors(vectors, element_type)
    block_counts = {
        "query_block": _block_count(queries, block_values),
        "vector_block": _block_count(vectors, block_values),
    }

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_block(query_block, vector_block, k, metric)

    candidates = (
        _assign_block_pairs(queries, "query_block", block_counts)
        .groupBy(*block_counts)
        .cogroup(
            _assign_block_pairs(vectors, "vector_block", block_counts).groupBy(
                *block_counts
            )
        )
        .applyInArrow(search, f"query_id long, vec_id long, score {element_type}")
    )
    score_order = desc("score") if metric == INNER_PRODUCT else asc("score")
    return top_k(candidates, ["query_id"], [score_order, "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    return typed.filter(
        isnotnull("vec_id")
        & forall("embedding", lambda value: finite_or_null(value).isNotNull())
    )


def _block_count(df: DataFrame, block_values: int) -> int:
    row_count, max_dim = df.agg(count("*"), F.max(size("embedding"))).first()
    return max(1, math.ceil(row_count * (max_dim or 1) / block_values))


def _assign_block_pairs(
    df: DataFrame, block_col: str, block_counts: dict[str, int]
) -> DataFrame:
    """Deduplicate by id, hash each row to a block, and replicate it for every block of the other input."""
    (other_block_col,) = block_counts.keys() - {block_col}
    return (
        df.groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .select(
            col("vec_id").alias("id"),
            "embedding",
            pmod(F.hash("vec_id"), lit(block_counts[block_col])).alias(block_col),
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))).alias(
                other_block_col
            ),
        )
    )


def _search_block(
    query_block: pa.Table, vector_block: pa.Table, k: int, metric: str
) -> pa.Table:
    flattened = [
        flatten_lists(block["embedding"]) for block in (query_block, vector_block)
    ]
    max_dim = max(int(lengths.max(initial=2)) for _, lengths in flattened)
    padded_dim = 1 << (max_dim - 1).bit_length()
    queries, corpus = (
        _Vectors(values, lengths, padded_dim) for values, lengths in flattened
    )
    ids = vector_block["id"].to_numpy()

    query_ids, vec_ids, scores = [], [], []
    for query_idx, query_id in enumerate(query_block["id"].to_pylist()):
        candidates = _prune_candidates(
            queries, query_idx, corpus, np.flatnonzero(ids != query_id), k, metric
        )
        similarity = _compute_exact_scores(
            queries, query_idx, corpus, candidates, metric
        )
        top_indices = np.lexsort((ids[candidates], -similarity))[:k]
        query_ids += [query_id] * len(top_indices)
        vec_ids += ids[candidates[top_indices]].tolist()
        scores += (
            similarity[top_indices]
            if metric == INNER_PRODUCT
            else np.abs(similarity[top_indices])
        ).tolist()
    score_type = vector_block["embedding"].type.value_type
    schema = pa.schema(
        [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", score_type)]
    )
    return pa.table([query_ids, vec_ids, scores], schema=schema)


class _Vectors:
    """Vectors zero-padded to a common dimension, with segment statistics ordered from coarse to fine."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray, dim: int) -> None:
        self.values = np.zeros((len(lengths), dim), values.dtype)
        self.values[np.arange(dim) < lengths[:, None]] = values
        float_values = self.values.astype(np.float64)
        self.squared_norms = np.square(float_values).sum(axis=1)
        self.levels = []
        for power in reversed(range(1, dim.bit_length(), 2)):
            segments = float_values.reshape(len(float_values), dim >> power, 1 << power)
            self.levels.append(
                math.sqrt(1 << power)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            )


def _prune_candidates(
    queries: _Vectors,
    query_idx: int,
    corpus: _Vectors,
    candidates: np.ndarray,
    k: int,
    metric: str,
) -> np.ndarray:
    """At each level, drop candidates whose upper bound is below the exact scores of k other candidates."""
    threshold = -math.inf
    for query_stats, corpus_stats in zip(queries.levels, corpus.levels, strict=True):
        if len(candidates) <= k:
            break
        norms = queries.squared_norms[query_idx] + corpus.squared_norms[candidates]
        # Indexing rows costs more than multiplying them, so index first only when few candidates remain.
        products = (
            corpus_stats[candidates] @ query_stats[query_idx]
            if 4 * len(candidates) < len(corpus_stats)
            else (corpus_stats @ query_stats[query_idx])[candidates]
        )
        min_distance = (1 - ROUNDING_TOLERANCE) * norms - 2 * products
        upper_bounds = (
            (norms - min_distance) / 2 if metric == INNER_PRODUCT else -min_distance
        )
        top_candidates = candidates[np.argpartition(upper_bounds, -k)[-k:]]
        threshold = max(
            threshold,
            _compute_exact_scores(
                queries, query_idx, corpus, top_candidates, metric
            ).min(),
        )
        candidates = candidates[
            ~(np.maximum(upper_bounds, -INT64_LIMITS.max) < threshold)
        ]
    return candidates


def _compute_exact_scores(
    queries: _Vectors,
    query_idx: int,
    corpus: _Vectors,
    candidates: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Return exact inner products or negated squared distances, so that higher is always better."""
    query = queries.values[query_idx]
    vectors = corpus.values[candidates]
    score_bound = 2 * (
        queries.squared_norms[query_idx]
        + corpus.squared_norms[candidates].max(initial=0)
    )
    may_overflow = query.dtype == np.int64 and score_bound > INT64_LIMITS.max / 2
    if may_overflow:
        query = query.astype(object)
        vectors = vectors.astype(object)
    scores = (
        np.einsum("ij,j->i", vectors, query)
        if metric == INNER_PRODUCT
        else -np.square(vectors - query).sum(axis=1)
    )
    return (
        scores.clip(-INT64_LIMITS.max, INT64_LIMITS.max).astype(np.int64)
        if may_overflow
        else scores
    )
