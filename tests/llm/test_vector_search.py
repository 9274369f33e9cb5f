import math
import random

import numpy as np
import pytest

from quayside.llm import vector_search
from quayside.llm.vector_search import (
    INNER_PRODUCT,
    SQUARED_DISTANCE,
    find_nearest_vectors,
)
from tests.support import collect_multiset, get_physical_plan, table

METRICS = [INNER_PRODUCT, SQUARED_DISTANCE]


def brute_force_top_k(queries, vectors, k, metric):
    def compute_distance(left, right):
        pairs = list(zip(left + [0] * len(right), right + [0] * len(left)))
        return (
            -sum(a * b for a, b in pairs)
            if metric == INNER_PRODUCT
            else sum((a - b) ** 2 for a, b in pairs)
        )

    expected = {}
    for query_id, query in queries:
        top_k = sorted(
            (compute_distance(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )[:k]
        for rank, (distance, vec_id) in enumerate(top_k, start=1):
            expected[
                query_id,
                rank,
                vec_id,
                -distance if metric == INNER_PRODUCT else distance,
            ] = 1
    return expected


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(("number", "unit"), [("int", 1), ("double", 0.25)])
def test_neighbours_match_brute_force_across_blocks(spark, metric, number, unit):
    rng = random.Random(9)
    embeddings = [
        [unit * rng.randint(-3, 3) for _ in range(rng.choice([20, 20, 20, 7]))]
        for _ in range(200)
    ]
    rows = list(
        enumerate(
            rng.sample(
                [*embeddings, *[embeddings[0]] * 100, [], [0] * 20, [unit] * 20], 303
            )
        )
    )
    schema = f"vec_id long, embedding array<{number}>"
    neighbours_df = find_nearest_vectors(
        table(spark, schema, rows[::4]),
        table(spark, schema, rows),
        5,
        metric,
        block_values=1000,
    )
    assert collect_multiset(neighbours_df) == brute_force_top_k(
        rows[::4], rows, 5, metric
    )
    assert "Join" not in get_physical_plan(neighbours_df)


def test_ignores_invalid_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0])]
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
    ]
    invalid_rows += [(None, [9.0, 9.0]), (1, [0.0, 5.0])]
    schema = "vec_id long, embedding array<float>, score string"
    vectors_df = table(
        spark, schema, [(*row, "old") for row in valid_rows * 2 + invalid_rows]
    )
    assert collect_multiset(find_nearest_vectors(vectors_df, vectors_df, 5)) == {
        (1, 1, 2, 5.0): 1,
        (2, 1, 1, 5.0): 1,
    }
    assert find_nearest_vectors(vectors_df, table(spark, schema, []), 5).isEmpty()
    assert find_nearest_vectors(table(spark, schema, []), vectors_df, 5).isEmpty()


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [
        (0, [2**30, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
        (5, [0, 0]),
    ]
    vectors_df = table(spark, "vec_id long, embedding array<long>", rows)
    expected = {
        (0, 1, 3, 2**63 - 1): 1,
        (0, 2, 2, 2**60 + 2): 1,
        (0, 3, 1, 2**60 + 1): 1,
    }
    assert (
        collect_multiset(
            find_nearest_vectors(vectors_df.filter("vec_id = 0"), vectors_df, 3)
        )
        == expected
    )


@pytest.mark.parametrize("metric", METRICS)
def test_bounds_prune_most_candidates_for_clustered_vectors(metric):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(50, 64)).repeat(40, axis=0) + 0.2 * rng.normal(
        size=(2000, 64)
    )
    vectors = vector_search._Vectors(values.ravel(), np.full(2000, 64), 64)
    assert (
        len(
            vector_search._prune_candidates(
                vectors, 0, vectors, np.arange(1, 2000), 5, metric
            )
        )
        < 100
    )
