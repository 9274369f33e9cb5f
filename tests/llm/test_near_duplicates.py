import random
from fractions import Fraction
from itertools import combinations

import pytest

from quayside.llm import set_links
from quayside.llm.components import contract_to_stars
from quayside.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    generate_words,
)
from tests.support import collect_multiset, table


def brute_force_components(nodes, edges):
    components = {node: node for node in nodes}
    for src, dst in edges:
        min_id, max_id = sorted((components[src], components[dst]))
        if min_id != max_id:
            components = {
                node: min_id if component_id == max_id else component_id
                for node, component_id in components.items()
            }
    return components


def brute_force_duplicate_groups(texts, shingle_size, similarity):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in word_lists
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= Fraction(str(similarity)) * len(shingle_sets[a] | shingle_sets[b])
    ]
    groups = brute_force_components(range(len(texts)), edges)
    return {
        (doc_id, len(shingles), groups[doc_id], groups[doc_id] == doc_id, 1): 1
        for doc_id, shingles in enumerate(shingle_sets)
    }


def apply_random_edits(words, num_edits, rng, vocabulary=10**9):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(vocabulary)}"
    return words


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(set_links, "LIST_SKETCHES", 10)
    monkeypatch.setattr(set_links, "BLOCK_SETS", 8)


@pytest.fixture(scope="module")
def corpus():
    """Build clusters of varying similarity, a chain of overlapping texts, texts sharing a passage, and edge cases."""
    rng, word_lists = random.Random(3), []
    for cluster_id, length in enumerate([4, 12, 30, 60, 70, 200, 900]):
        word_lists += [
            apply_random_edits(
                generate_words(cluster_id, length), rng.randrange(2 + length // 20), rng
            )
            for _ in range(12)
        ]
    word_lists += [
        apply_random_edits(generate_words("crowd", 80), rng.randrange(6), rng, 1)[
            rng.randrange(4) :
        ]
        for _ in range(120)
    ]
    word_lists += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 240, 6)
    ]
    word_lists += [
        generate_words("passage", 60) + generate_words(seed, 50)
        for seed in range(100, 130)
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["X", "x y", "X\ty ", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, corpus):
    assert collect_multiset(
        near_duplicate_groups(create_docs_df(spark, corpus))
    ) == brute_force_duplicate_groups(corpus, 5, 0.8)


def test_groups_exceeding_task_size_match_brute_force(
    spark, corpus, tiny_tasks, as_if_large
):
    assert collect_multiset(
        near_duplicate_groups(create_docs_df(spark, corpus), 3, 0.85)
    ) == brute_force_duplicate_groups(corpus, 3, 0.85)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(2000)]
    texts = [
        " ".join(words[start:end])
        for start, end in [(0, 1000), (0, 850), (1000, 2000), (1000, 1849)]
    ]
    assert collect_by_doc_id(
        near_duplicate_groups(create_docs_df(spark, texts), 1, 0.85), "component_id"
    ) == {0: 0, 1: 0, 2: 2, 3: 3}


def test_large_clusters_avoid_pairwise_comparison(spark, tiny_tasks, monkeypatch):
    rng = random.Random(5)
    member_counts = []
    original_link_groups = set_links._link_groups

    def link_groups_spy(members, make_predicate):
        member_counts.append(members.count())
        return original_link_groups(members, make_predicate)

    monkeypatch.setattr(set_links, "_link_groups", link_groups_spy)
    near_duplicates = [
        apply_random_edits(generate_words("near", 200), 1, rng) for _ in range(600)
    ]
    templated_docs = [
        generate_words("form", 160) + generate_words(seed, 30, 10**9)
        for seed in range(600)
    ]
    docs_df = create_docs_df(
        spark, [" ".join(words) for words in near_duplicates + templated_docs]
    )
    groups = collect_by_doc_id(near_duplicate_groups(docs_df, 3, 0.85), "component_id")
    assert groups == {doc_id: 0 if doc_id < 600 else doc_id for doc_id in range(1200)}
    assert sum(member_counts) < 3 * len(groups)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A  B", "y"),
        (3, None, None),
        (4, None, "z"),
        (None, "a b", "n"),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, kept string",
        [*rows, (5, "p", "same"), (5, "q", "same")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "kept") == {
        (1, "x"): 1,
        (3, None): 1,
        (4, "z"): 1,
        (None, "n"): 1,
        (5, "same"): 1,
    }


def test_rejects_sketch_size_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="too small"):
        near_duplicate_groups(
            create_docs_df(spark, ["a"]), similarity=0.5, sketch_size=8
        )


def test_star_contraction_matches_connected_components(spark, any_size):
    rng = random.Random(7)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(100, 250), rng.randrange(100, 250)) for _ in range(110)),
    ]
    expected = {
        pair: 1
        for pair in brute_force_components(range(250), edges).items()
        if pair[0] != pair[1]
    }
    assert (
        collect_multiset(
            contract_to_stars(table(spark, "doc_id long, partner long", edges))
        )
        == expected
    )
