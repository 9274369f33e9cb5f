"""Tests for graph, co-occurrence and similarity operators against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations
from string import ascii_lowercase

import pytest

from quayside.operators import cooccurrence, similarity
from quayside.operators.graph import connected_components, page_rank, reach
from quayside.operators.hierarchy import roll_up
from quayside.operators.similarity import find_fuzzy_matches
from tests.support import collect_multiset, table, within_edits

EDGE_SCHEMA = "src int, dst int"


def test_connected_components_on_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [*pairwise(chain), *((leaf, 350) for leaf in range(300, 400)), (400, 400)]
    result_df = connected_components(
        table(spark, "node int", [(n,) for n in range(402)]),
        table(spark, EDGE_SCHEMA, edges),
    )
    components = [range(300), range(300, 400), [400], [401]]
    assert collect_multiset(result_df) == Counter(
        (node, component[0], len(component))
        for component in components
        for node in component
    )


def test_page_rank_matches_power_iteration(spark, any_size):
    rng = random.Random(2)
    edges = {(rng.randrange(20), rng.randrange(30)) for _ in range(60)}
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling = sum(
            score for node, score in scores.items() if not out_degree[node]
        ) / len(nodes)
        contributions = {
            node: sum(
                scores[src] / out_degree[src] for src, dst in edges if dst == node
            )
            for node in nodes
        }
        scores = {
            node: 0.15 / len(nodes) + 0.85 * (contributions[node] + dangling)
            for node in nodes
        }

    result_df = page_rank(table(spark, EDGE_SCHEMA, edges), iterations=3, damping=0.85)
    assert dict(result_df.select("node", "score").collect()) == pytest.approx(scores)


def test_reach_picks_nearest_origin_and_breaks_ties_by_smallest_id(spark):
    adjacency = [
        ("a", ["c", "a"]),
        ("b", ["c", "d"]),
        ("c", ["d"]),
        ("d", ["e", "b"]),
        ("e", ["f"]),
        ("z", None),
    ]
    origins_df = table(
        spark, "request int, node string", [(1, "a"), (1, "b"), (1, "b"), (2, "z")]
    )
    result_df = reach(
        origins_df,
        table(spark, "node string, neighbours array<string>", adjacency),
        "request",
        max_hops=2,
    )
    assert collect_multiset(result_df.filter("hops > 0")) == Counter(
        [(1, "c", 1, "a"), (1, "d", 1, "b"), (1, "e", 2, "b")]
    )


def test_roll_up_matches_ancestor_traversal(spark):
    rng = random.Random(3)
    parents = {0: None, 100: None, 200: 201, 201: 202, 202: 200, 203: 200}
    parents |= {node: max(0, node - rng.randint(1, 3)) for node in range(1, 60)}
    paths, totals = {}, Counter()
    for node in (node for node in parents if node < 200):
        paths[node] = [node]
        while parents[paths[node][-1]] is not None:
            paths[node].append(parents[paths[node][-1]])
        totals.update(dict.fromkeys(paths[node], node))

    nodes_df = table(
        spark,
        "node int, parent int, value bigint",
        [(n, parent, n) for n, parent in parents.items()],
    )
    assert collect_multiset(
        roll_up(nodes_df), "node", "root", "depth", "total"
    ) == Counter(
        (
            (n, paths[n][-1], len(paths[n]) - 1, totals[n])
            if n in paths
            else (n, None, None, None)
        )
        for n in parents
    )


@pytest.fixture(params=[6, 2], ids=["all short", "some long"])
def baskets(request, spark, monkeypatch):
    """Return a (group, item) DataFrame and the co-occurrence count of each ordered item pair."""
    monkeypatch.setattr(cooccurrence, "SHORT_GROUP_BITS", request.param)
    rng = random.Random(4)
    groups = [
        rng.sample(range(40), size)
        for size in [30, 22, 15, *(rng.randint(1, 4) for _ in range(60))]
    ]
    members = [
        (group_id, item) for group_id, items in enumerate(groups) for item in items
    ]
    return table(spark, "group int, item int", members), Counter(
        p for g in groups for p in permutations(g, 2)
    )


def test_frequent_pairs_match_brute_force(baskets):
    members_df, pair_counts = baskets
    expected = Counter(
        (a, b, count) for (a, b), count in pair_counts.items() if a < b and count >= 2
    )
    assert collect_multiset(cooccurrence.find_frequent_pairs(members_df, 2)) == expected


def test_top_partners_match_brute_force(baskets):
    members_df, pair_counts = baskets
    expected = Counter()
    for item in range(40):
        ranked = sorted(
            (-count, b) for (a, b), count in pair_counts.items() if a == item
        )
        expected.update(
            (item, partner, -count, rank)
            for rank, (count, partner) in enumerate(ranked[:3], 1)
        )
    assert collect_multiset(cooccurrence.find_top_partners(members_df, 3)) == expected


def test_fuzzy_matching_agrees_with_brute_force(spark):
    rng, texts = random.Random(5), set()
    # Synthetic names on both sides of the length threshold where the signature type changes.
    for length in [1, 3, 12, 31, 32, 33, 34, 35, 70]:
        name = rng.choices("abcdefgh", k=length)
        for _ in range(14):
            misspelt = list(name)
            for _ in range(rng.randrange(4)):
                index = rng.randrange(len(misspelt) + 1)
                misspelt[index : index + rng.randrange(2)] = rng.choice(
                    ["", "x", "\U0001f701"]
                )
            texts.add((rng.choice(["crowded"] * 7 + ["sparse"]), "".join(misspelt)))
    rows = [(block, text, node) for node, (block, text) in enumerate(sorted(texts))]

    matches_df = find_fuzzy_matches(
        table(spark, "area string, text string, node int", rows), ["area"]
    )
    expected = {
        (a[2], b[2])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and within_edits(a[1], b[1], 2)
    }
    assert sorted(tuple(sorted(pair)) for pair in matches_df.collect()) == sorted(
        expected
    )


def spy_on_row_counts(monkeypatch, module, name):
    """Patch a function to record the row count of each result, and return the list of counts."""
    original, counts = getattr(module, name), []

    def wrapper(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, name, wrapper)
    return counts


def test_top_partners_limits_profile_pairs_for_large_groups(spark, monkeypatch):
    overlap_counts = spy_on_row_counts(monkeypatch, cooccurrence, "_profile_overlaps")
    rng = random.Random(6)
    groups_by_item = [
        {group for group in range(20) if rng.random() < 0.5} for _ in range(600)
    ]
    rows = [
        (group, item) for item, groups in enumerate(groups_by_item) for group in groups
    ]
    expected = Counter()
    for item, groups in enumerate(groups_by_item):
        ranked = sorted(
            (-len(groups & other), partner)
            for partner, other in enumerate(groups_by_item)
            if partner != item
        )
        expected.update(
            (item, partner, -count, rank)
            for rank, (count, partner) in enumerate(ranked[:3], 1)
        )
    assert (
        collect_multiset(
            cooccurrence.find_top_partners(table(spark, "group int, item int", rows), 3)
        )
        == expected
    )
    assert sum(overlap_counts) < 60 * len(groups_by_item)


def test_fuzzy_matching_limits_candidates_for_names_with_common_prefix(
    spark, monkeypatch
):
    candidate_counts = spy_on_row_counts(monkeypatch, similarity, "_candidates")
    rng = random.Random(7)
    # Synthetic names that differ only in a trailing code.
    codes = [
        "abcdef",
        "abxdef",
        "bcdefg",
        *("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(1000)),
    ]
    rows = [
        ("area", f"Harbour Provisions and Chandlery, branch {code}", node)
        for node, code in enumerate(codes)
    ]
    matches_df = find_fuzzy_matches(
        table(spark, "area string, text string, node int", rows), ["area"]
    )
    similar_pairs = (
        (a, b)
        for a, b in combinations(range(len(codes)), 2)
        if len(set(codes[a]) - set(codes[b])) <= 2
    )
    assert sorted(tuple(sorted(pair)) for pair in matches_df.collect()) == [
        (a, b) for a, b in similar_pairs if within_edits(codes[a], codes[b], 2)
    ]
    assert sum(candidate_counts) < 2 * len(codes)
