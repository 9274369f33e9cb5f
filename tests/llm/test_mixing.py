import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from quayside.llm import mixing
from quayside.llm.mixing import (
    MixConfig,
    compute_document_sizes,
    summarize_mix,
    mix_documents,
    assign_cyclic_weights,
    compute_shard_quotas,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id
from tests.support import table

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
RECIPE = MixConfig(scale=1.5, max_epochs=2, block_tokens=16, shard_blocks=5)


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped, weights = capped | newly_capped, {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(summary_df, rows):
    actual = summary_df.collect()
    targets = compute_redistributed_targets(rows)
    sampled_tokens = Counter()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    for row in actual:
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) / row.source_size if row.source_size else 0
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 2 * row.size
        )
        sampled_tokens[row.source] += row.taken
    assert dict(sampled_tokens) == pytest.approx(targets, abs=0.501)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = rng.choices(
        ["a", "B", "", "é", "\uff5a", "😀", None], [30, 9, 1, 6, 9, 2, 12], k=300
    )
    return [
        (doc_id, "word\n" * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ] + [
        (300, None, "blank"),
        (None, "no id", "a"),
    ]


def test_sources_meet_redistributed_targets(spark, rows, any_size):
    sizes_df = compute_document_sizes(table(spark, DOCS_SCHEMA, rows + rows[:5]))
    assert_meets_targets(
        summarize_mix(sizes_df, assign_cyclic_weights(sizes_df, (3, 1, 2)), RECIPE),
        rows,
    )


def test_shard_quotas_match_sainte_lague_allocation(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LISTED_AT_ONCE", 7)
    targets = {"a": 530.0, "b": 240.0, "c": 240.0, "d": 80.0, "e": 3.0, "f": 0.0}
    block_counts, expected = Counter(), Counter()
    while below_target := [
        source
        for source, target in targets.items()
        if block_counts[source] * RECIPE.block_tokens < target
    ]:
        next_source = max(
            below_target,
            key=lambda source: targets[source] / (2 * block_counts[source] + 1),
        )
        expected[block_counts.total() // RECIPE.shard_blocks, next_source] += 1
        block_counts[next_source] += 1
    quotas_df = compute_shard_quotas(
        table(spark, "source string, target double", targets.items()), RECIPE
    )
    assert {
        (row.shard, row.source): row.quota for row in quotas_df.collect()
    } == expected


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    weights_df = table(spark, WEIGHTS_SCHEMA, [("a", 1.0), (None, 1.0)])

    def get_sampled_counts(df, seed):
        return collect_by_doc_id(
            summarize_mix(
                compute_document_sizes(df),
                weights_df,
                replace(RECIPE, scale=0.3, seed=seed),
            ),
            "taken",
        )

    docs_df = table(spark, DOCS_SCHEMA, rows)
    assert (
        get_sampled_counts(table(spark, DOCS_SCHEMA, rows[::-1]).repartition(5), 1)
        == get_sampled_counts(docs_df, 1)
        != get_sampled_counts(docs_df, 2)
    )


def test_mix_contains_sampled_tokens_with_conflicting_column_names(spark):
    rows = [
        (doc_id, text, "a", "old", "own") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    unweighted_rows = [
        (9, "left out", source, "old", "own")
        for source in ("missing", "null", "zero", "nan")
    ]
    docs_df = table(
        spark, f"{DOCS_SCHEMA}, shard string, size string", rows * 2 + unweighted_rows
    )
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("a", 2.0), ("null", None), ("zero", 0.0), ("nan", math.nan)],
    )
    mix = mix_documents(
        docs_df, weights_df, MixConfig(scale=1.5, max_epochs=2)
    ).collect()
    total_tokens = sum(
        len((text or "").encode().split()) for _, text, *_ in rows + unweighted_rows
    )
    assert sum(row.taken for row in mix) == pytest.approx(1.5 * total_tokens, abs=0.5)
    assert len({(row.doc_id, row.epoch) for row in mix}) == len(mix)
    for row in mix:
        assert (
            EDGE_CASE_TEXTS[row.doc_id].startswith(row.text)
            and len(row.text.encode().split()) == row.taken
        )
        assert (row.source, row.size, row.shard) == ("a", "own", 0)
