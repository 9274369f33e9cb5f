import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quayside.llm import language_model
from quayside.llm.language_model import language_model_scores
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, create_docs_df
from tests.support import collect_multiset, table


def extract_ngrams(texts, order):
    """Yield the n-grams of each text, using None as start padding and empty bytes as the end token."""
    for text in texts:
        tokens = [None] * (order - 1) + (text or "").encode().lower().split() + [b""]
        yield from (
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        )


def build_estimator(texts, order):
    ngram_counts = Counter(
        ngram[-n:]
        for ngram in extract_ngrams(texts, order)
        for n in range(1, order + 1)
    )
    context_counts = Counter(
        ngram[-n:-1]
        for ngram in extract_ngrams(texts, order)
        for n in range(1, order + 1)
    )
    uniform_prob = 1 / (1 + sum(len(ngram) == 1 for ngram in ngram_counts))

    def estimate(ngram):
        seen_orders = [n for n in range(1, order + 1) if context_counts[ngram[-n:-1]]]
        bucket = (
            seen_orders[-1],
            context_counts[ngram[-seen_orders[-1] : -1]].bit_length(),
        )
        return bucket, np.array(
            [
                uniform_prob,
                *(
                    ngram_counts[ngram[-n:]] / context_counts[ngram[-n:-1]]
                    for n in seen_orders
                ),
            ]
        )

    return estimate


def brute_force_log_likelihoods(texts, train_texts, held_out_texts, order, em_steps):
    expected_counts = {}

    def apply_weights(bucket, estimates):
        weights = np.ones(len(estimates)) + expected_counts.get(bucket, 0)
        return estimates * weights / weights.sum()

    held_out_estimates = list(
        map(build_estimator(train_texts, order), extract_ngrams(held_out_texts, order))
    )
    for _ in range(em_steps):
        updated_counts = defaultdict(int)
        for bucket, estimates in held_out_estimates:
            updated_counts[bucket] += (
                apply_weights(bucket, estimates)
                / apply_weights(bucket, estimates).sum()
            )
        expected_counts = updated_counts
    estimate = build_estimator(train_texts + held_out_texts, order)
    counts_per_doc = (Counter(extract_ngrams([text], order)).items() for text in texts)
    return [
        sum(
            count * math.log10(apply_weights(*estimate(ngram)).sum())
            for ngram, count in doc_counts
        )
        for doc_counts in counts_per_doc
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_brute_force_across_chunks_and_shards(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(language_model, "SHARD_NGRAMS", 20_000)
    rng = random.Random(order)
    phrases = [
        "the cat",
        "The dog sat",
        "on the mat",
        "a",
        "É",
        "é",
        *(f"rare{i}" for i in range(60)),
    ]
    weights = [1 / rank for rank in range(1, len(phrases) + 1)]
    texts = [
        " ".join(rng.choices(phrases, weights, k=rng.randrange(15))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    docs_df = create_docs_df(spark, texts)
    fold_by_id = collect_by_doc_id(docs_df, pmod(xxhash64("doc_id"), lit(10)))
    train_texts, held_out_texts = (
        [
            text
            for doc_id, text in enumerate(texts)
            if doc_id % 4 and (fold_by_id[doc_id] == 0) == is_held_out
        ]
        for is_held_out in (False, True)
    )
    scores_df = language_model_scores(
        docs_df, col("doc_id") % 4 != 0, order, max_steps=3, tolerance=-math.inf
    )
    assert collect_by_doc_id(scores_df, "score") == pytest.approx(
        dict(
            enumerate(
                brute_force_log_likelihoods(
                    texts, train_texts, held_out_texts, order, 3
                )
            )
        )
    )


def test_scores_every_row_with_conflicting_column_names(spark):
    rows = [(1, "a b", True), (1, "a b", True), (None, "b c", False), (2, None, None)]
    scores_df = language_model_scores(
        table(spark, "doc_id long, text string, role boolean", rows), col("role")
    )
    expected = {(1, False, 3, 3, 6): 2, (None, True, 3, 2, 6): 1, (2, True, 1, 1, 6): 1}
    assert (
        collect_multiset(
            scores_df, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
        )
        == expected
    )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = language_model_scores(create_docs_df(spark, ["a b", None]), lit(False))
    assert collect_multiset(scores_df, "n_known", "base_score", "score") == {
        (0, 0, 0): 2
    }
