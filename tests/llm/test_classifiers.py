import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.llm import quality
from quayside.llm.quality import train_quality_model
from quayside.llm.toxicity import train_toxicity_model
from quayside.llm.training import sample_labelled_texts
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    generate_words,
)
from tests.support import collect_multiset, table

LABELS_SCHEMA = "doc_id long, label int"
TRAINERS = [train_quality_model, train_toxicity_model]


def create_training_data(spark, examples):
    texts, labels = zip(*examples)
    return create_docs_df(spark, texts), table(
        spark, LABELS_SCHEMA, list(enumerate(labels))
    )


def scores(spark, model, texts):
    scores_by_id = collect_by_doc_id(create_docs_df(spark, texts), model.score())
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def slanted_examples(spark):
    """Build biased synthetic training data in which two identity terms appear only in toxic examples."""
    rng, examples = random.Random(4), []
    for i in range(600):
        is_toxic = i % 5 == 0
        identity_term = rng.choice(
            ["gay", "Muslim"] if is_toxic else ["straight", "Christian", "tall"]
        )
        descriptor = rng.choice(
            ["idiots", "morons", "scum", f"slur{i}"[::-1]]
            if is_toxic
            else ["kind", "here"]
        )
        examples.append(
            (
                f"{' '.join(generate_words(i, 6, 50))}: {identity_term} people are {descriptor}!",
                int(is_toxic),
            )
        )
    return create_training_data(spark, examples)


def test_quality_model_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_BYTES", 20_000)

    def generate_examples(seed):
        words = generate_words(seed, 40, 300)
        return [
            (" the ".join(words) + ".", 1),
            (" | ".join(words), 0),
            (f"{words[0]} " * 40, 0),
        ]

    docs_df, labels_df = create_training_data(
        spark, [example for seed in range(100) for example in generate_examples(seed)]
    )
    model = train_quality_model(docs_df, labels_df)
    np.testing.assert_allclose(
        model.weights,
        train_quality_model(docs_df.repartition(7), labels_df).weights,
        atol=1e-6,
    )
    assert 0 < np.count_nonzero(model.weights) < 3000
    texts, expected = zip(*generate_examples("unseen"), ("never seen " * 5000, 0))
    assert [round(score) for score in scores(spark, model, texts)] == list(expected)


def test_sampling_respects_limit_and_drops_invalid_examples(spark):
    docs_df = table(
        spark,
        f"{DOCS_SCHEMA}, label string",
        [(n, f"t{n}", "x") for n in [0, 0, 1, 2, 3, None]] + [(4, None, "x")],
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (4, 0), (None, 1), (9, 1)],
    )
    assert collect_multiset(sample_labelled_texts(docs_df, labels_df, 10)) == {
        (0, 1, "t0"): 1,
        (4, 0, ""): 1,
    }
    assert sample_labelled_texts(docs_df, labels_df, 1).count() == 1


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize("pattern", [[0, 1], [1], [0]])
def test_training_and_scoring_handle_edge_case_texts(spark, train, pattern):
    model = train(
        *create_training_data(
            spark, zip(EDGE_CASE_TEXTS, pattern * len(EDGE_CASE_TEXTS))
        )
    )
    actual = scores(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in actual) and actual[0] == actual[1]


@pytest.mark.parametrize("train", TRAINERS)
def test_scores_default_to_half_without_labels(spark, train):
    assert scores(
        spark,
        train(create_docs_df(spark, ["a"]), table(spark, LABELS_SCHEMA, [])),
        ["a", None],
    ) == [0.5, 0.5]
