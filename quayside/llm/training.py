"""Sample training data for classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from quayside.llm.batches import readable


def sample_texts(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows from `candidates` and join their `text` on `doc_id`.

    Sampling uses a hash of the ID, so it is deterministic, and only the sampled texts are shuffled. IDs that
    are null or missing from `docs` are dropped. If an ID has several texts, the lexicographic maximum is used.
    """
    matched = candidates.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # Prefilter to the lowest hashes before sorting, since each task would otherwise emit its own `max_rows` rows.
    doc_hash = xxhash64("doc_id")
    fraction = (1.1 * max_rows + 1000) / max(1, matched.count())
    sampled = (
        matched.filter(doc_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(doc_hash, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.groupBy(*candidates.columns).agg(F.max(readable("text")).alias("text"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Apply `sample_texts` to (`doc_id`, `label`) rows, dropping labels that conflict or are not 0 or 1."""
    consistent_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter(col("label") == col("greatest"))
    )
    return sample_texts(docs, consistent_labels.select("doc_id", "label"), max_examples)


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
