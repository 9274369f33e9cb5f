"""Classify text quality with logistic regression over hashed word n-grams, trained by FTRL.

Follow-the-regularised-leader (McMahan et al., KDD 2013) uses per-feature learning rates and
leaves most weights at exactly 0. Each task trains on its own shard of the examples, and
Spark averages the shards' weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from quayside.llm.batches import map_texts, slice_by_bytes
from quayside.llm.training import sample_labelled_texts, logistic
from quayside.llm.words import HashedWords
from quayside.sources.scratch import cached, scratch_scope

FEATURE_BITS = 20
NGRAM_ORDER = 2
# Every text has the bias feature. DITTO replaces any token equal to the one two positions earlier.
BIAS, DITTO = 0, 1

SHARD_BYTES = 2**22


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. Each shard trains for `epochs` passes, or more to approach `min_updates`."""

    alpha: float = 5.0
    beta: float = 0.3
    l1: float = 0.25
    l2: float = 0.01
    epochs: int = 4
    min_updates: int = 4000

    def weights(self, linear_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss from the per-feature accumulators."""
        soft_thresholded = linear_sums - np.clip(linear_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight for each of the 2 ** `FEATURE_BITS` hashed features."""

    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, using a sparse dot product over all its n-grams.

        Identical texts get the same score. A null or empty text is scored on the bias alone.
        """
        weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> np.ndarray:
            rows, features, values = _extract_features(texts)
            return logistic(
                np.bincount(rows, weights.value[features] * values, len(texts))
            )

        return map_texts(text, predict_proba, "double")


@scratch_scope()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train on at most `max_examples` full texts from `docs`. `labels` maps `doc_id` to `label`, 1 for high quality.

    The model does not depend on row order or partitioning. Duplicate rows count once. Null ids and
    null or conflicting labels are excluded, and a null text is treated as empty.
    Without examples every score is 0.5. Other columns are ignored.
    """
    examples = cached(sample_labelled_texts(docs, labels, max_examples))
    n_shards = math.ceil(
        (examples.agg(F.sum(octet_length("text"))).first()[0] or 1) / SHARD_BYTES
    )
    averaged_weights = (
        examples.withColumn("draw", xxhash64("doc_id", lit("order")))
        .groupBy(pmod("draw", lit(n_shards)))
        .applyInArrow(
            lambda shard: _fit_shard(shard.sort_by("draw"), ftrl),
            "feature long, weight float",
        )
        .groupBy("feature")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[averaged_weights["feature"].to_numpy()] = averaged_weights[
        "weight"
    ].to_numpy()
    return QualityModel(weights)


class _SparseRows(NamedTuple):
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _extract_features(texts: pa.Array) -> _SparseRows:
    """Return the bias and the square roots of each text's relative n-gram frequencies, which normalise for length.

    Runs of punctuation count as words. `DITTO` tokens give repetition the same features whichever word repeats.
    """
    words = HashedWords.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", r" \0 ")
    )
    is_repeat = words.hashes == words.preceding(words.preceding(words.hashes, 0), 0)
    words = HashedWords(np.where(is_repeat, DITTO, words.hashes), words.lengths)

    row_bits = words.owners() << FEATURE_BITS
    packed_keys = [
        row_bits | np.maximum(ngrams & (2**FEATURE_BITS - 1), BIAS + 1)
        for ngrams in words.ngrams(NGRAM_ORDER)
    ]
    packed_keys, counts = np.unique(
        np.concatenate([np.arange(len(texts)) << FEATURE_BITS, *packed_keys]),
        return_counts=True,
    )
    rows = packed_keys >> FEATURE_BITS
    features = packed_keys & (2**FEATURE_BITS - 1)
    totals = np.where(features == BIAS, 1, NGRAM_ORDER * words.lengths[rows])
    return _SparseRows(rows, features, np.sqrt(counts / totals))


def _fit_shard(shard: pa.Table, ftrl: FtrlConfig) -> pa.Table:
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_pylist()
    vectors = []
    for batch_slice in slice_by_bytes(texts):
        rows, features, values = _extract_features(texts[batch_slice])
        row_boundaries = np.flatnonzero(np.diff(rows)) + 1
        vectors += zip(
            np.split(features, row_boundaries),
            np.split(values, row_boundaries),
            strict=True,
        )

    linear_sums, sq_grad_sums = np.zeros((2, 2**FEATURE_BITS))
    for _ in range(max(ftrl.epochs, ftrl.min_updates // len(labels))):
        for (features, values), label in zip(vectors, labels, strict=True):
            prev_sq_sums = sq_grad_sums[features]
            weights = ftrl.weights(linear_sums[features], prev_sq_sums)
            gradient = (logistic(weights @ values) - label) * values
            sq_grad_sums[features] = new_sq_sums = prev_sq_sums + gradient**2
            linear_sums[features] += (
                gradient
                - (np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums)) / ftrl.alpha * weights
            )

    active_features = np.flatnonzero(np.abs(linear_sums) > ftrl.l1)
    return pa.table(
        {
            "feature": active_features,
            "weight": ftrl.weights(
                linear_sums[active_features], sq_grad_sums[active_features]
            ).astype(np.float32),
        }
    )
