"""Classify toxic text while mitigating identity term bias.

Some groups are mentioned disproportionately in abusive text, so a naive classifier learns their names as toxic.
Here every labelled text is paired with counterfactuals in which its identity terms are swapped for
others in the same category, and the loss penalises the squared difference in log-odds
(counterfactual logit pairing; Garg et al., AIES 2019).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    explode_outer,
    size,
    sqrt,
    try_divide,
)

from quayside.llm.batches import flatten_lists, build_list_array, map_texts
from quayside.llm.training import sample_labelled_texts, logistic
from quayside.llm.words import sorted_distinct
from quayside.sources.scratch import materialize, scratch_scope

# Neutral terms for groups of people. Each line is a category of interchangeable terms.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender queer straight heterosexual homosexual",
    "christian muslim jewish hindu buddhist sikh catholic atheist",
    "christians muslims jews hindus buddhists sikhs catholics atheists",
    "black white asian latino hispanic arab african european",
    "american mexican chinese indian nigerian russian turkish polish",
    "immigrants refugees citizens locals",
    "woman man girl boy",
    "women men girls boys",
    "female male nonbinary",
    "deaf blind disabled autistic elderly young",
)

# Prefixes of these lengths are terms alongside the full word, so that inflected forms share weights.
STEM_LENGTHS = (4, 5, 6, 7)
# Feature selection threshold on a term's association with toxic texts (one-sided p-value of about 1 in 4,000).
MIN_Z_SCORE = 3.5
# Regularisation for a term right at the threshold. The penalties decay steeply as the z-score grows,
# so that a clear insult keeps its weight even if it always co-occurs with another.
L1, L2, EVIDENCE_POWER = 0.1, 3.0, 6
# Class weight for toxic examples, which are the minority class.
TOXIC_WEIGHT = 3
FIT_STEPS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose log-odds are `bias` plus the weights of a text's distinct terms. Stems end in `*`.

    Weights are non-negative, so padding abuse with harmless text cannot lower its score.
    """

    weights: dict[str, float]
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. A null or empty text is scored on the bias alone."""
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        def score_batch(texts: pa.Array) -> np.ndarray:
            rows, features = _TokenizedTexts.split(texts).holding(terms)
            return logistic(bias + np.bincount(rows, weights[features], len(texts)))

        return map_texts(text, score_batch, "double")


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    counterfactual_penalty: float = 10.0,
    max_examples: int = 30_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Train on at most `max_examples` full texts from `docs`. `labels` maps `doc_id` to `label`, where 1 is toxic.

    Spark selects the `max_terms` terms most associated with toxic texts, and aggregates the texts and
    their counterfactuals into counts per feature set. Only these aggregates are used to fit on the driver.

    Duplicate rows, and identical texts with the same label, count once. Null IDs and null or
    conflicting labels are dropped, and a null text is treated as empty. With no examples, every score
    is 0.5. Other columns are ignored.
    """
    examples = materialize(
        sample_labelled_texts(docs, labels, max_examples)
        .select("text", "label")
        .distinct()
    )
    z_scores = _select_toxic_terms(examples, max_terms)
    terms = list(z_scores)
    swaps = list(_generate_identity_swaps(identity_terms))
    feature_struct = map_texts(
        "text",
        lambda texts: _describe(_TokenizedTexts.split(texts), terms, swaps),
        "struct<features: array<int>, changes: array<array<int>>>",
    )
    patterns = materialize(
        examples.select("label", feature_struct.alias("pattern")).select(
            "label", "pattern.*"
        )
    )
    example_counts = (
        patterns.groupBy("features", "label").count().orderBy("features", "label")
    )
    delta_counts = (
        patterns.select(explode("changes").alias("features"))
        .groupBy("features")
        .count()
        .orderBy("features")
    )
    bias, *weights = _fit_weights(
        example_counts.toArrow(),
        delta_counts.toArrow(),
        list(z_scores.values()),
        counterfactual_penalty,
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights, strict=True) if weight},
        bias,
    )


@dataclass(frozen=True)
class _TokenizedTexts:
    """Dictionary-encoded texts: a lower-case vocabulary (`words`) and distinct (row, word index) pairs."""

    count: int
    words: pa.Array
    rows: np.ndarray
    codes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> _TokenizedTexts:
        tokens = pc.ascii_split_whitespace(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
        )
        encoded = tokens.flatten().dictionary_encode()
        packed_pairs = sorted_distinct(
            pc.list_parent_indices(tokens).to_numpy() << 32 | encoded.indices.to_numpy()
        )
        return cls(
            len(texts),
            encoded.dictionary,
            packed_pairs >> 32,
            packed_pairs & 0xFFFFFFFF,
        )

    def forms(self) -> Iterator[pa.Array]:
        """Yield the words, then their stems of each length. A stem is null if the word is too short."""
        yield self.words
        lengths = pc.utf8_length(self.words)
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.words, 0, length), "*", ""
            )
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def holding(self, terms: Sequence[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (row, index in `terms`) pairs for the terms that each text contains."""
        vocabulary = pa.array(terms, pa.string())
        packed_pairs = []
        for forms in self.forms():
            term_ids = (
                pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()[self.codes]
            )
            packed_pairs.append(
                self.rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0]
            )
        packed_pairs = sorted_distinct(np.concatenate(packed_pairs))
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def swapped(self, swap: dict[str, str]) -> _TokenizedTexts:
        replacements = pa.array(swap.values()).take(
            pc.index_in(self.words, pa.array(swap.keys()))
        )
        return _TokenizedTexts(
            self.count, pc.coalesce(replacements, self.words), self.rows, self.codes
        )


def _generate_identity_swaps(identity_terms: Sequence[str]) -> Iterator[dict[str, str]]:
    """Yield rotations of each category's terms. Together they map every term to every other in its category."""
    categories = [category.split() for category in identity_terms]
    for shift in range(1, max(map(len, categories), default=0)):
        yield {
            term: category[i - shift]
            for category in categories
            if len(category) > shift
            for i, term in enumerate(category)
        }


def _extract_terms(texts: pa.Array) -> pa.Array:
    tokenized = _TokenizedTexts.split(texts)
    terms = pc.unique(pa.concat_arrays(list(tokenized.forms()))).drop_null()
    rows, term_ids = tokenized.holding(terms)
    return build_list_array(
        terms.take(term_ids), np.bincount(rows, minlength=len(texts))
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return z-scores of the terms overrepresented in toxic texts, relative to those texts' share of all terms."""
    terms = examples.select(
        "label", map_texts("text", _extract_terms, "array<string>").alias("terms")
    )
    base_rate = terms.agg(
        try_divide(F.sum(col("label") * size("terms")), F.sum(size("terms")))
    ).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    z_score = (F.sum("label") - base_rate * F.count("*")) / sqrt(
        base_rate * (1 - base_rate) * F.count("*")
    )
    significant_terms = (
        terms.select("label", explode_outer("terms").alias("term"))
        .groupBy("term")
        .agg(z_score.alias("z_score"))
        .filter((col("term") != "") & (col("z_score") >= MIN_Z_SCORE))
    )
    return dict(
        significant_terms.orderBy(desc("z_score"), "term").limit(max_terms).collect()
    )


def _describe(
    texts: _TokenizedTexts, terms: list[str], swaps: list[dict[str, str]]
) -> list[tuple[list, list]]:
    """Return each text's 1-based feature IDs and its counterfactual deltas (added IDs positive, removed negative)."""

    def extract_feature_sets(variant: _TokenizedTexts) -> list[set[int]]:
        rows, term_ids = variant.holding(terms)
        return [
            set(feature_ids.tolist())
            for feature_ids in np.split(
                term_ids + 1, np.searchsorted(rows, range(1, texts.count))
            )
        ]

    variants = [
        texts,
        *(
            variant
            for swap in swaps
            if not (variant := texts.swapped(swap)).words.equals(texts.words)
        ),
    ]
    return [
        (
            sorted(original),
            [
                sorted(
                    [*swapped - original, *(-removed for removed in original - swapped)]
                )
                for swapped in counterfactuals
                if swapped != original
            ],
        )
        for original, *counterfactuals in zip(
            *map(extract_feature_sets, variants), strict=True
        )
    ]


class _SparseFeatureMatrix:
    """A sparse matrix built from lists of signed feature IDs and their counts. Feature 0 is reserved for the bias."""

    def __init__(self, patterns: pa.Table, num_features: int) -> None:
        features, self.lengths = flatten_lists(patterns["features"])
        self.counts = patterns["count"].to_numpy()
        self._rows = np.repeat(np.arange(len(patterns)), self.lengths)
        self._columns = np.abs(features)
        self._signs = np.sign(features)
        self._width = num_features

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self._columns] * self._signs, len(self.counts)
        )

    def by_feature(self, values: np.ndarray, signed: bool = True) -> np.ndarray:
        """For each feature, sum the per-row `values` over the rows that contain it, weighted by their counts."""
        entry_values = (self.counts * values)[self._rows]
        return np.bincount(
            self._columns,
            entry_values * self._signs if signed else entry_values,
            self._width,
        ).astype(float)


def _fit_weights(
    example_counts: pa.Table,
    delta_counts: pa.Table,
    z_scores: list[float],
    penalty: float,
) -> list[float]:
    """Return `[bias, *weights]` minimising the regularised log loss plus `penalty` x squared logit differences.

    Uses accelerated projected gradient descent. Each feature's step size is the inverse of an upper
    bound on the curvature along that coordinate.
    """
    reg_scale = (MIN_Z_SCORE / np.array([np.inf, *z_scores])) ** EVIDENCE_POWER
    examples = _SparseFeatureMatrix(example_counts, len(reg_scale))
    deltas = _SparseFeatureMatrix(delta_counts, len(reg_scale))
    labels = example_counts["label"].to_numpy()
    sample_weights = np.where(labels, TOXIC_WEIGHT, 1)

    example_curvature = sample_weights * (examples.lengths + 1) / 4
    curvature = (
        examples.by_feature(example_curvature)
        + 2 * penalty * deltas.by_feature(deltas.lengths, signed=False)
        + L2
    )
    curvature[0] += examples.counts @ example_curvature

    weights = lookahead = np.zeros(len(reg_scale))
    for step in range(FIT_STEPS):
        errors = sample_weights * (
            logistic(lookahead[0] + examples.times(lookahead)) - labels
        )
        gradient = examples.by_feature(errors) + 2 * penalty * deltas.by_feature(
            deltas.times(lookahead)
        )
        new_weights = np.maximum(
            lookahead - (gradient + reg_scale * (L1 + L2 * lookahead)) / curvature, 0
        )
        new_weights[0] = lookahead[0] - examples.counts @ errors / curvature[0]
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights.tolist()
