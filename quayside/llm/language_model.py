"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The model counts every n-gram in the training texts and stays distributed throughout:

1. Texts are materialized as chunks of about half a million tokens.
2. Each chunk pre-aggregates its n-gram counts and partitions them into shards by hash.
   An n-gram is shuffled once per chunk, regardless of its frequency.
3. Each shard sums the counts and returns the totals to every chunk in request order.
4. A task needs only a chunk and its shard responses to estimate the chunk's token probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.functions.columns import is_true
from quayside.llm.batches import (
    flatten_lists,
    build_list_array,
    readable,
    slice_by_bytes,
)
from quayside.llm.bounded import stored
from quayside.llm.words import HashedWords
from quayside.session import default_settings
from quayside.sources.scratch import materialize

# Text roles: always counted; excluded from the counts while used to fit the weights; scored only.
RETAINED, DELETED, UNSEEN = range(3)
END_TOKEN = 1

CHUNK_BYTES = 2**22
SHARD_NGRAMS = 2**20
# Parquet is read thousands of rows at a time, so limit the number of chunks per file.
SMALL_FILE_CONFIG = {"spark.sql.files.maxRecordsPerFile": "8"}
COMPRESSION_CONFIG = {"spark.sql.parquet.compression.codec": "zstd"}

# Contexts of the same length share a bucket if their counts have the same bit length.
BUCKETS_PER_ORDER = 64


@stored
def language_model_scores(
    docs: DataFrame,
    training: Column,
    order: int = 2,
    folds: int = 10,
    max_steps: int = 50,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Score every `text` with a model of n-grams up to `order`, trained on the rows where `training` is true.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended.
    A token's probability interpolates a uniform distribution with the maximum-likelihood estimate of
    each order. The weights depend on the length and frequency of the longest known context. They are
    fitted by expectation-maximisation on one of `folds` training folds, which is excluded from the
    counts, until a step gains less than `tolerance` nats per token. Scoring uses all counts.

    Returns `doc_id`, `held_out` (not used for training), `n_tokens`, `n_known` (in-vocabulary tokens),
    `train_tokens`, `base_score` (log10 probability under add-one unigrams), `score` (under the model)
    and `perplexity`. N-grams are identified by 64-bit hashes and are never pruned.

    Every row is included and scored, even duplicates and rows with null ids. A null or blank text is
    just the end token, and texts are never truncated. A null in `training` is treated as false.
    Without training rows all scores are 0. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    in_first_fold = pmod(xxhash64("doc_id"), lit(folds)) == 0
    role = (
        when(~is_true(training), UNSEEN)
        .when(in_first_fold, DELETED)
        .otherwise(RETAINED)
    )
    chunks = docs.select(
        "doc_id", readable("text").alias("text"), role.alias("role")
    ).mapInArrow(
        _encode_chunks,
        f"role long, size long, doc_ids array<{id_type}>, lengths array<long>, words array<long>, codes array<int>",
    )
    with default_settings(docs.sparkSession, SMALL_FILE_CONFIG | COMPRESSION_CONFIG):
        chunks = materialize(chunks.withColumn("chunk", monotonically_increasing_id()))
    tokens_by_role = dict.fromkeys((RETAINED, DELETED), 0) | dict(
        chunks.groupBy("role").sum("size").collect()
    )

    with default_settings(docs.sparkSession, COMPRESSION_CONFIG):
        ngram_counts = materialize(
            _count_ngrams_by_shard(
                chunks, order, shards=1 + sum(tokens_by_role.values()) // SHARD_NGRAMS
            )
        )
    vocab_size_exprs = (
        zeroifnull(F.sum(name)) for name in ("retained_distinct", "total_distinct")
    )
    retained_vocab_size, total_vocab_size = (
        ngram_counts.filter(col("order") == 1).agg(*vocab_size_exprs).first()
    )

    in_deleted_fold = col("role") == DELETED
    events = _apply_per_chunk(
        chunks.filter(in_deleted_fold),
        ngram_counts.filter(in_deleted_fold).withColumnRenamed("retained", "counts"),
        partial(_build_ngram_events, tokens=tokens_by_role[RETAINED]),
        ", ".join(
            [
                "bucket long",
                "times long",
                *(f"estimate_{n} double" for n in range(1, order + 1)),
            ]
        ),
    )
    weights = _fit_mixture_weights(
        materialize(events), order, 1 / (retained_vocab_size + 1), max_steps, tolerance
    )

    scores = _apply_per_chunk(
        chunks,
        ngram_counts.withColumnRenamed("total", "counts"),
        partial(
            _score_chunk,
            tokens=tokens_by_role[RETAINED] + tokens_by_role[DELETED],
            vocabulary=total_vocab_size,
            weights=weights,
        ),
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk of same-role texts, with tokens dictionary-encoded as `codes` into `words`."""
    for batch in batches:
        for role in (RETAINED, DELETED, UNSEEN):
            texts = batch.filter(pc.equal(batch["role"], role))
            for chunk_slice in slice_by_bytes(texts["text"], CHUNK_BYTES):
                words = HashedWords.split(pc.ascii_lower(texts["text"][chunk_slice]))
                tokens = pa.array(
                    np.insert(words.hashes, np.cumsum(words.lengths), END_TOKEN)
                ).dictionary_encode()
                list_columns = {
                    "doc_ids": texts["doc_id"][chunk_slice],
                    "lengths": words.lengths + 1,
                    "words": tokens.dictionary,
                    "codes": tokens.indices,
                }
                yield pa.record_batch(
                    {"role": [role], "size": [len(tokens)]}
                    | {
                        name: build_list_array(values, [len(values)])
                        for name, values in list_columns.items()
                    }
                )


def _decode_tokens(chunk: pa.RecordBatch | pa.Table) -> HashedWords:
    words, codes, lengths = (
        flatten_lists(chunk[name])[0] for name in ("words", "codes", "lengths")
    )
    return HashedWords(words[codes], lengths)


def _count_ngrams_by_shard(chunks: DataFrame, order: int, shards: int) -> DataFrame:
    """Return the `total` and `retained` n-gram counts for each chunk, order and shard, ascending by hash."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            for n, ngrams in enumerate(_decode_tokens(chunk).ngrams(order), start=1):
                distinct, counts = np.unique(ngrams, return_counts=True)
                shard_ids, lengths = np.unique(
                    (distinct >> 32) * shards >> 32, return_counts=True
                )
                chunk_columns = {
                    name: chunk[name].take(np.zeros_like(shard_ids))
                    for name in ("chunk", "role")
                }
                shard_columns = {
                    "order": np.full_like(shard_ids, n),
                    "shard": shard_ids,
                }
                list_columns = {
                    "ngrams": build_list_array(distinct, lengths),
                    "counts": build_list_array(np.int32(counts), lengths),
                }
                yield pa.record_batch(chunk_columns | shard_columns | list_columns)

    key_schema = "chunk long, role long, order long, shard long"
    return (
        chunks.drop("doc_ids")
        .mapInArrow(
            build_requests, f"{key_schema}, ngrams array<long>, counts array<int>"
        )
        .groupBy("order", "shard")
        .applyInArrow(
            _aggregate_shard_counts,
            f"{key_schema}, total array<long>, total_distinct long, retained array<long>, retained_distinct long",
        )
    )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts. Only the first output row carries the shard's distinct counts."""
    (ngrams, lengths), (counts, _) = flatten_lists(requests["ngrams"]), flatten_lists(
        requests["counts"]
    )
    codes = np.unique(ngrams, return_inverse=True)[1]
    roles = requests["role"].to_numpy()
    responses = requests.drop_columns(["ngrams", "counts"])
    for name, count_mask, response_mask in [
        ("total", roles != UNSEEN, np.ones(len(roles), bool)),
        ("retained", roles == RETAINED, roles == DELETED),
    ]:
        sums = np.bincount(codes, counts * np.repeat(count_mask, lengths)).astype(
            np.int64
        )
        distinct_counts = np.count_nonzero(sums) * (np.arange(len(roles)) == 0)
        responses = responses.append_column(
            name,
            build_list_array(
                sums[codes[np.repeat(response_mask, lengths)]], lengths * response_mask
            ),
        )
        responses = responses.append_column(
            f"{name}_distinct", pa.array(distinct_counts)
        )
    return responses


def _apply_per_chunk(
    chunks: DataFrame,
    answers: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    grouped_counts = answers.select("chunk", "order", "shard", "counts").groupBy(
        "chunk"
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(grouped_counts)
        .applyInArrow(lambda chunk, chunk_counts: func(chunk, chunk_counts), schema)
    )


def _lookup_ngram_counts(words: HashedWords, answers: pa.Table) -> list[np.ndarray]:
    """Return, for each order, the corpus count of the n-gram ending at each token."""
    counts = []
    for n, ngrams in enumerate(words.ngrams(pc.max(answers["order"]).as_py()), start=1):
        counts_by_hash, _ = flatten_lists(
            answers.filter(pc.equal(answers["order"], n)).sort_by("shard")["counts"]
        )
        counts.append(counts_by_hash[np.unique(ngrams, return_inverse=True)[1]])
    return counts


def _estimate_probabilities(
    words: HashedWords, counts: list[np.ndarray], tokens: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate per order (0 for an unknown context)."""
    # Each text has one end token, so its count is the number of texts. A chunk always ends with one.
    n_texts = counts[0][-1]
    context_counts = [
        np.full_like(counts[0], tokens),
        *(words.preceding(lower_order, n_texts) for lower_order in counts[:-1]),
    ]
    buckets = np.zeros_like(counts[0])
    for n, context_count in enumerate(context_counts, start=1):
        np.copyto(
            buckets,
            n * BUCKETS_PER_ORDER + np.frexp(context_count)[1],
            where=context_count > 0,
        )
    return buckets, [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts, strict=True)
    ]


def _build_ngram_events(chunk: pa.Table, answers: pa.Table, tokens: int) -> pa.Table:
    """Return the bucket, frequency (`times`) and estimates of each distinct highest-order n-gram in the chunk."""
    words = _decode_tokens(chunk)
    buckets, estimates = _estimate_probabilities(
        words, _lookup_ngram_counts(words, answers), tokens
    )
    *_, longest_ngrams = words.ngrams(len(estimates))
    _, first_indices, frequencies = np.unique(
        longest_ngrams, return_index=True, return_counts=True
    )
    columns = {
        f"estimate_{n}": estimate[first_indices]
        for n, estimate in enumerate(estimates, start=1)
    }
    return pa.table({"bucket": buckets[first_indices], "times": frequencies} | columns)


def _fit_mixture_weights(
    events: DataFrame, order: int, uniform_prob: float, max_steps: int, tolerance: float
) -> np.ndarray:
    """Fit per-bucket weights for the uniform component and each order by expectation-maximisation.

    Every order whose context is known in the bucket gets a pseudocount of one, so no
    probability is ever 0, and a bucket without events weights those orders equally.
    """
    known_orders = np.arange((order + 1) * BUCKETS_PER_ORDER) // BUCKETS_PER_ORDER
    prior = (np.arange(order + 1) <= known_orders[:, None]).astype(float)
    weights, prev_log_likelihood = prior / prior.sum(axis=1, keepdims=True), -math.inf
    estimates = [
        lit(uniform_prob),
        *(col(f"estimate_{n}") for n in range(1, order + 1)),
    ]
    component_names = [f"part_{n}" for n in range(order + 1)]
    frequency = col("times")
    mixture_prob = sum(map(col, component_names))
    expected_counts_expr = array(
        *(F.sum(frequency * col(name) / mixture_prob) for name in component_names)
    ).alias("credit")

    for _ in range(max_steps):
        weighted_estimates = {
            name: _lookup_by_bucket(weights[:, n]) * estimates[n]
            for n, name in enumerate(component_names)
        }
        bucket_stats = (
            events.withColumns(weighted_estimates)
            .groupBy("bucket")
            .agg(
                expected_counts_expr,
                F.sum(frequency * log(mixture_prob)).alias("nats"),
                F.sum(frequency).alias("times"),
            )
            .collect()
        )
        expected_counts = prior.copy()
        for row in bucket_stats:
            expected_counts[row.bucket] += row.credit
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        log_likelihood = sum(row.nats for row in bucket_stats) / max(
            1, sum(row.times for row in bucket_stats)
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    return weights


def _lookup_by_bucket(values: np.ndarray) -> Column:
    """Look up the value for each row's `bucket`. The values are sent as JSON to avoid one JVM call per element."""
    return get(
        from_json(lit(str(values.tolist())), "array<double>"), col("bucket").cast("int")
    )


def _score_chunk(
    chunk: pa.Table,
    answers: pa.Table,
    tokens: int,
    vocabulary: int,
    weights: np.ndarray,
) -> pa.Table:
    words = _decode_tokens(chunk)
    counts = _lookup_ngram_counts(words, answers)
    buckets, estimates = _estimate_probabilities(words, counts, tokens)
    mixture_probs = sum(
        weights[buckets, n] * estimate
        for n, estimate in enumerate([1 / (vocabulary + 1), *estimates])
    )
    sum_per_text = partial(np.add.reduceat, indices=words.starts())
    return pa.table(
        {
            "doc_id": pc.list_flatten(chunk["doc_ids"]),
            "held_out": np.full(len(words.lengths), chunk["role"][0].as_py() == UNSEEN),
            "n_tokens": words.lengths,
            "n_known": sum_per_text(np.sign(counts[0])),
            "train_tokens": np.full_like(words.lengths, tokens),
            "base_score": sum_per_text(
                np.log10((counts[0] + 1) / (tokens + vocabulary + 1))
            ),
            "score": sum_per_text(np.log10(mixture_probs)),
        }
    )
