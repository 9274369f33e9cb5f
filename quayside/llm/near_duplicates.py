"""Group near-duplicate documents using bottom-k MinHash sketches and exact Jaccard similarity.

1. A single hash function maps each text's word shingles to 64-bit values. The smallest form its sketch.
2. Texts with identical shingle sets are deduplicated first, so each exact duplicate costs only one row.
3. An inverted index pairs up sketches, and the similarity estimated from their union yields candidate clusters.
4. Only the texts in those clusters are reread and verified against their full shingle sets.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    max_by,
    struct,
    xxhash64,
)

from quayside.llm.batches import build_list_array, map_texts
from quayside.llm.bounded import might_contain, stored
from quayside.llm.components import contract_to_stars, assign_clusters
from quayside.llm.set_links import find_exact_links, find_candidate_links
from quayside.llm.words import HashedWords, sorted_distinct
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import materialize


@stored
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    sketch_size: int = 64,
) -> DataFrame:
    """Return one row per `doc_id`, with `n_shingles`, `component_id`, `kept` and its input row count, `n_rows`.

    A text's shingle set holds its distinct n-grams of `shingle_words` words, split on ASCII whitespace
    with A-Z lower-cased; a shorter text is one shingle. Documents are linked if the Jaccard
    similarity of their full sets is at least `similarity`. `component_id` is the smallest id in the
    connected component, and that document is marked `kept`. The sketches miss a link with probability
    below one in a billion. Group size is unlimited: a large cluster is compared with its most
    representative member, and only unresolved documents are compared further, block by block.

    A null or blank text has no shingles and no links. Rows that share an id are one document, and
    if their texts differ, the one with the largest hash is used. Rows with a null id are excluded.
    Other columns are ignored.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"A similarity lies above 0 and up to 1, not at {similarity}")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.select("doc_id", "text").filter(isnotnull("doc_id"))
    sketches = materialize(
        texts.select(
            "doc_id",
            _version(),
            _build_shingle_set(shingle_words, sketch_size).alias("set"),
        )
        .groupBy("doc_id")
        .agg(count("*").alias("n_rows"), max_by("set", "version").alias("set"))
        .select("doc_id", "n_rows", "set.*")
    )
    distinct_sketches = materialize(
        sketches.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), first("values").alias("values"))
    )
    canonical_ids = distinct_sketches.select("digest", col("doc_id").alias("partner"))
    duplicate_links = lookup_join(
        sketches.select("doc_id", "digest"), canonical_ids, ["digest"], "inner"
    ).drop("digest")

    candidates = materialize(
        assign_clusters(find_candidate_links(distinct_sketches, threshold, sketch_size))
    )
    shingle_sets = materialize(
        texts.filter(might_contain(candidates, "doc_id"))
        .groupBy("doc_id")
        .agg(max_by("text", _version()).alias("text"))
        .join(candidates, "doc_id")
        .select("doc_id", "cluster", _build_shingle_set(shingle_words).alias("set"))
        .select("doc_id", "cluster", "set.size", "set.values")
    )
    star_edges = contract_to_stars(
        find_exact_links(shingle_sets, threshold).union(duplicate_links)
    )
    return sketches.join(star_edges, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("partner", "doc_id").alias("component_id"),
        isnull("partner").alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one unchanged row per group found by `near_duplicate_groups`, plus all rows with a null id.

    Only the rows to be dropped, and a few others, are shuffled.
    """
    groups = near_duplicate_groups(docs, **options)
    duplicates = groups.filter(~col("kept") | (col("n_rows") > 1))
    maybe_duplicate = isnotnull("doc_id") & might_contain(duplicates, "doc_id")
    deduplicated_df = (
        docs.filter(maybe_duplicate)
        .groupBy("doc_id")
        .agg(max_by(struct("*"), _version()).alias("row"))
        .join(groups.filter(~col("kept")), "doc_id", "left_anti")
    )
    return docs.filter(~maybe_duplicate).union(deduplicated_df.select("row.*"))


def _version() -> Column:
    return xxhash64("text").alias("version")


def _build_shingle_set(shingle_words: int, max_values: int | None = None) -> Column:
    """Return the `size`, 128-bit `digest` and sorted `values` of a text's shingle set.

    If `max_values` is set, `values` holds only that many of the smallest hashes.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        words = HashedWords.split(pc.ascii_lower(texts))
        *_, ngrams = words.ngrams(shingle_words)
        # Drop each text's leading padded n-grams. If all of them are padded, keep the last one.
        shingle_sets = [
            sorted_distinct(text_ngrams[min(shingle_words, len(text_ngrams)) - 1 :])
            for text_ngrams in np.split(ngrams, words.starts()[1:])
        ]
        truncated_sets = [values[:max_values] for values in shingle_sets]
        fields = {
            "size": pa.array([len(values) for values in shingle_sets]),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(values) for values in shingle_sets]
            ),
            "values": build_list_array(
                np.concatenate(truncated_sets),
                [len(values) for values in truncated_sets],
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    return map_texts(
        "text", shingle_batch, "struct<size: long, digest: binary, values: array<long>>"
    )
