"""Fuzzy matching with blocking: find all pairs of strings within an edit distance of two.

In a small block, all pairs are compared. In a large block, strings are compared only if they share
a signature, which is guaranteed for strings within two edits. When many long strings share a
signature, such as branch names of a retail chain, it is refined with signatures of the removed text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode_outer,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from quayside.operators.joins import lookup_join, salted_join
from quayside.session import get_shuffle_partitions
from quayside.sources.scratch import materialize

MAX_EDITS = 2
SMALL_BLOCK = 32

# A string of n characters has about n^2/2 deletion signatures, so longer ones are split into segments.
SHORT_TEXT = 32
SEGMENTS = 10

# The length changes that two edits can cause in a pair of segments, where the net change is non-negative.
LENGTH_DELTAS = [
    (first_delta, second_delta)
    for first_delta in range(-MAX_EDITS, MAX_EDITS + 1)
    for second_delta in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first_delta) + abs(second_delta) <= MAX_EDITS
    and first_delta + second_delta >= 0
]


def find_fuzzy_matches(df: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Return `node` pairs (`src`, `dst`) in the same block whose `text` values are at most two edits apart.

    Input rows must be unique by block and text, and contain no nulls. Edits are counted in code points.
    """
    block_sizes = (
        df.groupBy(*blocking_keys)
        .agg(count("*").alias("block_size"))
        .filter(col("block_size") > 1)
    )
    indexed = materialize(
        lookup_join(df, block_sizes, blocking_keys, "inner")
        .repartition(
            get_shuffle_partitions(df.sparkSession), xxhash64(*blocking_keys, "text")
        )
        .select(
            monotonically_increasing_id().alias("row_no"),
            struct(*blocking_keys).alias("block"),
            "block_size",
            "text",
            "node",
        )
    )
    candidates = _candidates(indexed)
    details = indexed.select("row_no", struct("block", "text", "node"))
    pairs = lookup_join(
        lookup_join(candidates, details.toDF("one", "a"), ["one"]),
        details.toDF("other", "b"),
        ["other"],
    )
    return pairs.filter(
        (col("a.block") == col("b.block"))
        & (levenshtein("a.text", "b.text", MAX_EDITS) >= 0)
    ).select(col("a.node").alias("src"), col("b.node").alias("dst"))


def _candidates(indexed: DataFrame) -> DataFrame:
    """Return the distinct pairs of row IDs that share a signature, with `one` < `other`."""
    shorter_signatures = _generate_signatures(indexed, [(0, 0)])
    longer_signatures = _generate_signatures(indexed, LENGTH_DELTAS)
    segment_signatures = _generate_signatures(
        indexed.filter(F.length("text") > SHORT_TEXT), [(0, 0)]
    ).filter(isnotnull("cut_out"))
    frequent_signatures = materialize(
        segment_signatures.groupBy("signature")
        .count()
        .filter(col("count") > SMALL_BLOCK)
    )

    def refine_signatures(signatures_df: DataFrame, id_col: str) -> DataFrame:
        if frequent_signatures.isEmpty():
            return signatures_df.select("signature", col("row_no").alias(id_col))
        secondary_signatures = when(
            isnotnull("count"), _deletion_signatures(col("cut_out"))
        )
        exploded = lookup_join(
            signatures_df, frequent_signatures, ["signature"]
        ).withColumn("finer", explode_outer(secondary_signatures))
        return exploded.select(
            xxhash64("signature", "finer").alias("signature"),
            col("row_no").alias(id_col),
        )

    return (
        # Size estimates ignore the fan-out from exploding signatures, so hint a sort-merge join to prevent a broadcast.
        salted_join(
            refine_signatures(shorter_signatures, "one"),
            refine_signatures(longer_signatures, "other").hint("merge"),
            ["signature"],
        )
        .filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        .distinct()
    )


def _generate_signatures(
    indexed: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode each `row_no` into its `signature`s. For segment signatures, `cut_out` holds the removed text."""
    text, length = col("text"), F.length("text")

    def to_signature_struct(signature: Column) -> Column:
        return struct(
            signature.cast("bigint").alias("signature"),
            lit(None).cast("string").alias("cut_out"),
        )

    deletion_signatures = when(
        length <= SHORT_TEXT + MAX_EDITS,
        transform(_deletion_signatures(text), to_signature_struct),
    )
    segment_signatures = when(
        length > SHORT_TEXT, _segment_signatures(text, length_deltas)
    )
    signatures = when(
        col("block_size") <= SMALL_BLOCK, array(to_signature_struct(lit(0)))
    ).otherwise(
        concat(
            deletion_signatures.otherwise(array()),
            segment_signatures.otherwise(array()),
        )
    )
    exploded = indexed.select("block", "row_no", inline(signatures))
    return exploded.select(
        xxhash64("block", "signature").alias("signature"), "cut_out", "row_no"
    )


def _deletion_signatures(text: Column) -> Column:
    """Hash every variant of `text` with up to two characters deleted. Strings within two edits share a variant."""

    def generate_single_deletions(value: Column) -> Column:
        return transform(
            sequence(lit(0), F.length(value)),
            lambda prefix_length: concat(
                substr(value, lit(1), prefix_length), substr(value, prefix_length + 2)
            ),
        )

    variants = flatten(
        transform(generate_single_deletions(text), generate_single_deletions)
    )
    return array_distinct(transform(variants, lambda variant: xxhash64(variant)))


def _segment_signatures(
    text: Column, length_deltas: Sequence[tuple[int, int]]
) -> Column:
    """Hash `text` with each pair of segments removed, using the shorter string's boundaries shifted by `length_deltas`.

    Two edits affect at most two segments, so for some pair both strings keep the same three substrings.
    """
    split_specs_sql = ", ".join(
        f"array({first}, {second}, {first_delta}, {first_delta + second_delta})"
        for first, second in combinations(range(SEGMENTS), 2)
        for first_delta, second_delta in length_deltas
    )

    def build_signature(split_spec: Column) -> Column:
        first, second, first_delta, total_delta = (
            split_spec[index] for index in range(4)
        )

        def get_offset(segment: Column) -> Column:
            return floor(segment * (F.length(text) - total_delta) / SEGMENTS).cast(
                "int"
            )

        boundaries = [
            get_offset(first),
            get_offset(first + 1) + first_delta,
            get_offset(second) + first_delta,
            get_offset(second + 1) + total_delta,
        ]
        substrings = [
            substr(text, start + 1, end - start)
            for start, end in pairwise([lit(0), *boundaries, F.length(text)])
        ]
        signature = xxhash64(first, second, *substrings[::2])
        removed_text = concat(*substrings[1::2])
        return struct(signature.alias("signature"), removed_text.alias("cut_out"))

    return transform(expr(f"array({split_specs_sql})"), build_signature)
