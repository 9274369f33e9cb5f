"""Helpers that limit operators' broadcast size, shuffle volume and disk usage."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, shiftright, xxhash64

from quayside.session import default_settings
from quayside.sources.scratch import RollingCheckpoint, materialize, scratch_scope

SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

BITS_PER_ID = 32
MAX_BITMAP_BYTES = 2**25


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly, materialize its result and clean up intermediate data.

    Each step's shuffle files are deleted once it has written its table; those tables are deleted at the end.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONFIG), scratch_scope():
            return caller_context.run(materialize, operator(df, *args, **kwargs))

    return wrapper


def apply_in_chunks(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_row_bytes: Column,
    max_bytes: int,
    apply_chunk: Callable[[DataFrame, list[Row]], DataFrame],
) -> DataFrame:
    """Collect `lookup_df` in chunks that fit in memory and apply each to `df` with `apply_chunk`.

    If the lookup table exceeds `max_bytes`, it is hash-partitioned into chunks of about that size.
    `df` is checkpointed between chunks so that no process holds two chunks at a time.
    """
    total_bytes = lookup_df.agg(F.sum(lookup_row_bytes)).first()[0] or 1
    num_chunks = math.ceil(total_bytes / max_bytes)
    row_chunk_id = pmod(xxhash64(*lookup_df.columns), lit(num_chunks))
    checkpoint = RollingCheckpoint()
    for chunk_id in range(num_chunks):
        df = apply_chunk(
            checkpoint.save(df) if chunk_id else df,
            lookup_df.filter(row_chunk_id == chunk_id).collect(),
        )
    return df


def might_contain(ids_df: DataFrame, column: str) -> Column:
    """Build a single-hash Bloom filter predicate that tests whether the value of `column` occurs in `ids_df`.

    Applied before a join on that column, it avoids shuffling most long texts. The bitmap is capped at
    `MAX_BITMAP_BYTES`: false positives are rare but increase as it fills, and there are no false negatives.
    """
    num_words = min(MAX_BITMAP_BYTES // 8, ids_df.count() * BITS_PER_ID // 64 + 1)
    bit_index = pmod(xxhash64(column), lit(64 * num_words))
    nonzero_words = (
        ids_df.select(bit_index.alias("bit"))
        .groupBy(shiftright("bit", 6).alias("place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_words, np.int64)
    bitmap[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitmap = ids_df.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def is_set(bit_indices: pa.Array) -> pa.Array:
        indices = bit_indices.to_numpy()
        return pa.array(
            (broadcast_bitmap.value[indices >> 6] >> (indices & 63)) & 1 == 1
        )

    return is_set(bit_index)
