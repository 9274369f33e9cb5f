"""Helpers for applying Python functions to a text column in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quayside.functions.columns import as_column

SLICE_BYTES = 2**21
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * SLICE_BYTES


def readable(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts. Each exceeds `target_bytes` by at most the size of its last text."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    start_indices = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*start_indices, len(texts)]))


def map_texts(
    text: Column | str, batch_fn: Callable[[pa.Array], Sequence], return_type: str
) -> Column:
    """Apply `batch_fn` as an Arrow UDF that maps an array of texts to one `return_type` value per text.

    Null texts are passed as empty strings. Sets `BATCH_BYTES_CONFIG_KEY` on the session if it is
    unset, because the JVM and Python each hold multiple off-heap copies of a batch.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts):
                yield pa.array(batch_fn(texts[batch_slice]), arrow_type)

    return map_batches(readable(text))


def build_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    values = pc.list_flatten(lists)
    lengths = pc.list_value_length(lists)
    return values.to_numpy(zero_copy_only=False), lengths.to_numpy(zero_copy_only=False)
