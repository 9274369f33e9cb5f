"""Exact token counts for every prefix of a text, and token budget helpers built on them.

`with_prefix_counts` is the only step that needs the tokenizer. Its column can be stored, and
everything else here is a SQL expression over it.
"""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    element_at,
    get,
    greatest,
    left,
    lit,
    reverse,
    transform,
    when,
)

from quayside.functions.columns import as_column
from quayside.llm.batches import map_texts
from quayside.llm.bpe import PrefixCounter, check_supported

PREFIX_COUNTS = "prefix_counts"


def with_prefix_counts(
    docs: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add `prefix_counts`, where element i is the number of tokens in the first i characters of the text.

    Counts use the given `tokenizers` file and exclude added BOS/EOS tokens; a special token inside a text
    counts as one. The file is read on the driver and broadcast to the executors. No shuffle is needed.

    All rows are preserved, including duplicates. A null or empty text gives `[0]`, texts are never
    truncated, and an existing `prefix_counts` column is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    check_supported(definition)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so storing the counter there keeps its cache warm.
        if "counter" not in broadcast_state.value:
            # A previous job's counter has a reference cycle and would otherwise hold its memory until this task ends.
            gc.collect()
            broadcast_state.value["counter"] = PrefixCounter(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["counter"].counts(texts)

    return docs.withColumn(
        PREFIX_COUNTS, map_texts(text, count_prefix_tokens, "array<int>")
    )


def token_count() -> Column:
    """Return the number of tokens in the full text."""
    return element_at(PREFIX_COUNTS, -1).cast("long")


def prefix_token_count(position: Column | int) -> Column:
    """Return the number of tokens in the first `position` characters, or in the full text if it is shorter."""
    return coalesce(get(PREFIX_COUNTS, greatest(lit(position), lit(0))), token_count())


def max_prefix_length(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens, or 0 if none fits.

    Searches from the end, because a longer prefix may have fewer tokens than a shorter one.
    """
    size = F.size(PREFIX_COUNTS).cast("long")
    within_budget = transform(
        reverse(PREFIX_COUNTS), lambda count: count <= greatest(lit(budget), lit(0))
    )
    return when(token_count() <= budget, size - 1).otherwise(
        size - array_position(within_budget, True)
    )


def truncate_to_budget(budget: Column | int, text: Column | str = "text") -> Column:
    """Return the longest prefix of the text with at most `budget` tokens. Nulls are preserved."""
    return left(as_column(text), max_prefix_length(budget).cast("int"))
