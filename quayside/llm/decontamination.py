"""Detect benchmark contamination in training texts with an Aho-Corasick automaton.

Benchmark items and texts are normalised the same way: A-Z is lower-cased, and a word is a run of
ASCII letters, digits and non-ASCII characters. The automaton indexes every sliding window of item
words, so a single scan of a text finds all matches regardless of the number of items.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    col,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
)

from quayside.llm.batches import map_texts, readable
from quayside.llm.bounded import apply_in_chunks

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACE = ord(" ")
# Maps each UTF-8 byte to its lower-case form, or to a space if it is a word separator.
BYTE_NORMALIZATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xFF]", b" ", bytes(range(256)).lower()
)

PASSAGES_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
AUTOMATON_BYTES_PER_CHAR = 50


def with_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    item_fields: Sequence[str] = ("text",),
    max_automaton_bytes: int = 2**28,
) -> DataFrame:
    """Add columns describing the overlap between each row's `text` and the items in `benchmark`.

    An item has an `item_id` and the `item_fields`, such as a question and an answer. Fields are split
    into sliding windows of `window_words` words; a shorter, non-empty field is a single window.

    - `passages`: matched spans in ascending order, with overlaps merged. Each has word offsets
      (`first_word`, `end_word`) and character offsets into the original text (`start`, `end`), end-exclusive.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.
    - `n_words`: the number of words in the text.
    - `n_hit`: the number of words covered by a passage.

    `docs` is not shuffled. A benchmark that exceeds `max_automaton_bytes` is split into chunks, with
    one scan each; the result is the same, except that passages from different chunks are not merged.

    All rows are preserved, including duplicates, and texts are never truncated. Null or empty texts
    and fields have no words. An item with a null id is matched but omitted from `item_ids`. A window
    shared by several items reports all of them. Existing columns with these four names are overwritten.
    """
    windows = _build_benchmark_windows(benchmark, item_fields, window_words)
    initial_df = docs.withColumns(
        {
            "passages": array().cast(PASSAGES_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    window_bytes = AUTOMATON_BYTES_PER_CHAR * octet_length("window").cast("long")
    scanned_df = apply_in_chunks(
        initial_df, windows, window_bytes, max_automaton_bytes, _match_windows
    )
    return scanned_df.withColumn("n_hit", _count_covered_words(col("passages")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows with no `with_benchmark_passages` match, unchanged. Null and empty texts are kept."""
    wrapped_df = docs.select("text", struct("*").alias("row"))
    return (
        with_benchmark_passages(wrapped_df, benchmark, **options)
        .filter(size("passages") == 0)
        .select("row.*")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, item_fields: Sequence[str], window_words: int
) -> DataFrame:
    fields = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(readable, item_fields))).alias("field"),
    )
    words = regexp_extract_all(
        translate("field", ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )
    window_starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        window_starts,
        lambda start: array_join(F.slice("words", start, window_words), " "),
    )
    return (
        fields.select("item_id", words.alias("words"))
        .filter(size("words") > 0)
        .select("item_id", explode(windows).alias("window"))
        .distinct()
    )


def _match_windows(docs: DataFrame, windows: list[Row]) -> DataFrame:
    automaton = docs.sparkSession.sparkContext.broadcast(_build_automaton(windows))
    matches = map_texts(
        "text",
        lambda texts: [
            _scan(automaton.value, text.encode()) for text in texts.to_pylist()
        ],
        f"struct<n_words: long, passages: {PASSAGES_SCHEMA}, item_ids: array<string>>",
    )
    return docs.withColumns(
        {
            "n_words": matches["n_words"],
            "passages": sort_array(concat("passages", matches["passages"])),
            "item_ids": sort_array(array_union("item_ids", matches["item_ids"])),
        }
    )


def _build_automaton(windows: list[Row]) -> ahocorasick.Automaton | None:
    """Build an automaton mapping each window to its word count and item ids. Return None if there are no windows."""
    if not windows:
        return None
    item_ids_by_window = defaultdict(set)
    for item_id, window in windows:
        item_ids_by_window[window].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        words = window.encode().split()
        automaton.add_word(
            _join_padded_words(words), (len(words), frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. The result has one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan(
    automaton: ahocorasick.Automaton | None, text: bytes
) -> tuple[int, list[tuple], list[str]]:
    words = text.translate(BYTE_NORMALIZATION_TABLE).split()
    padded_text = _join_padded_words(words)
    spans = []
    item_id_sets = set()
    end_word = 0
    offset = 0
    for match_end, (length, item_ids) in (
        automaton.iter(padded_text) if automaton else ()
    ):
        end_word = end_word + padded_text.count(" ", offset, match_end)
        offset = match_end
        first_word = end_word - length
        while spans and spans[-1][1] > first_word:
            first_word = min(first_word, spans.pop()[0])
        spans.append((first_word, end_word))
        item_id_sets.add(item_ids)
    return (
        len(words),
        _add_char_offsets(spans, text) if spans else [],
        sorted(set().union(*item_id_sets)),
    )


def _add_char_offsets(spans: list[tuple[int, int]], text: bytes) -> list[tuple]:
    """Extend each word span with its start and end character offsets in the original text."""
    in_word = np.frombuffer(text.translate(BYTE_NORMALIZATION_TABLE), np.uint8) != SPACE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    boundaries -= np.searchsorted(continuation_bytes, boundaries)
    return [
        (first, end, int(boundaries[2 * first]), int(boundaries[2 * end - 1]))
        for first, end in spans
    ]


def _count_covered_words(passages: Column) -> Column:
    def merge_passage(acc: Column, passage: Column) -> Column:
        end = greatest(acc["end"], passage["end_word"])
        word_count = acc["words"] + end - greatest(acc["end"], passage["first_word"])
        return struct(word_count.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        passages, struct(zero.alias("words"), zero.alias("end")), merge_passage
    )["words"]
