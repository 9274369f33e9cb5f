"""Vectorised tokenisation of text batches into 64-bit word and n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class HashedWords:
    """The flattened word `hashes` of a batch of texts, with each text's word count in `lengths`."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> HashedWords:
        """Split texts on ASCII whitespace and hash each word."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten().cast(pa.binary())
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        lengths = np.bincount(
            pc.list_parent_indices(token_lists).to_numpy()[non_empty],
            minlength=len(texts),
        )
        return cls(
            hashes.view(np.int64)[encoded.indices.to_numpy()[non_empty]], lengths
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def starts(self) -> np.ndarray:
        """Return each text's start offset in `hashes`."""
        return np.cumsum(self.lengths) - self.lengths

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-word `values` by one within each text, using `fill_value` for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.starts()[self.lengths > 0]] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """For n from 1 to `order`, yield the hashes of the n-grams ending at each word, left-padding each text."""
        ngram_hashes = self.hashes
        yield ngram_hashes
        for _ in range(order - 1):
            ngram_hashes = _splitmix64_finalize(
                _splitmix64_finalize(self.preceding(ngram_hashes, 0)) + self.hashes
            )
            yield ngram_hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of all 64 bits."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)
