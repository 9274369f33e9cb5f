"""Count the byte-pair encoding (BPE) tokens in every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is unchanged
when re-encoded in isolation (Berglund and van der Merwe, 2023). The encoding of a prefix is
therefore that of a shorter prefix plus the unique compatible token that ends at that position.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Hashable
from itertools import zip_longest
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.batches import build_list_array

# The (type, pattern) normalizer and pre-tokenizer steps that a supported tokenizer file must define.
# Pre-tokenization splits text into pieces: contractions, runs of letters, single digits and runs of other symbols.
PREPROCESSING_STEPS = [
    ("NFC", None),
    ("Replace", {"Regex": r"\s+"}),
    ("Lowercase", None),
    ("Split", {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}),
    ("ByteLevel", None),
]
# The only pieces that split into multiple pieces when truncated.
CONTRACTIONS = ("'re", "'ve", "'ll")
# Fast path: most words start with a piece that needs no tokenizer call and is shared by many other words.
LATIN_PIECE = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^!-~])")

# Size limits for the per-word and token-pair caches.
CACHE_BYTES = 2**26
BYTES_PER_WORD = 120
MAX_CACHED_PAIRS = 2**19

# Tokenizer files encode non-printable bytes as code points starting at U+0100.
NON_PRINTABLE_BYTES = dict(
    enumerate(
        (byte for byte in range(256) if not chr(byte).isprintable() or byte == 32),
        0x100,
    )
)
CONTINUATION = 0b10

NO_TOKEN = -1
UNMERGED = (-1, NO_TOKEN, NO_TOKEN)
LAST_TOKEN, WHILE_OPEN, WHEN_ENDED, BY_BYTE = range(4)


def check_supported(definition: str) -> None:
    """Raise ValueError unless the tokenizer definition is a BPE model that uses exactly `PREPROCESSING_STEPS`."""
    config = json.loads(definition)
    steps = (config.get("normalizer") or {}).get("normalizers", [])
    steps += (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if (
        config["model"]["type"] != "BPE"
        or [(step["type"], step.get("pattern")) for step in steps]
        != PREPROCESSING_STEPS
    ):
        raise ValueError(
            "Prefix counts need a BPE tokenizer that lower-cases words and drops white space"
        )


class PrefixCounter:
    """Counts tokens per prefix for the tokenizer in `definition`, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._normalize = tokenizer.normalizer.normalize_str
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = _MergeTable(config["model"])
        self._steps = _Cache(self._word_steps)
        self._cached_bytes = 0

    def counts(self, texts: pa.Array) -> pa.ListArray:
        """Return a list per text, where element i is the token count of its first i characters."""
        # Evict the newest entries first: the words seen earliest are the most frequent.
        if self._cached_bytes > CACHE_BYTES:
            while self._cached_bytes > CACHE_BYTES * 3 // 4:
                self._cached_bytes -= _estimate_cache_bytes(self._steps.popitem()[0])

        space_delimited = pc.replace_substring(
            pc.replace_substring(texts, "\n", " "), "\t", " "
        )
        words = pc.split_pattern(space_delimited, " ").flatten().dictionary_encode()
        # Sort the words so that each reuses the DP rows of the prefix it shares with the previous one.
        sort_indices = pc.sort_indices(words.dictionary).to_numpy()
        deltas = pa.array(
            map(
                self._steps.__getitem__,
                words.dictionary.take(sort_indices).to_numpy(zero_copy_only=False),
            )
        )
        space_prefixed_deltas = pc.binary_join_element_wise(
            _delta_encode([0, 0]), deltas.take(np.argsort(sort_indices)), b""
        )

        lengths = pc.utf8_length(texts).to_numpy() + 1
        flat_deltas = np.frombuffer(
            space_prefixed_deltas.take(words.indices).buffers()[2],
            np.int16,
            lengths.sum(),
        )
        totals = flat_deltas.cumsum(dtype=np.int32)
        return build_list_array(
            totals - np.repeat(totals[np.cumsum(lengths) - lengths], lengths), lengths
        )

    def _word_steps(self, word: str) -> bytes:
        """Return the token count delta for each character. An incomplete special token counts as plain text."""
        self._cached_bytes += _estimate_cache_bytes(word)
        if match := LATIN_PIECE.match(word):
            piece = match[0].lower()
            if piece == word:
                return _delta_encode(self._merges.prefix_counts(piece))
            return self._steps[piece] + self._steps[word[len(piece) :]]
        parts, deltas = self._specials.split(word), []
        for plain_text, special_token in zip_longest(
            parts[::2], parts[1::2], fillvalue=""
        ):
            counts = self._plain_counts(plain_text + special_token[:-1])
            if special_token:
                counts.append(counts[len(plain_text)] + 1)
            deltas.append(_delta_encode(counts))
        return b"".join(deltas)

    def _plain_counts(self, text: str) -> list[int]:
        normalized = self._normalize(text)
        counts = self._normal_counts(normalized)
        if normalized == text.lower() and len(normalized) == len(text):
            return counts
        return self._realigned(text, normalized, counts)

    def _normal_counts(self, normalized: str) -> list[int]:
        counts = [0]
        for _, (start, end) in self._pieces(normalized):
            piece = normalized[start:end]
            base_count, piece_counts = counts[-1], self._merges.prefix_counts(piece)
            if piece in CONTRACTIONS:
                piece_counts[2] = self._normal_counts(piece[:2])[-1]
            counts += [base_count] * (start + 1 - len(counts))
            counts += [base_count + count for count in piece_counts[1:]]
        return counts + counts[-1:] * (len(normalized) + 1 - len(counts))

    def _realigned(self, text: str, normalized: str, counts: list[int]) -> list[int]:
        """Map counts back to the original character offsets when normalization shifts them.

        A prefix that separates a letter from its combining marks is not a prefix of the normalized
        text, so its last pieces are recounted.
        """
        piece_starts = [0, *(start for _, (start, _) in self._pieces(normalized))]
        aligned_counts = [0]
        offset = 0
        cluster = ""
        normalized_cluster = ""
        for char in text:
            is_base = not unicodedata.combining(unicodedata.normalize("NFD", char)[0])
            if is_base and self._normalize(
                cluster + char
            ) == normalized_cluster + self._normalize(char):
                offset = offset + len(normalized_cluster)
                cluster = ""
            cluster += char
            normalized_cluster = self._normalize(cluster)
            if normalized.startswith(normalized_cluster, offset):
                aligned_counts.append(counts[offset + len(normalized_cluster)])
            else:
                recount_start = piece_starts[
                    bisect_right(piece_starts, max(0, offset - len(CONTRACTIONS[0])))
                    - 1
                ]
                aligned_counts.append(
                    counts[recount_start]
                    + self._normal_counts(
                        normalized[recount_start:offset] + normalized_cluster
                    )[-1]
                )
        return aligned_counts


class _MergeTable:
    """A BPE vocabulary with the merge rule that produces each token."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rank = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._made_by = {
            vocab[left + right]: (rank, vocab[left], vocab[right])
            for rank, (left, right) in enumerate(merges)
        }
        self._forget()

        unreachable_tokens = set()
        for token, (rank, *pair) in self._made_by.items():
            if unreachable_tokens.intersection(pair) or not self._stay_apart(
                *pair, rank
            ):
                unreachable_tokens.add(token)
        self._ids = {
            _token_to_bytes(token_text): token
            for token_text, token in vocab.items()
            if token not in unreachable_tokens
        }
        self._beginnings = {
            token_bytes[:length]
            for token_bytes in self._ids
            for length in range(len(token_bytes) + 1)
        }
        self._word_end = end_of_word_suffix.encode()

    def prefix_counts(self, piece: str) -> list[int]:
        """Return the token count of each prefix of `piece`, treating the prefix as a complete word."""
        if self._pairs_judged > MAX_CACHED_PAIRS:
            self._forget()
        # One DP row per byte: the last token and count if the word continues, the count if it ends, and the transitions.
        table, piece_bytes = self._table, piece.encode()
        common_length = _common_prefix_length(piece_bytes, self._previous)
        del table[common_length + 1 :]
        self._previous, transitions = piece_bytes, table[-1][BY_BYTE]
        for byte in piece_bytes[common_length:]:
            transitions, inner_candidates, final_candidates = transitions[byte]
            for final_offset, _, can_follow in final_candidates:
                if can_follow[table[final_offset][LAST_TOKEN]]:
                    break
            for inner_offset, token, can_follow in inner_candidates:
                if can_follow[table[inner_offset][LAST_TOKEN]]:
                    break
            table.append(
                (
                    token,
                    table[inner_offset][WHILE_OPEN] + 1,
                    table[final_offset][WHILE_OPEN] + 1,
                    transitions,
                )
            )
        if len(piece_bytes) == len(piece):
            return [row[WHEN_ENDED] for row in table]
        return [
            row[WHEN_ENDED]
            for row, next_byte in zip(table, piece_bytes + b" ")
            if next_byte >> 6 != CONTINUATION
        ]

    def _forget(self) -> None:
        self._after = _Cache(
            lambda trailing_bytes: _Cache(
                lambda byte: self._endings(trailing_bytes + bytes([byte]))
            )
        )
        self._candidates, self._pairs_judged = {}, 0
        self._previous, self._table = b"", [(NO_TOKEN, 0, 0, self._after[b""])]

    def _endings(
        self, trailing_bytes: bytes
    ) -> tuple[_Cache, list[tuple], list[tuple]]:
        """Return the next-byte transitions, and the word-internal and word-final tokens that end `trailing_bytes`."""
        suffixes = [
            trailing_bytes[start:]
            for start in range(len(trailing_bytes))
            if trailing_bytes[start:] in self._beginnings
        ]
        inner_candidates, final_candidates = (
            [
                self._candidate(self._ids[suffix + end_marker], len(suffix))
                for suffix in suffixes
                if suffix + end_marker in self._ids
            ]
            for end_marker in (b"", self._word_end)
        )
        return self._after[suffixes[0]], inner_candidates, final_candidates

    def _candidate(self, token: int, length: int) -> tuple[int, int, _Cache]:
        """Return the token's negative start offset, the token, and a cache of whether it can follow a given token."""
        if token not in self._candidates:
            self._candidates[token] = (
                -length,
                token,
                _Cache(lambda left: self._stay_apart(left, token, math.inf)),
            )
        return self._candidates[token]

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Check that no merge ranked below `rank_limit` crosses the two tokens' boundary, by undoing their merges."""
        self._pairs_judged += 1
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._made_by.get(left, UNMERGED)
            right_rank, right_start, _ = self._made_by.get(right, UNMERGED)
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


class _Cache(dict):
    """A dict that computes and memoizes missing values on lookup."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self[key] = self._compute(key)
        return value


def _estimate_cache_bytes(word: str) -> int:
    return BYTES_PER_WORD + 3 * len(word)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    return (
        length
        - (
            (
                int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
            ).bit_length()
            + 7
        )
        // 8
    )


def _delta_encode(counts: list[int]) -> bytes:
    return array("h", list(map(sub, counts[1:], counts))).tobytes()


def _token_to_bytes(token_text: str) -> bytes:
    return token_text.translate(NON_PRINTABLE_BYTES).encode("latin-1")
