"""Detect credentials in text using known patterns and a randomness score.

Keys in an unknown format are distinguished from long identifiers by the log-likelihood ratio of two
character-level Markov models, one trained on random strings and one on ordinary identifiers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    get,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    substring,
    substring_index,
    transform,
    upper,
    xxhash64,
)

from quayside.llm.batches import map_texts, readable
from quayside.llm.training import sample_texts


class SecretPattern(NamedTuple):
    """A regex whose last capture group is a secret if it has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


# Secrets detectable by regex alone: values assigned to credential-like names, cloud access key IDs and long hex strings.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
# Any other long run of key characters is a secret only if the randomness model flags it.
RANDOM_STRING_PATTERN = SecretPattern("random", r"([A-Za-z0-9+/_-]{16,}={0,2})", 16)
SECRET_PATTERNS = (*KNOWN_PATTERNS, RANDOM_STRING_PATTERN)
# Segments without letters, such as dates and IDs in a path, plus the next two characters, whose trigrams overlap them.
PLAIN_NUMBERS = re.compile(r"(?<![A-Za-z0-9])[^A-Za-z]+(?![A-Za-z0-9]).{0,2}")
# A horizontal rule or a double underscore counts as one separator.
REPEATED_SEPARATOR = re.compile(r"([_-])\1+")

# Key characters, grouped by class. The space is the start-of-string padding.
CHAR_CLASSES = (" ", digits, ascii_lowercase, ascii_uppercase, "+", "/_-")
ALPHABET = "".join(CHAR_CLASSES)
CHAR_CODES = bytes.maketrans(ALPHABET.encode(), bytes(range(len(ALPHABET))))
# Interpolation weight of the character-class model, which keeps words in unseen languages from scoring as random.
CLASS_SHARE = 0.3

# Common key alphabets: hex, base 32, base 36, base 62, base 64 and letters only.
KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
    ascii_lowercase,
    ascii_uppercase,
    ascii_letters,
)
# Words that are common in source code identifiers, paths and settings.
IDENTIFIER_WORDS = """
    abstract access account adapter address application array async attribute authentication base buffer builder
    cache callback check class client column command component config connection content context controller count
    create current customer data database default delete description directory document download element engine
    environment error event exception factory field file filter format function get group handler header helper
    http image implementation index information initialize input instance interface internal international item
    java json key language layout length library list listener load local manager mapping maximum message method
    minimum model module name network node notification number object option order output package page parameter
    parser path process product project property provider public python query queue reader record reference
    registry release repository request resource response result retry schema search security server service
    session settings size source state static status storage stream string system table target template test text
    thread timeout transaction type update user utils validation value version view window with worker writer
""".split()

SECRETS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, secret versus identifier, of each character given the previous two."""

    log_ratios: np.ndarray
    threshold: float

    def log_ratio(self, string: str) -> float:
        """Return the log-likelihood ratio of a string of key characters, in nats per character."""
        return float(self._character_ratios(string).mean())

    def is_random(self, string: str, known_mask: np.ndarray | None = None) -> bool:
        """Return whether the ratio exceeds the threshold for the string or any substring long enough to be a key.

        This detects a key embedded in a path or identifier of any length. Plain numbers are never flagged,
        and characters already marked as secret in `known_mask` cannot raise a substring's score.
        """
        if not any(map(str.isalpha, string)):
            return False
        string = REPEATED_SEPARATOR.sub(r"\1", string.rstrip("="))
        return self.log_ratio(string) > self.threshold or self._has_random_stretch(
            string, known_mask
        )

    def _has_random_stretch(self, string: str, known_mask: np.ndarray | None) -> bool:
        ratios = self._character_ratios(string)
        min_length = RANDOM_STRING_PATTERN.min_length
        excluded = (
            np.zeros(len(string), bool)
            if known_mask is None
            else known_mask[: len(string)].copy()
        )
        for match in PLAIN_NUMBERS.finditer(string):
            excluded[match.start() : match.end()] = True
        ratios[excluded & (ratios > 0)] = 0
        # A substring exceeds the threshold if the cumulative excess is higher at its end than at its start.
        excess = np.append(0, np.cumsum(ratios - self.threshold, dtype=np.float64))
        return bool(
            (excess[min_length:] > np.minimum.accumulate(excess[:-min_length])).any()
        )

    def _character_ratios(self, string: str) -> np.ndarray:
        codes = np.frombuffer(f"  {string}".encode().translate(CHAR_CODES), np.uint8)
        return self.log_ratios[codes[:-2], codes[1:-1], codes[2:]]


def train_randomness_model(
    samples: DataFrame, threshold: float = 0.5
) -> RandomnessModel:
    """Fit two second-order Markov models on all `sample` strings, one per value of the `is_secret` label.

    Trigrams are counted in Spark, so the data collected to the driver is bounded by the alphabet size.
    Samples are split on characters outside the alphabet, duplicates count each time, and rows with a
    null are ignored. With no samples, nothing is classified as random.
    """
    runs = regexp_extract_all("sample", lit(f"[{re.escape(ALPHABET[1:])}]+"), 0)
    trigrams = regexp_extract_all(concat(lit("  "), "run"), lit("(?=(...))"), 1)
    trigram_counts = (
        samples.dropna(subset=["sample", "is_secret"])
        .select(col("is_secret").cast("boolean"), explode(runs).alias("run"))
        .select("is_secret", explode(trigrams).alias("triple"))
        .groupBy("is_secret", "triple")
        .count()
        .toArrow()
    )
    codes = np.frombuffer(
        "".join(trigram_counts["triple"].to_pylist()).encode().translate(CHAR_CODES),
        np.uint8,
    ).reshape(-1, 3)
    counts = np.zeros((2, *[len(ALPHABET)] * 3))
    counts[trigram_counts["is_secret"].to_numpy().astype(int), *codes.T] = (
        trigram_counts["count"].to_numpy()
    )
    identifier_probs, secret_probs = map(_transition_probabilities, counts)
    return RandomnessModel(
        np.log(secret_probs / identifier_probs).astype(np.float32), threshold
    )


def generate_default_samples(
    docs: DataFrame, max_documents: int = 2000, per_label: int = 40_000
) -> DataFrame:
    """Generate labelled training samples for an unlabelled corpus.

    Secrets are sampled evenly from the `KEY_ALPHABETS`. Negative samples are pairs of `IDENTIFIER_WORDS`
    plus at most `per_label` word pairs from `max_documents` texts, formatted in common identifier
    styles. Sampling from the texts adapts the model to the languages of the corpus.
    """
    spark = docs.sparkSession
    alphabet = get(
        lit(list(KEY_ALPHABETS)), (col("id") % len(KEY_ALPHABETS)).cast("int")
    )
    random_chars = transform(
        sequence(lit(1), lit(32)),
        lambda position: substring(
            alphabet, pmod(F.hash("id", position), F.length(alphabet)) + 1, 1
        ),
    )
    secrets = spark.range(per_label).select(
        array_join(random_chars, "").alias("sample"), lit(True).alias("is_secret")
    )

    word_pairs = regexp_extract_all(
        readable("text"), lit(r"(?<!\S)\p{L}\p{Ll}{1,14} \p{Ll}{2,15}\b"), 0
    )
    corpus_pairs = sample_texts(docs, docs.select("doc_id"), max_documents).select(
        explode(word_pairs).alias("pair")
    )
    identifier_word = explode(split(lit(" ".join(IDENTIFIER_WORDS)), " "))
    identifier_pairs = (
        spark.range(1)
        .select(identifier_word.alias("one"))
        .select("one", identifier_word.alias("other"))
    )
    pairs = corpus_pairs.distinct().orderBy(xxhash64("pair")).limit(per_label)
    pairs = pairs.union(identifier_pairs.select(concat_ws(" ", "one", "other")))
    return secrets.union(pairs.select(_format_identifier(lower("pair")), lit(False)))


def with_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each secret in `text`.

    Offsets are in characters and `end` is exclusive. Matches of the same kind never overlap; matches of
    different `KNOWN_PATTERNS` may. A random string is reported unless known patterns fully cover it.
    Its span is the whole run of key characters, including any path, since keys can contain slashes.
    Results are sorted by start offset, then in `SECRET_PATTERNS` order. The span of an assignment
    covers only its value, or with `whole_matches` runs from the name to the end of the value.

    No shuffle is needed. All rows are preserved, including duplicates, and texts are never truncated.
    A null or empty text has no secrets. An existing `secrets` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    secrets = map_texts(
        "text",
        lambda texts: _find_secrets(
            texts, RandomnessModel(**broadcast_model.value), whole_matches
        ),
        SECRETS_SCHEMA,
    )
    return docs.withColumn("secrets", secrets)


def redacted(
    text: Column | str, model: RandomnessModel, mask: str = "[SECRET]"
) -> Column:
    """Replace each secret in the text with `mask`, merging overlapping spans. Nulls are preserved."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(vars(model))

    def redact_batch(texts: pa.Array) -> list[str | None]:
        secrets = _find_secrets(texts, RandomnessModel(**broadcast_model.value))
        return [
            _mask_secrets(texts[row].as_py(), spans, mask) if spans else None
            for row, spans in enumerate(secrets)
        ]

    return coalesce(map_texts(text, redact_batch, "string"), text)


def _transition_probabilities(triples: np.ndarray) -> np.ndarray:
    """Estimate the probability of each character given the previous two, from trigram counts."""
    class_sizes = np.array([len(characters) for characters in CHAR_CLASSES])
    class_ids = np.repeat(np.arange(len(CHAR_CLASSES)), class_sizes)
    class_index = np.ix_(class_ids, class_ids, class_ids)
    class_counts = np.zeros([len(CHAR_CLASSES)] * 3)
    np.add.at(class_counts, class_index, triples)
    return (1 - CLASS_SHARE) * _smooth_witten_bell(
        triples
    ) + CLASS_SHARE * _smooth_witten_bell(class_counts)[class_index] / class_sizes[
        class_ids
    ]


def _smooth_witten_bell(triples: np.ndarray) -> np.ndarray:
    """Convert trigram counts to conditional probabilities, with Witten-Bell backoff to shorter contexts."""
    probs = np.full(len(triples), 1 / len(triples))
    for counts in (triples.sum(axis=(0, 1)), triples.sum(axis=0), triples):
        num_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
        probs = (counts + num_successors * probs) / (
            counts.sum(axis=-1, keepdims=True) + num_successors
        )
    return probs


def _format_identifier(pair: Column) -> Column:
    """Format a word pair in a common identifier style, occasionally with a year or version suffix."""
    first = substring_index(pair, " ", 1)
    second = substring_index(pair, " ", -1)
    styles = [
        concat(first, second),
        concat(first, initcap(second)),
        concat(initcap(first), initcap(second)),
        concat_ws("_", first, second),
        concat_ws("-", first, second),
        concat_ws("/", first, second),
        concat_ws("_", initcap(first), initcap(second)),
        upper(concat_ws("_", first, second)),
        upper(concat(first, second)),
    ]

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return pmod(F.hash(pair, lit(salt)), lit(num_buckets))

    suffixes = array(
        format_string("-%d", 1990 + hash_bucket("year", 40)),
        format_string("_v%d", hash_bucket("version", 10)),
    )
    identifier = get(array(*styles), hash_bucket("spelling", len(styles)))
    return concat_ws("", identifier, get(suffixes, hash_bucket("end", 20)))


def _find_secrets(
    texts: pa.Array, model: RandomnessModel, whole_matches: bool = False
) -> list[list[tuple[str, int, int]]]:
    value_spans = [[] for _ in range(len(texts))]
    match_spans = [[] for _ in range(len(texts))]
    for rule in SECRET_PATTERNS:
        pattern = re.compile(rule.pattern, re.ASCII)
        # Prefilter with Arrow, which rejects non-matching texts much faster than Python.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            text = texts[row].as_py()
            spans = [
                (match.start(), *match.span(match.lastindex))
                for match in pattern.finditer(text)
            ]
            if rule == RANDOM_STRING_PATTERN:
                known_mask = _build_coverage_mask(value_spans[row], len(text))
                spans = [
                    (match_start, start, end)
                    for match_start, start, end in spans
                    if not known_mask[start:end].all()
                    and model.is_random(text[start:end], known_mask[start:end])
                ]
            for match_start, start, end in spans:
                if end - start >= rule.min_length:
                    value_spans[row].append((rule.kind, start, end))
                    match_spans[row].append((rule.kind, match_start, end))
    return [
        sorted(secrets, key=lambda secret: secret[1])
        for secrets in (match_spans if whole_matches else value_spans)
    ]


def _build_coverage_mask(
    secrets: list[tuple[str, int, int]], length: int
) -> np.ndarray:
    covered = np.zeros(length, bool)
    for _, start, end in secrets:
        covered[start:end] = True
    return covered


def _mask_secrets(text: str, secrets: list[tuple[str, int, int]], mask: str) -> str:
    parts, offset = [], 0
    for _, start, end in secrets:
        if start >= offset:
            parts += [text[offset:start], mask]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
