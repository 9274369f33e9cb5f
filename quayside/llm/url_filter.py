"""URL allowlist and blocklist filtering, using a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from quayside.llm.batches import readable
from quayside.llm.bounded import apply_in_chunks

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TRIE_BYTES_PER_CHAR = 40

# Matches compare field by field, so the maximum is the longest match, with "block" winning ties over "allow".
MATCH_TYPE = pa.struct(
    [
        ("labels", pa.int32()),
        ("length", pa.int32()),
        ("verdict", pa.string()),
        ("rule", pa.string()),
    ]
)
# Each trie node is a dict of children keyed by host label or path segment. These sentinel keys link
# a host to its path subtree, and a directory to the rules that end in it.
PATHS, ENDINGS = 0, 1


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_trie_bytes: int = 2**28,
) -> DataFrame:
    """Add the `host` and `path` parsed from each row's `url`, the matching `rule`, and the `verdict`.

    The host spans from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path spans
    from there to `?` or `#`. User info and port are treated as part of the host.

    `rules` has a `rule` such as `example.org/ads/` and its `verdict`, "allow" or "block". A rule matches
    its host and all subdomains if its path is a prefix of the URL's. Precedence is longest host, then
    longest path, then "block". If no rule matches, `rule` is null and the verdict is `default`.

    The trie is broadcast, so `pages` is never shuffled. Rule sets larger than `max_trie_bytes` are
    applied in chunks, one pass per chunk, with the same result.

    All rows are kept, including duplicates. A null URL, or one without `://`, has an empty host and
    path. Rules containing nulls are ignored, and an unknown verdict raises ValueError. The four output
    columns overwrite existing columns of the same name.
    """
    _validate_verdict(default)
    host, path = (
        regexp_extract(readable("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    no_match = lit(None).cast(from_arrow_type(MATCH_TYPE))
    parsed = pages.withColumns(
        {"host": _lowercase_ascii(host), "path": path, "rule": no_match}
    )
    entries = rules.dropna(subset=["rule", "verdict"]).select(
        _lowercase_ascii(substring_index("rule", "/", 1)).alias("host"),
        regexp_replace("rule", "^[^/]+", "").alias("path"),
        "verdict",
    )
    entry_bytes = TRIE_BYTES_PER_CHAR * F.length(
        concat("host", "path", "verdict")
    ).cast("long")
    matched = apply_in_chunks(
        parsed, entries.distinct(), entry_bytes, max_trie_bytes, _apply_rules
    )
    return matched.withColumns(
        {"rule": col("rule.rule"), "verdict": coalesce("rule.verdict", lit(default))}
    )


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")


def _apply_rules(pages: DataFrame, entries: list[Row]) -> DataFrame:
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(entries))

    @arrow_udf(from_arrow_type(MATCH_TYPE))
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        return pa.array(
            [max(_find_matching_rules(trie.value, *url), default=None) for url in urls],
            MATCH_TYPE,
        )

    return pages.withColumn(
        "rule", greatest("rule", find_longest_match("host", "path"))
    )


def _build_trie(entries: list[Row]) -> dict:
    root = {}
    for host, path, verdict in entries:
        _validate_verdict(verdict)
        labels, (*directories, last_segment) = host.split("."), path.split("/")
        node = root
        for key in [*reversed(labels), PATHS, *directories, ENDINGS, len(last_segment)]:
            node = node.setdefault(key, {})
        match = (len(labels), len(path), verdict, host + path)
        node[last_segment] = max(match, node.get(last_segment, match))
    return root


def _find_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    """Yield all matching rules. A rule's last segment is a prefix match, so last segments are indexed by length."""
    host_node, segments = trie, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(PATHS)
        for segment in segments:
            if path_node is None:
                break
            for length, rules_by_prefix in path_node.get(ENDINGS, {}).items():
                if match := rules_by_prefix.get(segment[:length]):
                    yield match
            path_node = path_node.get(segment)
