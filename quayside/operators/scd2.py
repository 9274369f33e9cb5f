"""Type 2 slowly changing dimensions (SCD2): their definition, and loading them from a full extract.

A change never overwrites a row. The row is expired and a new row with the next version is inserted.
Besides its own columns, a dimension loaded from extracts has `inserted_timestamp`, `hash_value`,
`version`, `flag` and `updated_timestamp`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.columns import all_of, is_true, all_not_null
from quayside.functions.dates import timestamp_ntz_literal
from quayside.functions.hashing import row_hash
from quayside.operators.dedup import deduplicate_and_flag_conflicts, non_key_columns
from quayside.operators.joins import semi_join, lookup_join, salted_join
from quayside.sources.scratch import materialize

# The flag marks historical rows, so the current row has N.
CURRENT_FLAG = "N"
HISTORY_FLAG = "Y"


@dataclass(frozen=True)
class Dimension:
    """A dimension's business key, and the tracked columns whose changes create a new version."""

    keys: Sequence[str]
    tracked: Sequence[str]
    null_token: str | None = None

    def hash(self) -> Column:
        """Return the hash of a row's tracked columns."""
        return row_hash(self.tracked, self.null_token)

    def incoming(self, source: DataFrame) -> Column:
        """Pack a source row's non-key columns and its `hash_value` into the struct `new`."""
        return struct(
            *non_key_columns(source, self.keys), self.hash().alias("hash_value")
        ).alias("new")

    def stored(self, target: DataFrame) -> Column:
        """Pack a target row's non-key columns into the struct `old`."""
        return struct(*non_key_columns(target, self.keys)).alias("old")

    def row_of(self, target: DataFrame, struct_col: str, **overrides: Column) -> Column:
        """Build a struct with the schema of `target` from the key and `overrides`, filling the rest from `struct_col`."""
        explicit_fields = {key.lower(): col(key) for key in self.keys} | overrides

        def resolve_field(name: str) -> Column:
            return (
                explicit_fields[name.lower()]
                if name.lower() in explicit_fields
                else col(struct_col)[name]
            )

        return struct(
            *(
                resolve_field(name).cast(dtype).alias(name)
                for name, dtype in target.dtypes
            )
        )


def is_current() -> Column:
    """Return a predicate that matches a dimension's current rows."""
    return col("flag") == CURRENT_FLAG


def join_current_rows(
    source: DataFrame, target: DataFrame, dimension: Dimension, how: str = "full"
) -> DataFrame:
    """Join source rows to the current target rows on the business key.

    Returns the key, each side's other columns as the structs `new` (with its `hash_value`) and
    `old`, and the `change` type: new, absent, changed, unchanged, or undecided if the target hash is null.
    """
    keys = dimension.keys
    incoming = source.select(*keys, dimension.incoming(source))
    current = target.filter(is_current()).select(*keys, dimension.stored(target))
    return salted_join(incoming, current, keys, how).withColumn(
        "change",
        when(isnull("old"), "new")
        .when(isnull("new"), "absent")
        .when(isnull("old.hash_value"), "undecided")
        .when(col("old.hash_value") == col("new.hash_value"), "unchanged")
        .otherwise("changed"),
    )


def _build_new_version(
    dimension: Dimension, target: DataFrame, version: Column, run_time: datetime
) -> Column:
    return dimension.row_of(
        target,
        "new",
        inserted_timestamp=timestamp_ntz_literal(run_time),
        version=version,
        flag=lit(CURRENT_FLAG),
        updated_timestamp=lit(None),
    )


def _build_expired_version(
    dimension: Dimension, target: DataFrame, run_time: datetime
) -> Column:
    return dimension.row_of(
        target,
        "old",
        flag=lit(HISTORY_FLAG),
        updated_timestamp=timestamp_ntz_literal(run_time),
    )


def rewrite(
    source: DataFrame,
    target: DataFrame,
    dimension: Dimension,
    run_time: datetime,
    strict: bool = False,
) -> DataFrame:
    """Apply an extract by comparing row hashes and return the full dimension. Absent members stay current.

    A single join classifies every row, and history is never shuffled. A target row with an unknown
    flag, or a matched one with no hash, is dropped, or raises an error if `strict` is set.
    """
    change = col("change")
    version = when(change == "new", 1).otherwise(col("old.version") + 1)
    on_missing_hash = (
        raise_error("A current row has no hash_value") if strict else lit(None)
    )
    existing_row = (
        when(change == "changed", _build_expired_version(dimension, target, run_time))
        .when(change.isin("unchanged", "absent"), dimension.row_of(target, "old"))
        .when(change == "undecided", on_missing_hash)
    )
    new_row = when(
        change.isin("new", "changed"),
        _build_new_version(dimension, target, version, run_time),
    )
    merged = (
        join_current_rows(source, target, dimension)
        .select(explode(array(existing_row, new_row)).alias("row"))
        .filter(isnotnull("row"))
        .select("row.*")
    )
    is_history = col("flag") == HISTORY_FLAG
    if strict:
        has_valid_flag = col("flag").isin(CURRENT_FLAG, HISTORY_FLAG)
        is_history = when(has_valid_flag, is_history).otherwise(
            raise_error("A stored row has an unknown flag")
        )
    return target.filter(is_history).unionByName(merged)


def compute_rewrite_counts(
    source: DataFrame, target: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row of counts that reconciles the target's `opening_rows` with the result of `rewrite`.

    `new_rows` and `changed_rows` count inserted versions, `extra_rows` the duplicates created when a target
    row matches several source rows, and `lost_rows` the rows dropped for an unknown flag or a missing hash.
    """
    change = col("change")
    has_hash = isnotnull("hash_value")
    joined = join_current_rows(source, target, dimension).select(
        "change", "old.hash_value"
    )
    combined = joined.unionByName(
        target.select("flag", "hash_value"), allowMissingColumns=True
    )

    def count_matched(condition: Column) -> Column:
        return count_if(is_current() & condition) - count_if(
            (change == "absent") & condition
        )

    has_bad_flag = change.isNull() & ~is_true(
        col("flag").isin(CURRENT_FLAG, HISTORY_FLAG)
    )
    return combined.agg(
        count_if(change.isNull()).alias("opening_rows"),
        count_if(change == "new").alias("new_rows"),
        count_if(change == "changed").alias("changed_rows"),
        (count_if(change.isin("changed", "unchanged")) - count_matched(has_hash)).alias(
            "extra_rows"
        ),
        (count_if(has_bad_flag) + count_matched(~has_hash)).alias("lost_rows"),
    )


class SyncResult(NamedTuple):
    """The full updated dimension, and the skipped source rows with their `reason`."""

    rows: DataFrame
    skipped: DataFrame


def synchronize(
    source: DataFrame, target: DataFrame, dimension: Dimension, run_time: datetime
) -> SyncResult:
    """Apply an extract by comparing tracked values. This is idempotent and never drops a target row.

    Unlike `rewrite`, this expires members missing from the extract, continues a returning member's
    version numbers from its history, and skips keys that contain a null or have conflicting rows.
    """
    keys = list(dimension.keys)
    deduplicated = deduplicate_and_flag_conflicts(
        source.filter(all_not_null(keys)), keys
    )
    incoming = materialize(
        deduplicated.select(*keys, dimension.incoming(source), "has_rivals")
    )

    is_updatable = is_true(is_current()) & all_not_null(keys)
    joined = lookup_join(
        target.filter(is_updatable).select(*keys, dimension.stored(target)),
        incoming,
        keys,
    )
    is_unchanged = all_of(
        col("old")[name].eqNullSafe(col("new")[name]) for name in dimension.tracked
    )
    stays_current = isnotnull("new") & (is_unchanged | col("has_rivals"))
    existing_row = when(stays_current, dimension.row_of(target, "old")).otherwise(
        _build_expired_version(dimension, target, run_time)
    )
    updated_target = target.filter(~is_updatable).unionByName(
        materialize(joined.select(inline(array(existing_row))))
    )

    key_status = updated_target.groupBy(keys).agg(
        F.max("version").alias("last_version"), bool_or(is_current()).alias("stays")
    )
    to_insert = lookup_join(
        incoming.filter(~col("has_rivals")), key_status, keys
    ).filter(~is_true(col("stays")))
    new_row = _build_new_version(
        dimension, target, zeroifnull("last_version") + 1, run_time
    )

    null_key_rows = source.filter(~all_not_null(keys)).withColumn(
        "reason", lit("null_key")
    )
    conflicting_rows = semi_join(
        source, incoming.filter("has_rivals"), keys
    ).withColumn("reason", lit("rival_rows"))
    return SyncResult(
        updated_target.unionByName(to_insert.select(inline(array(new_row)))),
        null_key_rows.union(conflicting_rows),
    )


def find_changed_columns(
    source: DataFrame, target: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per tracked value that differs from the current row, flagging changes the hash misses."""

    def diff_column(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        diff = struct(
            lit(name.lower()).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return when(~old.eqNullSafe(new), diff)

    return (
        join_current_rows(source, target, dimension, "inner")
        .select(
            *dimension.keys,
            col("old.version").alias("target_version"),
            (col("change") == "unchanged").alias("missed_by_hash"),
            explode(array(*map(diff_column, dimension.tracked))).alias("difference"),
        )
        .filter(isnotnull("difference"))
        .select(*dimension.keys, "target_version", "difference.*", "missed_by_hash")
    )


def find_invalid_members(target: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the keys that violate the dimension's integrity rules, with diagnostic counts."""
    row_count = col("row_count")
    per_version = target.groupBy(*dimension.keys, "version").agg(
        count("*").alias("row_count"),
        count_if(is_current()).alias("current_rows"),
        count_if(~is_true(col("flag").isin(CURRENT_FLAG, HISTORY_FLAG))).alias(
            "bad_flag_rows"
        ),
        count_if(~col("hash_value").eqNullSafe(dimension.hash())).alias(
            "bad_hash_rows"
        ),
    )
    count_cols = ["row_count", "current_rows", "bad_flag_rows", "bad_hash_rows"]
    has_contiguous_versions = (
        (F.min("version") == 1)
        & (F.max("version") == F.sum(row_count))
        & (count("version") == F.sum(row_count))
    )
    is_valid = (
        all_not_null(dimension.keys)
        & (col("current_rows") == 1)
        & (col("bad_flag_rows") + col("bad_hash_rows") == 0)
        & col("versions_ok")
    )
    return (
        per_version.groupBy(*dimension.keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            is_true(has_contiguous_versions).alias("versions_ok"),
        )
        .filter(~is_valid)
    )
