"""Equi-joins that stay parallel when the join keys are skewed.

Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a
shuffle, which is not the case for a side that was just aggregated by the join key. The lookup, semi
and anti joins here therefore use null-safe equality, which Spark partitions differently from a
groupBy: the aggregated side is broadcast if it is small, and otherwise gets its own exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
)

from quayside.functions.columns import all_of, is_true, all_not_null
from quayside.operators.skew import find_hot_keys, deterministic_salt
from quayside.sources.tables import is_broadcastable

# Salts hash to arbitrary partitions, so each salt holds only a fraction of an average partition's rows.
SALTS_PER_SHARE = 8


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a table with one row per key, treating null keys as equal, as groupBy does."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = all_of(
        equal_null(key, alias) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of `lookup_df`, which has one or a few rows per key. Null keys never match."""
    return null_safe_join(df, lookup_df.filter(all_not_null(keys)), keys, how)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, including rows with a null key column."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_anti")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left or full join, salting hot keys on either side.

    AQE never splits a full join or the right side of a left join. For each hot key, the larger side
    is distributed over as many salt buckets as needed and the smaller side is replicated to each.
    """
    keys = list(keys)
    if is_broadcastable(right) and (how != "full" or is_broadcastable(left)):
        return left.join(right, keys, how)
    tagged_keys = left.select(*keys, lit(1).alias("_side")).union(
        right.select(*keys, lit(-1))
    )
    hot_keys = find_hot_keys(
        tagged_keys, keys, (F.sum("_side") >= 0).alias("_left_is_larger")
    )
    if hot_keys is None:
        return left.join(right, keys, how)

    joined = _add_salt(left, keys, hot_keys, True).join(
        _add_salt(right, keys, hot_keys, False), [*keys, "_salt"], how
    )
    # A replicated row always matches under some salt, so its unmatched replicas must be dropped.
    left_copy = col("_left_copy")
    right_copy = col("_right_copy")
    is_unmatched_replica = (left_copy & right_copy.isNull()) | (
        right_copy & left_copy.isNull()
    )
    return joined.filter(~is_true(is_unmatched_replica)).drop(
        "_salt", "_left_copy", "_right_copy"
    )


def _add_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, is_left: bool
) -> DataFrame:
    num_buckets = SALTS_PER_SHARE * col("_shares")
    is_replicated = is_true(all_not_null(keys) & (col("_left_is_larger") != is_left))
    salts = (
        when(is_replicated, sequence(lit(0), num_buckets - 1))
        .when(isnotnull("_left_is_larger"), array(pmod("_hash", num_buckets)))
        .otherwise(array(lit(0)))
    )
    hashed = df.withColumn("_hash", deterministic_salt(df.columns))
    return null_safe_join(hashed, broadcast(hot_keys), keys, "left").select(
        *df.columns,
        is_replicated.alias("_left_copy" if is_left else "_right_copy"),
        explode(salts).alias("_salt"),
    )
