"""Deduplication by key, implemented as aggregations so that rows are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns of `df` that are not in `keys`. Matching is case-insensitive, as in Spark."""
    key_names = {key.lower() for key in keys}
    return [name for name in df.columns if name.lower() not in key_names]


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by `order_by`, breaking ties on the remaining columns. Nulls sort lowest."""
    sort_key = struct(*order_by, *non_key_columns(df, [*keys, *order_by]))
    deduplicated = df.groupBy(*keys).agg(F.max(sort_key).alias("_kept"))
    return deduplicated.select(*keys, "_kept.*").select(df.columns)


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the smallest row per key by `order_by` (nulls last), adding any `aggregates` over the whole group."""
    nulls_last = (expr for name in order_by for expr in (isnull(name), name))
    min_row = F.min(
        struct(*nulls_last, *non_key_columns(df, [*keys, *order_by]))
    ).alias("_kept")
    values = (col("_kept")[name].alias(name) for name in non_key_columns(df, keys))
    return (
        df.groupBy(*keys).agg(min_row, *aggregates).select("*", *values).drop("_kept")
    )


def deduplicate_and_flag_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, setting `has_rivals` to true if the key had conflicting rows."""
    values = struct(*non_key_columns(df, keys))
    return (
        df.groupBy(*keys)
        .agg(F.min(values).alias("_least"), F.max(values).alias("_greatest"))
        .select(
            *keys, "_least.*", (col("_least") != col("_greatest")).alias("has_rivals")
        )
    )
