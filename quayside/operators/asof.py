"""Point-in-time (as-of) joins against versioned master records.

Short histories are collected into one array per key and matched with a regular lookup join. Each
join has a separate strategy for long histories that avoids comparing a row with every version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from quayside.functions.columns import all_not_null
from quayside.operators.dedup import deduplicate_by_max
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import previous_non_null, with_running_aggregates

# Maximum number of versions per key in a short history.
SHORT_HISTORY = 100

# Day numbers are 32-bit integers, i.e. eight base-16 digits.
DIGIT_BITS = 4
DAY_DIGITS = 8


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, as_of: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key with `since` <= `as_of`.

    Adds the remaining columns of `versions`, or nulls if no version matches. Ties on `since` are
    broken by the greatest values.
    """
    values = [name for name in versions.columns if name not in (key, since)]
    valid_versions = versions.filter(all_not_null([key, since])).select(
        key, struct(since, *values).alias("_version")
    )

    def match_by_forward_fill(lookup_times: DataFrame, history: DataFrame) -> DataFrame:
        changes = deduplicate_by_max(
            history.withColumn(as_of, col("_version")[since]),
            [key, as_of],
            ["_version"],
        )
        timeline = changes.unionByName(
            lookup_times, allowMissingColumns=True
        ).withColumn("_asks", isnull("_version"))
        filled = with_running_aggregates(
            timeline, [key], [as_of, "_asks"], _latest=previous_non_null("_version")
        )
        return filled.filter("_asks").select(
            key, as_of, col("_latest").alias("_version")
        )

    return _join_history(
        df,
        valid_versions,
        key,
        as_of,
        values,
        lambda version: version[since] <= col(as_of),
        match_by_forward_fill,
    )


def join_period(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    day: str,
    start: str,
    end: str,
    values: Sequence[str],
) -> DataFrame:
    """Add the `values` of the period matching each row's key with `start` <= `day` < `end`, or nulls.

    If periods overlap, the latest start takes precedence, then the greatest values.
    """
    valid_periods = periods.filter(isnotnull(key) & (col(start) < col(end))).select(
        key, struct(start, *values, end).alias("_version")
    )

    def contains_day(period: Column) -> Column:
        return (period[start] <= col(day)) & (col(day) < period[end])

    def match_by_blocks(lookup_days: DataFrame, history: DataFrame) -> DataFrame:
        max_version = F.max("_version").alias("_version")
        period = col("_version")
        intervals = history.groupBy(
            key, period[start].alias(start), period[end].alias(end)
        ).agg(max_version)
        period_blocks = (
            intervals.select("*", inline(_split_period_into_blocks(start, end)))
            .groupBy(key, "level", "block")
            .agg(max_version)
        )
        day_blocks = lookup_days.select(
            "*", posexplode(_enclosing_day_blocks(day)).alias("level", "block")
        )
        return (
            lookup_join(day_blocks, period_blocks, [key, "level", "block"], "inner")
            .groupBy(key, day)
            .agg(max_version)
        )

    return _join_history(
        df, valid_periods, key, day, values, contains_day, match_by_blocks
    )


def _join_history(
    df: DataFrame,
    history: DataFrame,
    key: str,
    as_of: str,
    values: Sequence[str],
    is_effective: Callable[[Column], Column],
    match_long_history: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add the values of the greatest effective `_version`, using `match_long_history` for long histories."""
    long_history_keys = (
        history.groupBy(key).count().filter(col("count") > SHORT_HISTORY).select(key)
    )
    # The latest version nearly always matches, so check it first to avoid scanning the array.
    latest = element_at("_history", -1)
    joined = df
    effective_version = when(is_effective(latest), latest).otherwise(
        array_max(F.filter("_history", is_effective))
    )
    if not long_history_keys.isEmpty():
        lookup_times = lookup_join(
            df.select(key, as_of).dropna(), long_history_keys, [key], "left_semi"
        ).distinct()
        joined = lookup_join(
            df,
            match_long_history(
                lookup_times,
                lookup_join(history, long_history_keys, [key], "left_semi"),
            ),
            [key, as_of],
        )
        history = lookup_join(history, long_history_keys, [key], "left_anti")
        effective_version = coalesce("_version", effective_version)
    short_histories = history.groupBy(key).agg(
        sort_array(collect_list("_version")).alias("_history")
    )
    joined = lookup_join(joined, short_histories, [key]).withColumn(
        "_version", effective_version
    )
    return joined.select(
        *df.columns, *(col("_version")[name].alias(name) for name in values)
    )


def _enclosing_day_blocks(day: str) -> Column:
    """Return the indices of the aligned blocks of 1, 16, 256, ... days that contain `day`."""
    return array(
        *(shiftright(unix_date(day), DIGIT_BITS * level) for level in range(DAY_DIGITS))
    )


def _split_period_into_blocks(start: str, end: str) -> Column:
    """Split a period into maximal aligned blocks (`level`, `block`), at most 30 per level."""
    base = 2**DIGIT_BITS

    def get_blocks_at_level(level: Column) -> Column:
        first = ceil(unix_date(start) / F.pow(lit(base), level)).cast("int")
        stop = floor(unix_date(end) / F.pow(lit(base), level)).cast("int")

        def is_maximal(block: Column) -> Column:
            parent = block - pmod(block, lit(base))
            return (
                (first <= block)
                & (block < stop)
                & ((parent < first) | (parent + base > stop))
            )

        boundary_blocks = array_union(
            sequence(first, first + base), sequence(stop - base, stop)
        )
        return transform(
            F.filter(boundary_blocks, is_maximal),
            lambda block: struct(level.alias("level"), block.alias("block")),
        )

    return flatten(
        transform(sequence(lit(0), lit(DAY_DIGITS - 1)), get_blocks_at_level)
    )
