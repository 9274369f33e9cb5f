"""Skew-tolerant window functions over ordered groups.

A window sends all rows of a key to one task. `with_running_aggregates` does so only for non-skewed
keys. A hot key is range-partitioned into consecutive slices; each slice is windowed independently
and then merged with the aggregate of the preceding or following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.columns import as_column
from quayside.operators.joins import null_safe_join
from quayside.operators.skew import find_hot_keys
from quayside.session import get_shuffle_partitions
from quayside.sources.scratch import materialize, materialize_unless_small
from quayside.sources.tables import is_broadcastable


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of `value` over the preceding rows, or the following rows if `ahead`."""

    value: Column
    fold: Callable[[Column], Column]
    fold_slice: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False
    with_own_row: bool = False


def running_total(value: Column | str, from_end: bool = False) -> RunningAggregate:
    """Define a cumulative sum that includes the current row. Nulls count as 0."""
    return RunningAggregate(
        zeroifnull(value),
        fold=F.sum,
        fold_slice=lambda values, _sort_key: F.sum(values),
        merge=lambda partial, carry: partial + zeroifnull(carry),
        ahead=from_end,
        with_own_row=True,
    )


def position(from_end: bool = False) -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_total(lit(1), from_end)


def max_preceding(value: Column | str) -> RunningAggregate:
    """Define a running maximum over the preceding rows."""
    return RunningAggregate(
        as_column(value), F.max, lambda values, _sort_key: F.max(values), greatest
    )


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Define a lag that ignores nulls. Wrap the value in a struct to include nulls."""
    return _nearest_non_null(value, max_by, ahead=False)


def next_non_null(value: Column | str) -> RunningAggregate:
    """Define a lead that ignores nulls."""
    return _nearest_non_null(value, min_by, ahead=True)


def _nearest_non_null(
    value: Column | str, agg_func: Callable[[Column, Column], Column], ahead: bool
) -> RunningAggregate:
    return RunningAggregate(
        as_column(value),
        fold=lambda values: last(values, ignorenulls=True),
        fold_slice=lambda values, sort_key: agg_func(
            values, when(values.isNotNull(), sort_key)
        ),
        merge=coalesce,
        ahead=ahead,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns per key, sorted ascending by `order_by` with nulls first.

    `order_by` should be unique within a key, because tied rows cannot be split across slices. If
    `keys` is empty, all rows form one group.
    """
    if not keys:
        return _aggregate_over_slices(df, keys, order_by, aggregates)
    df = materialize_unless_small(df)
    hot_keys = None if is_broadcastable(df) else find_hot_keys(df, keys)
    if hot_keys is None:
        return _aggregate_over_window(df, keys, order_by, aggregates)
    non_skewed = null_safe_join(df, broadcast(hot_keys), keys, "left_anti")
    skewed = null_safe_join(df, broadcast(hot_keys), keys, "left_semi")
    return _aggregate_over_window(non_skewed, keys, order_by, aggregates).unionByName(
        _aggregate_over_slices(skewed, keys, order_by, aggregates)
    )


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window_expr(agg: RunningAggregate) -> Column:
        # Reverse the sort to aggregate following rows, because Spark recomputes a shrinking frame for every row.
        window = Window.partitionBy(*keys).orderBy(
            *map(desc if agg.ahead else asc, order_by)
        )
        frame_end = Window.currentRow if agg.with_own_row else -1
        return agg.fold(agg.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return df.withColumns(
        {name: build_window_expr(agg) for name, agg in aggregates.items()}
    )


def _aggregate_over_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are resampled on every evaluation, so the slice IDs must be materialized.
    partitioned = df.repartitionByRange(
        2 * get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    slice_key = [*keys, "_slice"]

    # One row per hot key and slice: at most three per shuffle partition, so it is safe to broadcast.
    slice_totals = sliced.groupBy(slice_key).agg(
        *(
            agg.fold_slice(agg.value, struct(*order_by)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    carry_aggregates = {
        f"_far_{name}": replace(agg, value=col(name), with_own_row=False)
        for name, agg in aggregates.items()
    }
    carry_df = _aggregate_over_window(
        slice_totals, keys, ["_slice"], carry_aggregates
    ).drop(*aggregates)

    partial_df = _aggregate_over_window(sliced, slice_key, order_by, aggregates)
    return (
        null_safe_join(partial_df, broadcast(carry_df), slice_key, "inner")
        .withColumns(
            {
                name: agg.merge(col(name), col(f"_far_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .drop("_slice", *carry_aggregates)
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per key, with a 1-based `rank`.

    Spark keeps only `k` rows per key in each task before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
