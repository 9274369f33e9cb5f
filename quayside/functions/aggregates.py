"""Aggregates that support map-side partial aggregation, regardless of key skew."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from quayside.functions.columns import as_column


def last_non_null(column: Column | str, *order_by: Column | str) -> Column:
    """Return the column's last non-null value in the given order, or null if there is none."""
    sort_key = as_column(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    return max_by(column, when(isnotnull(column), sort_key))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def sum_positive(numbers: Column) -> Column:
    """Sum an array's positive values as a bigint."""
    return aggregate(
        numbers, lit(0).cast("bigint"), lambda acc, x: acc + greatest(x, lit(0))
    )
