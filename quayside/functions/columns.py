"""General-purpose column helpers and predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Return true if all the columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), as_column(number))
