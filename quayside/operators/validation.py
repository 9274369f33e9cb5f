"""Rule-based row validation and column profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    trim,
    when,
)

from quayside.functions.aggregates import sum_or_zero
from quayside.functions.columns import is_true


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row fails, or null if all pass. A rule that evaluates to null fails."""
    return coalesce(
        *(when(~is_true(condition), name) for name, condition in rules.items())
    )


def triggered_checks(checks: Mapping[str, Column]) -> Column:
    """Return an array with the names of all checks that are true for a row."""
    return array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the `rows` per `column_name` and `value` (cast to string) in a single pass."""
    dtypes = dict(df.dtypes)

    def to_name_value_struct(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0; otherwise they would cast to different strings.
        value = col(name) + 0.0 if dtypes[name] in ("float", "double") else col(name)
        return struct(
            lit(name).alias("column_name"), value.cast("string").alias("value")
        )

    unpivoted = df.select(*by, inline(array(*map(to_name_value_struct, columns))))
    return unpivoted.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("rows")
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact per-column counts of rows, nulls, distinct values, the most frequent value and untrimmed strings."""
    value, count = col("value"), col("rows")
    return (
        value_counts(df, columns, by)
        .groupBy(*by, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            sum_or_zero(when(value != trim(value), count)).alias("padded_count"),
        )
    )
