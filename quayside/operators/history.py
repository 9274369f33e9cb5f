"""Build SCD Type 2 versions and validity periods from dated observations, and validate stored periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, isnotnull, isnull, least, struct, when

from quayside.functions.columns import all_not_null
from quayside.operators.ordered import (
    next_non_null,
    max_preceding,
    position,
    previous_non_null,
    with_running_aggregates,
)
from quayside.operators.scd2 import CURRENT_FLAG, HISTORY_FLAG


def drop_unchanged_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Drop rows whose `tracked_cols` match the previous row for the same key, using null-safe equality."""
    values = struct(*tracked_cols)
    with_previous = with_running_aggregates(
        df, keys, order_by, _before=previous_non_null(values)
    )
    return with_previous.filter(~values.eqNullSafe(col("_before"))).drop("_before")


def build_versions(
    observations: DataFrame,
    keys: Sequence[str],
    since: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Convert observations, one per key and time, into versions with `version`, `valid_to` and `flag`.

    Each version is valid until the next one starts, so there are no gaps or overlaps; `valid_to` is null
    for the current version. Reverting to earlier values creates a new version.
    """
    versions = drop_unchanged_rows(observations, keys, [since], tracked_cols)
    return with_running_aggregates(
        versions, keys, [since], version=position(), valid_to=next_non_null(since)
    ).withColumns(
        {
            "version": col("version").cast("int"),
            "flag": when(isnull("valid_to"), CURRENT_FLAG).otherwise(HISTORY_FLAG),
        }
    )


def find_period_issues(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return the distinct periods that have an `issue` (`empty`, `gap` or `overlap`), with its length in `days`."""
    periods = (
        df.select(key, start, end).filter(all_not_null([key, start, end])).distinct()
    )
    start_date = col(start)
    end_date = col(end)
    max_prior_end = col("reach")
    is_empty = end_date <= start_date
    issue = (
        when(is_empty, "empty")
        .when(start_date > max_prior_end, "gap")
        .when(start_date < max_prior_end, "overlap")
    )
    days = (
        when(is_empty, datediff(start_date, end_date))
        .when(start_date > max_prior_end, datediff(start_date, max_prior_end))
        .otherwise(datediff(least(max_prior_end, end_date), start_date))
    )
    return (
        with_running_aggregates(
            periods, [key], [start, end], reach=max_preceding(when(~is_empty, end_date))
        )
        .select(key, start, end, issue.alias("issue"), days.alias("days"))
        .filter(isnotnull("issue"))
    )
