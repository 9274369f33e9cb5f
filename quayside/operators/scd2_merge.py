"""Merge incremental loads into an SCD2 dimension with effective dates.

A load has the key, the tracked columns, `start_date` and `load_date`. Instead of `load_date`,
the dimension has `flag`, `version`, `hash_value` and an exclusive `end_date`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from quayside.functions.columns import is_true, all_not_null
from quayside.operators.joins import anti_join, lookup_join
from quayside.operators.scd2 import CURRENT_FLAG, HISTORY_FLAG, Dimension, is_current

OPEN_END_DATE = date(9999, 12, 31)


def flag_key_conflicts(load: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates and set `has_rivals` on rows whose key has conflicting values."""
    deduplicated = load.distinct()
    conflicting_keys = (
        deduplicated.groupBy(*keys)
        .agg((count("*") > 1).alias("has_rivals"))
        .filter("has_rivals")
    )
    return lookup_join(deduplicated, conflicting_keys, keys).withColumn(
        "has_rivals", is_true(col("has_rivals"))
    )


def compute_merge_changes(
    loads: DataFrame, target: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows expired or inserted by merging the loads in order, with their `load_date` and `action`.

    close     a current row whose hash differs, expired as of the incoming row's `start_date`
    succeed   the incoming row, as the next version of the expired row
    insert    a row whose key is null or not in the target, as version 1

    Each load must have one row per key. Additional loads need no extra scan of the target, since after
    a key's first load, each is compared only with the previous one. A key with only historical rows
    stays expired. `target` only needs to contain the rows for the keys in the loads.
    """
    keys = list(dimension.keys)
    incoming = _steps(loads, dimension)
    step = col("step")
    current = target.filter(is_current() & isnotnull("hash_value")).select(
        *keys, dimension.stored(target)
    )
    is_first_unchanged = col("first_hash") == col("old.hash_value")
    matched = lookup_join(current, incoming, keys, "inner").withColumn(
        "step", step - is_first_unchanged.cast("int")
    )
    unmatched = anti_join(incoming, target, keys)

    version = when(isnull("old"), step).otherwise(col("old.version") + step)
    expiry_fields = {"flag": lit(HISTORY_FLAG), "end_date": col("new.start_date")}
    expired_row = when(
        step > 1,
        dimension.row_of(target, "before", version=version - 1, **expiry_fields),
    ).when(isnotnull("old"), dimension.row_of(target, "old", **expiry_fields))
    new_row = dimension.row_of(
        target,
        "new",
        version=version,
        flag=lit(CURRENT_FLAG),
        end_date=lit(OPEN_END_DATE),
    )
    new_row_action = when(isnull("old") & (step == 1), "insert").otherwise("succeed")
    action_rows = [(lit("close"), expired_row), (new_row_action, new_row)]
    changes = array(
        *(
            struct(action.alias("action"), row.alias("row"))
            for action, row in action_rows
        )
    )
    return (
        matched.filter(step > 0)
        .unionByName(unmatched, allowMissingColumns=True)
        .select("load_date", inline(changes))
        .filter(isnotnull("row"))
        .select("load_date", "action", "row.*")
    )


def _steps(loads: DataFrame, dimension: Dimension) -> DataFrame:
    """Drop consecutive duplicates per key and return each row (`new`), its number (`step`) and its predecessor (`before`)."""
    incoming = loads.select(
        *dimension.keys, "load_date", dimension.incoming(loads.drop("load_date"))
    )
    has_key = all_not_null(dimension.keys)
    row_hash = col("new.hash_value")
    # A key has at most one row per load, so no key can skew this window.
    window = Window.partitionBy(*dimension.keys).orderBy("load_date")
    return (
        incoming.filter(has_key)
        .withColumn("repeats", row_hash.eqNullSafe(lag(row_hash).over(window)))
        .filter(~col("repeats"))
        .select(
            *incoming.columns,
            row_number().over(window).alias("step"),
            lag("new").over(window).alias("before"),
            first(row_hash).over(window).alias("first_hash"),
        )
        .unionByName(
            incoming.filter(~has_key).withColumn("step", lit(1)),
            allowMissingColumns=True,
        )
    )
