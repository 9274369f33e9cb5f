"""Primary key and foreign key validation across a set of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from quayside.functions.aggregates import sum_or_zero
from quayside.functions.columns import all_not_null


@dataclass(frozen=True)
class TableKeys:
    """A table's primary key, and the parent tables whose primary key columns it holds as foreign keys."""

    primary: Sequence[str]
    parents: Sequence[str] = ()


def check_constraints(
    tables: Mapping[str, DataFrame], keys: Mapping[str, TableKeys]
) -> DataFrame:
    """Return the `checked_rows` and `violating_rows` counts for each `table_name` and `constraint`.

    A primary key must be unique and non-null. A foreign key must be null or exist in the parent table.
    """
    summaries = []
    for name, table_keys in keys.items():
        primary_key = list(table_keys.primary)
        counts = tables[name].groupBy(primary_key).count()
        pk_checks = counts.withColumn(
            "violates", (col("count") > 1) | ~all_not_null(primary_key)
        )
        summaries.append(
            summarize_violations(
                pk_checks, name, f"primary key ({', '.join(primary_key)})"
            )
        )
        for parent in table_keys.parents:
            foreign_key = list(keys[parent].primary)
            parent_keys = (
                tables[parent].select(*foreign_key, lit(True).alias("known")).distinct()
            )
            counts = (
                tables[name]
                .groupBy(foreign_key)
                .count()
                .join(parent_keys, foreign_key, "left")
            )
            fk_checks = counts.withColumn(
                "violates", all_not_null(foreign_key) & isnull("known")
            )
            summaries.append(
                summarize_violations(
                    fk_checks,
                    name,
                    f"foreign key ({', '.join(foreign_key)}) to {parent}",
                )
            )
    return reduce(DataFrame.union, summaries)


def summarize_violations(
    groups: DataFrame, table_name: str, constraint: str
) -> DataFrame:
    """Aggregate `groups`, each with a row `count` and a `violates` flag, into one report row."""
    return groups.agg(
        lit(table_name).alias("table_name"),
        lit(constraint).alias("constraint"),
        sum_or_zero("count").alias("checked_rows"),
        sum_or_zero(when(col("violates"), col("count"))).alias("violating_rows"),
    )
