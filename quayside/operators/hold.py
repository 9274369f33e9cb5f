"""Quarantine incomplete records until a later batch supplies their missing values."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, isnotnull, struct

from quayside.functions.columns import all_not_null
from quayside.operators.joins import anti_join, salted_join
from quayside.operators.validation import first_failed_rule
from quayside.sources.scratch import materialize, materialize_unless_small


@dataclass(frozen=True)
class HoldRule:
    """The record `key` and a hold reason per required column. The first null column determines the reason."""

    key: str
    reasons: Mapping[str, str]

    def reason(self) -> Column:
        """Return the hold reason, or null if the record is complete."""
        return first_failed_rule(
            {reason: isnotnull(column) for column, reason in self.reasons.items()}
        )


class Refined(NamedTuple):
    """A batch's complete records, and the updated hold table with its extra `hold_reason` column."""

    valid: DataFrame
    hold: DataFrame


def refine(
    landed: DataFrame,
    held: DataFrame | None,
    rule: HoldRule,
    lossless: bool = False,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> Refined:
    """Fill a batch's missing values from held records. `keep` materialises the join once for both outputs.

    Each landed record is emitted once per held record with the same key, with its nulls filled from
    that record, or once unchanged if there is no match. Records that remain incomplete are held.

    By default, held records are retained with SQL NOT IN semantics: a single null key in the batch
    drops all previously held records, and held records with a null key are dropped unless the batch
    is empty. With `lossless`, all unmatched held records are retained.
    """
    if held is None:
        return _split_by_completeness(landed, rule)

    held_values = materialize_unless_small(
        held.select(rule.key, struct(*rule.reasons).alias("_held"))
    )
    filled_cols = {name: coalesce(name, col("_held")[name]) for name in rule.reasons}
    joined = keep(
        salted_join(landed, held_values, [rule.key], "left")
        .withColumns(filled_cols)
        .select(*landed.columns, isnotnull("_held").alias("_matched"))
    )
    unmatched_held = anti_join(held, joined.filter("_matched"), [rule.key])
    if not lossless:
        # NOT IN would broadcast every landed key. Emulate it with one boolean, which is null for an empty batch.
        all_keys_non_null = joined.agg(bool_and(isnotnull(rule.key))).scalar()
        unmatched_held = unmatched_held.filter(
            all_keys_non_null.isNull() | (all_keys_non_null & isnotnull(rule.key))
        )
    valid, incomplete = _split_by_completeness(joined.drop("_matched"), rule)
    return Refined(valid, incomplete.unionByName(unmatched_held))


def _split_by_completeness(df: DataFrame, rule: HoldRule) -> Refined:
    is_complete = all_not_null(rule.reasons)
    return Refined(
        df.filter(is_complete),
        df.filter(~is_complete).withColumn("hold_reason", rule.reason()),
    )
