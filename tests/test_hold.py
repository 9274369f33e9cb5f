"""Tests for holding and releasing incomplete records, checked against equivalent SQL."""

import random

import pytest

from quayside.operators.hold import HoldRule, refine
from tests.support import collect_multiset, get_final_plan, table

HOLD_RULE = HoldRule("id", {"quantity": "no quantity", "vendor": "no vendor"})
LANDED_SCHEMA = "id int, quantity int, vendor int, note int"

JOINED_SUBQUERY = """(
    SELECT l.id, coalesce(l.quantity, h.quantity) AS quantity, coalesce(l.vendor, h.vendor) AS vendor, l.note
    FROM {landed} l LEFT JOIN {held} h ON l.id = h.id)"""
EXPECTED_VALID_SQL = (
    f"SELECT * FROM {JOINED_SUBQUERY} WHERE quantity + vendor IS NOT NULL"
)
EXPECTED_HOLD_SQL = f"""
    SELECT *, if(quantity IS NULL, 'no quantity', 'no vendor') FROM {JOINED_SUBQUERY} WHERE quantity + vendor IS NULL
    UNION ALL SELECT * FROM {{held}} old WHERE """


def make_landed_and_held_tables(spark, ids):
    rng = random.Random(len(ids))
    landed_rows = [(key, *(rng.choice([None, 1, 2]) for _ in range(3))) for key in ids]
    held_rows = [
        (key, *rng.choice([(None, 7), (7, None), (None, None)]), 7, "old")
        for key in [None, *range(5, 15)] * 2
    ]
    return {
        "landed": table(spark, LANDED_SCHEMA, landed_rows),
        "held": table(spark, f"{LANDED_SCHEMA}, hold_reason string", held_rows),
    }


@pytest.mark.parametrize(
    "ids",
    [[], [*range(10), *[6] * 20], [None, *range(10)]],
    ids=["empty", "hot id", "null id"],
)
def test_refine_matches_sql_left_join_and_not_in(spark, any_size, ids):
    tables = make_landed_and_held_tables(spark, ids)
    valid_df, hold_df = refine(**tables, rule=HOLD_RULE)
    assert collect_multiset(valid_df) == collect_multiset(
        spark.sql(EXPECTED_VALID_SQL, **tables)
    )
    assert collect_multiset(hold_df) == collect_multiset(
        spark.sql(EXPECTED_HOLD_SQL + "id NOT IN (SELECT id FROM {landed})", **tables)
    )


def test_lossless_refine_keeps_held_rows_despite_null_ids(spark):
    tables = make_landed_and_held_tables(spark, [None, *range(10)])
    expected_df = spark.sql(
        EXPECTED_HOLD_SQL + "NOT EXISTS (SELECT 1 FROM {landed} l WHERE l.id = old.id)",
        **tables,
    )
    assert collect_multiset(
        refine(**tables, rule=HOLD_RULE, lossless=True).hold
    ) == collect_multiset(expected_df)


def test_refine_does_not_broadcast_landed_ids(spark, as_if_large):
    hold_df = refine(
        **make_landed_and_held_tables(spark, list(range(10))), rule=HOLD_RULE
    ).hold
    assert "Broadcast" not in get_final_plan(hold_df)
