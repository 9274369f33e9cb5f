"""Tests for skew-resistant joins against plain joins or brute-force implementations."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from quayside.operators import asof
from quayside.operators.dedup import (
    deduplicate_and_flag_conflicts,
    deduplicate_by_max,
    deduplicate_by_min,
)
from quayside.operators.joins import semi_join, anti_join, lookup_join, salted_join
from quayside.operators.skew import find_hot_keys
from tests.support import collect_multiset, get_final_plan, settings, table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, num_rows):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key"), "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    row_counts = {
        "hot left": (40, 2),
        "hot right": (1, 40),
        "only left": (40, 0),
        "only right": (0, 40),
        None: (30, 20),
    }
    row_counts |= {"cold": (2, 2), "cold left": (1, 0), "cold right": (0, 1)}
    left_df, right_df = (
        table(
            spark,
            f"key string, {name} int",
            [(key, n % 9) for key in row_counts for n in range(row_counts[key][side])],
        )
        for side, name in enumerate("ab")
    )
    assert collect_multiset(
        salted_join(left_df, right_df, ["key"], how)
    ) == collect_multiset(left_df.join(right_df, "key", how))


def test_salted_full_join_distributes_hot_key_across_partitions(spark, as_if_large):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = salted_join(
            make_skewed_df(spark, 9000), spark.range(10).toDF("key"), ["key"], "full"
        )
        assert (
            max(collect_multiset(joined_df, spark_partition_id()).values()) < 9000 / 6
        )


def test_lookup_join_against_aggregate_allows_aqe_skew_split(spark, as_if_large):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_skew_threshold_conf):
        df = make_skewed_df(spark, 9000)
        assert "skew=true" in get_final_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"])
        )


def test_key_is_hot_only_above_average_partition_size(spark, as_if_large):
    assert collect_multiset(
        find_hot_keys(make_skewed_df(spark, 900), ["key"])
    ) == Counter([(0, 3)])
    assert (
        find_hot_keys(spark.range(900).select((col("id") % 30).alias("key")), ["key"])
        is None
    )


def test_null_join_keys_never_match(spark):
    df = table(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = table(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert collect_multiset(lookup_join(df, lookup_df, ["key"])) == Counter(
        [(1, "one"), (2, None), (None, None)]
    )
    assert collect_multiset(semi_join(df, lookup_df, ["key"])) == Counter([(1,)])
    assert collect_multiset(anti_join(df, lookup_df, ["key"])) == Counter(
        [(2,), (None,)]
    )


def test_deduplication_keeps_one_row_per_key(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 2, 3),
        (None, 5, None),
        (None, 5, None),
    ]
    rows = table(spark, "key string, place int, value int", rows)
    assert collect_multiset(deduplicate_by_max(rows, ["key"], ["place"])) == Counter(
        [("a", 2, 3), (None, 5, None)]
    )
    assert collect_multiset(deduplicate_by_min(rows, ["key"], ["place"])) == Counter(
        [("a", 1, 1), (None, 5, None)]
    )
    assert collect_multiset(
        deduplicate_and_flag_conflicts(rows, ["key"]), "key", "has_rivals"
    ) == Counter([("a", True), (None, False)])


@pytest.fixture
def dated(monkeypatch):
    """Return (key, start, end, value) versions and (key, day) lookups. One key's history exceeds `SHORT_HISTORY`."""
    monkeypatch.setattr(asof, "SHORT_HISTORY", 10)
    rng = random.Random(5)

    def make_nullable_date():
        return (
            None
            if rng.random() < 0.05
            else date(1969, 6, 1) + timedelta(3 * rng.randrange(200))
        )

    def make_version(key):
        start = make_nullable_date()
        end = start and rng.choice(
            [date.max]
            + [start + timedelta(days) for days in (-3, 0, 3, 18, 33, 270)] * 3
        )
        return key, start, end, rng.randrange(100)

    versions = [make_version(key) for key in ["long"] * 80 + ["short"] * 8 + [None] * 3]
    return versions + versions[:5], [
        (key, make_nullable_date())
        for key in ["long", "long", "short", "unknown", None] * 60
    ]


def get_value_as_of(versions, key, day, endless):
    key_versions = [
        version[1:] for version in versions if key and day and version[0] == key
    ]
    effective_versions = [
        (start, value)
        for start, end, value in key_versions
        if start and start <= day and (endless or day < end)
    ]
    return max(effective_versions, default=(None, None))[1]


def test_as_of_join_matches_brute_force(spark, dated):
    versions, lookups = dated
    history_df = table(
        spark, "key string, start date, end date, value int", versions
    ).drop("end")
    joined_df = asof.join_as_of(
        table(spark, "key string, day date", lookups), history_df, "key", "day", "start"
    )
    assert collect_multiset(joined_df) == Counter(
        (key, day, get_value_as_of(versions, key, day, endless=True))
        for key, day in lookups
    )


def test_period_join_matches_brute_force(spark, dated):
    versions, lookups = dated
    periods_df = table(spark, "key string, start date, end date, value int", versions)
    df = table(spark, "key string, day date", lookups)
    joined_df = asof.join_period(
        df, periods_df, "key", "day", "start", "end", ["value"]
    )
    assert collect_multiset(joined_df) == Counter(
        (key, day, get_value_as_of(versions, key, day, endless=False))
        for key, day in lookups
    )
