"""Tests for operators over ordered groups against Python reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    make_dt_interval,
    spark_partition_id,
)

from quayside.operators import pacing
from quayside.operators.history import build_versions, find_period_issues
from quayside.operators.ordered import (
    next_non_null,
    max_preceding,
    position,
    previous_non_null,
    running_total,
    top_k,
    with_running_aggregates,
)
from tests.support import collect_multiset, get_final_plan, settings, table


def test_running_aggregates_match_python_reference(spark, any_size):
    rng = random.Random(2)
    groups = {
        key: [rng.choice([None, None, rng.randrange(-9, 99)]) for _ in range(size)]
        for key, size in {"hot": 200, None: 120, "cold": 4, "single": 1}.items()
    }
    expected = Counter()
    for key, values in groups.items():
        for index, value in enumerate(values):
            preceding, following = (
                [v for v in frame if v is not None]
                for frame in (values[:index], values[index + 1 :])
            )
            neighbours = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            aggregates = (
                len(values) - index,
                sum(preceding) + (value or 0),
                max(preceding, default=None),
            )
            expected[key, index, value, *aggregates, *neighbours] += 1

    result_df = with_running_aggregates(
        table(spark, "key string, place int, value int", [row[:3] for row in expected]),
        ["key"],
        ["place"],
        from_end=position(from_end=True),
        total=running_total("value"),
        greatest=max_preceding("value"),
        before=previous_non_null("value"),
        after=next_non_null("value"),
    )
    assert collect_multiset(result_df) == expected


def test_running_aggregates_distribute_hot_key_across_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_running_aggregates(
            spark.range(8000).withColumn("key", lit(0)),
            ["key"],
            ["id"],
            place=position(),
        )
        partition_stats = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("place"))
            .collect()
        )
    assert max(max_position for _, _, max_position in partition_stats) == 8000
    assert max(row_count for _, row_count, _ in partition_stats) < 4000


def test_top_k_prunes_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert collect_multiset(top_df, "id", "rank") == Counter(
        [(99, 1), (97, 2), (98, 1), (96, 2)]
    )
    assert "Partial" in get_final_plan(top_df)


@pytest.mark.parametrize("short_burst", [1000, 10], ids=["walked", "chained"])
def test_throttle_events_matches_python_reference(spark, monkeypatch, short_burst):
    monkeypatch.setattr(pacing, "SHORT_BURST", short_burst)
    rng = random.Random(4)
    start = datetime(2024, 3, 1)
    events = [
        (
            key,
            start + timedelta(seconds=rng.randrange(300)),
            event_id,
            rng.choice([5, 20]),
        )
        for event_id, key in enumerate(["busy"] * 150 + ["quiet"] * 15)
    ]
    expected, resume_at = Counter(), {}
    for key, event_time, event_id, cooldown in sorted(events):
        if event_time >= resume_at.get(key, start):
            resume_at[key] = event_time + timedelta(seconds=cooldown)
            expected[key, event_time, event_id, cooldown] += 1

    events_df = table(
        spark, "key string, seen timestamp_ntz, number int, pause int", events
    )
    bursts_df = pacing.with_burst_ids(
        events_df, ["key"], "seen", "number", silence=timedelta(seconds=20)
    )
    throttled_df = pacing.throttle_events(
        bursts_df, ["key", "burst"], "seen", "number", make_dt_interval(secs="pause")
    )
    assert collect_multiset(throttled_df.drop("burst")) == expected


def test_reverting_to_earlier_values_creates_new_version(spark):
    jobs = ["clerk", "clerk", None, None, "clerk"]
    df = table(
        spark,
        "id int, since int, job string",
        [(1, day, job) for day, job in enumerate(jobs)],
    )
    versions_df = build_versions(df, ["id"], "since", ["job"]).select(
        "version", "job", "since", "valid_to", "flag"
    )
    assert sorted(collect_multiset(versions_df)) == [
        (1, "clerk", 0, 2, "Y"),
        (2, None, 2, 4, "Y"),
        (3, "clerk", 4, None, "N"),
    ]


def test_period_issues_are_measured_from_max_preceding_end_date(spark):
    periods = [(1, 10), (1, 10), (2, 4), (10, 12), (15, 20), (18, 16), (19, 25)]
    df = table(
        spark,
        "id int, a date, b date",
        [(1, date(2024, 1, start), date(2024, 1, end)) for start, end in periods],
    )
    issues = collect_multiset(
        find_period_issues(df, "id", "a", "b"), F.day("a"), "issue", "days"
    )
    assert sorted(issues.elements()) == [
        (2, "overlap", 2),
        (15, "gap", 3),
        (18, "empty", 2),
        (19, "overlap", 1),
    ]
