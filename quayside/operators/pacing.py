"""Event throttling: each accepted event starts a cooldown during which later events are dropped.

The rule is sequential, but a series does not have to be processed by one task. An event that follows
a gap at least as long as the maximum cooldown is always accepted, so `with_burst_ids` splits a series
into bursts that can be throttled independently. Short bursts are scanned sequentially. In a long
burst, each event points to the first event after its cooldown, and pointer doubling finds the chain
that starts at the burst's first event.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    isnotnull,
    min_by,
    sort_array,
    struct,
    when,
)

from quayside.operators.hierarchy import roll_up
from quayside.operators.joins import null_safe_join
from quayside.operators.ordered import (
    next_non_null,
    previous_non_null,
    running_total,
    with_running_aggregates,
)
from quayside.sources.scratch import materialize

# Bursts with at most this many events are collected into one array and scanned sequentially.
SHORT_BURST = 500


def with_burst_ids(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    silence: timedelta,
) -> DataFrame:
    """Add a `burst` ID: the running count, per key, of gaps between events of at least `silence`."""
    lagged = with_running_aggregates(
        events, keys, [time_col, id_col], _earlier=previous_non_null(time_col)
    )
    is_new_burst = col(time_col) - col("_earlier") >= silence
    return with_running_aggregates(
        lagged, keys, [time_col, id_col], burst=running_total(is_new_burst.cast("int"))
    ).drop("_earlier")


def throttle_events(
    events: DataFrame, keys: Sequence[str], time_col: str, id_col: str, cooldown: Column
) -> DataFrame:
    """Return the accepted events for each key, processing them in `time_col`, `id_col` order.

    The first event is accepted, as is each event at least `cooldown` after the last accepted one.
    `cooldown` must be a positive interval and is evaluated on the last accepted event.
    """
    keys = list(keys)
    timed_events = materialize(
        events.select(
            *keys,
            col(time_col).alias("at"),
            col(id_col).alias("event_id"),
            (col(time_col) + cooldown).alias("resume_at"),
            struct(*events.columns).alias("event"),
        )
    )
    long_bursts = (
        timed_events.groupBy(keys)
        .agg(
            count("*").alias("steps"),
            min_by("event_id", struct("at", "event_id")).alias("first_id"),
        )
        .filter(col("steps") > SHORT_BURST)
    )
    if long_bursts.isEmpty():
        return _throttle_sequentially(timed_events, keys)
    long_bursts = materialize(long_bursts)
    throttled_short_bursts = _throttle_sequentially(
        null_safe_join(timed_events, long_bursts, keys, "left_anti"), keys
    )
    return throttled_short_bursts.unionByName(
        _throttle_by_pointer_doubling(
            null_safe_join(timed_events, long_bursts, keys, "inner"), keys
        )
    )


def _throttle_sequentially(timed_events: DataFrame, keys: list[str]) -> DataFrame:
    def append_if_due(accepted: Column, event: Column) -> Column:
        is_due = event["at"] >= element_at(accepted, -1)["resume_at"]
        return when(is_due, concat(accepted, array(event))).otherwise(accepted)

    return (
        timed_events.groupBy(keys)
        .agg(
            sort_array(
                collect_list(struct("at", "event_id", "resume_at", "event"))
            ).alias("steps")
        )
        .select(
            inline(aggregate("steps", F.slice("steps", 1, 1), append_if_due)["event"])
        )
    )


def _throttle_by_pointer_doubling(
    timed_events: DataFrame, keys: list[str]
) -> DataFrame:
    nodes = timed_events.withColumn("node", struct(*keys, "event_id"))
    arrivals = nodes.select(*keys, "at", "event_id", col("node").alias("arrival"))
    cooldown_ends = nodes.withColumn("at", col("resume_at"))
    timeline = cooldown_ends.unionByName(arrivals, allowMissingColumns=True).withColumn(
        "is_arrival", isnotnull("arrival")
    )
    linked = with_running_aggregates(
        timeline,
        keys,
        ["at", "is_arrival", "event_id"],
        parent=next_non_null("arrival"),
    )
    # Each event's parent is the next eligible event, so the accepted events are the first one and its ancestors.
    is_first = col("event_id") == col("first_id")
    forest = linked.filter(~col("is_arrival")).select(
        "node", "parent", is_first.cast("long").alias("value"), "event"
    )
    return roll_up(forest).filter(col("total") > 0).select("event.*")
