"""Slot availability changes across polls, and polling coverage by state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    size,
    when,
)

from quayside.functions.aggregates import sum_positive
from quayside.functions.columns import all_not_null
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import (
    next_non_null,
    position,
    previous_non_null,
    with_running_aggregates,
)
from quayside.operators.pacing import throttle_events, with_burst_ids
from quayside.plans.slots.places import district_lists
from quayside.plans.slots.responses import (
    AGE_DOSE_COLUMNS,
    AVAILABILITY_FIELDS,
    POLL_COLUMNS,
    POLL_ORDER,
    SERIES_KEY,
    aggregate_poll_checks,
    explode_checks,
    polls,
)
from quayside.sources.tables import read_table, read_text_table

SESSION_KEY = [*SERIES_KEY, "session_id"]


def _read_series_polls(
    spark: SparkSession, data_dir: str, fields: list[str]
) -> DataFrame:
    return polls(
        read_text_table(spark, data_dir, "slot_calls").filter(all_not_null(SERIES_KEY)),
        fields,
    )


def compute_throttled_alerts(
    spark: SparkSession,
    data_dir: str,
    hit_cooldown: timedelta = timedelta(seconds=20),
    miss_cooldown: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Return alerts, throttling checks by `hit_cooldown` after slots are found and `miss_cooldown` otherwise."""
    poll_checks = aggregate_poll_checks(
        _read_series_polls(spark, data_dir, AVAILABILITY_FIELDS)
    ).distinct()
    checks = explode_checks(
        with_burst_ids(
            poll_checks,
            SERIES_KEY,
            *POLL_ORDER,
            silence=max(hit_cooldown, miss_cooldown),
        ),
        "burst",
    )
    is_hit = col("open_sessions") > 0
    cooldown = when(is_hit, hit_cooldown).otherwise(miss_cooldown)
    return (
        throttle_events(
            checks, [*SERIES_KEY, "burst", *AGE_DOSE_COLUMNS], *POLL_ORDER, cooldown
        )
        .filter(is_hit)
        .drop("burst")
    )


def find_availability_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive polls in which a session had available slots, to show how quickly slots are booked."""

    def has_slots(session: Column) -> Column:
        return session["session_id"].isNotNull() & (session["available_capacity"] > 0)

    open_sessions_by_poll = (
        _read_series_polls(spark, data_dir, ["session_id", "available_capacity"])
        .select(*POLL_COLUMNS, F.filter("sessions", has_slots).alias("open"))
        .distinct()
    )
    observations = (
        with_running_aggregates(
            open_sessions_by_poll,
            SERIES_KEY,
            POLL_ORDER,
            poll_no=position(),
            next_poll_at=next_non_null("fetched_at"),
        )
        .select("*", inline("open"))
        .groupBy(*POLL_COLUMNS, "poll_no", "next_poll_at", "session_id")
        .agg(F.max("available_capacity").alias("capacity"))
    )
    # Gaps and islands: the number of polls a session has missed is constant within a period and grows between periods.
    period_id = col("poll_no") - col("sighting_no")
    return (
        with_running_aggregates(
            observations, SESSION_KEY, ["poll_no"], sighting_no=position()
        )
        .groupBy(*SESSION_KEY, period_id)
        .agg(
            min_by("call_id", "poll_no").alias("first_call_id"),
            F.min("fetched_at").alias("opened_at"),
            F.max("fetched_at").alias("last_open_at"),
            max_by("next_poll_at", "poll_no").alias("closed_at"),
            count("*").alias("polls"),
            F.max("capacity").alias("peak_capacity"),
        )
        .select(
            "first_call_id",
            "session_id",
            *SERIES_KEY,
            "opened_at",
            "last_open_at",
            "closed_at",
            "polls",
            "peak_capacity",
        )
    )


def compute_capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slots released and booked per session from capacity deltas between polls."""
    observations = (
        _read_series_polls(spark, data_dir, ["session_id", "available_capacity"])
        .select(*POLL_COLUMNS, inline("sessions"))
        .filter(all_not_null(["session_id", "available_capacity"]))
        .groupBy(*SESSION_KEY, *POLL_ORDER)
        .agg(F.max("available_capacity").alias("capacity"))
    )
    capacity_delta = col("capacity").cast("bigint") - col("capacity_before")
    return (
        with_running_aggregates(
            observations,
            SESSION_KEY,
            POLL_ORDER,
            place=position(),
            capacity_before=previous_non_null("capacity"),
        )
        .groupBy(SESSION_KEY)
        .agg(
            count("*").alias("observations"),
            min_by("capacity", "place").alias("first_capacity"),
            max_by("capacity", "place").alias("last_capacity"),
            F.sum(greatest(capacity_delta, lit(0))).alias("released"),
            F.sum(greatest(-capacity_delta, lit(0))).alias("booked"),
        )
    )


def compute_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the districts that were polled and those that ever had available slots, per state and date."""
    district_ids = array_distinct(array_compact("districts.district_id")).cast(
        "array<string>"
    )
    listed_districts = district_lists(read_table(spark, data_dir, "slot_calls")).select(
        "state_name",
        size(district_ids).cast("bigint").alias("listed_districts"),
        explode(district_ids).alias("district_id"),
    )
    peak_capacities = (
        _read_series_polls(spark, data_dir, ["available_capacity"])
        .groupBy(SERIES_KEY)
        .agg(F.max(sum_positive(col("sessions.available_capacity"))).alias("peak"))
    )
    return (
        lookup_join(peak_capacities, listed_districts, ["district_id"], "inner")
        .groupBy("state_name", "query_date", "listed_districts")
        .agg(
            count("*").alias("polled_districts"),
            count_if(col("peak") > 0).alias("open_districts"),
            F.sum("peak").alias("peak_capacity"),
        )
    )
