"""Parse booking service responses from the landing zone and determine session availability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from quayside.functions.dates import parse_short_date
from quayside.functions.documents import parse_json_document
from quayside.session import run_concurrently
from quayside.sources.folders import join_path
from quayside.sources.landing import LandingZone
from quayside.sources.scratch import materialize, new_scratch_path, scratch_scope
from quayside.sources.tables import read_table, write_table

CALL_SCHEMA = (
    "call_id bigint, endpoint string, state_id bigint, state_name string, "
    "district_id string, query_date string, fetched_at timestamp_ntz, body string"
)
SESSION_FIELDS = {
    "center_id": "bigint",
    "session_id": "string",
    "name": "string",
    "address": "string",
    "pincode": "int",
    "min_age_limit": "int",
    "available_capacity": "int",
    "available_capacity_dose1": "int",
    "available_capacity_dose2": "int",
}
AVAILABILITY_FIELDS = [
    "min_age_limit",
    "available_capacity",
    "available_capacity_dose1",
    "available_capacity_dose2",
]
CENTRE_FIELDS = ["name", "address", "pincode"]

# The age groups and doses that slots are offered for.
AGES = (18, 45)
DOSES = (1, 2)

# A series contains the polls for one district and query date, ordered by fetch time, then call ID.
SERIES_KEY = ["district_id", "query_date"]
POLL_ORDER = ["fetched_at", "call_id"]
POLL_COLUMNS = ["call_id", *SERIES_KEY, "fetched_at"]
AGE_DOSE_COLUMNS = ["age", "dose"]


def get_response_landing_zone(spark: SparkSession, folder: str) -> LandingZone:
    """Return the landing zone where the poller writes one JSON line per call."""
    return LandingZone(spark, folder, CALL_SCHEMA, "json")


def round_trip_through_landing(calls: DataFrame) -> DataFrame:
    """Write calls to a scratch landing zone in the poller's JSON format and read them back."""
    landing_zone = get_response_landing_zone(
        calls.sparkSession, new_scratch_path(calls.sparkSession, "responses")
    )
    landing_zone.deliver(calls)
    return landing_zone.read()


def parse_session_calls(calls: DataFrame, fields: list[str]) -> DataFrame:
    """Parse `fields` from sessions endpoint responses into a `sessions` array, which is null if parsing fails.

    Duplicate calls are retained because it is cheaper to deduplicate after reducing each call's payload.
    """
    fields_ddl = ", ".join(f"{name}: {SESSION_FIELDS[name]}" for name in fields)
    return (
        calls.filter(col("endpoint") == "sessions")
        .select(
            "*",
            parse_json_document(
                "body", f"struct<sessions: array<struct<{fields_ddl}>>>"
            ),
        )
        .select(*calls.columns, "document.sessions")
    )


def polls(calls: DataFrame, fields: list[str]) -> DataFrame:
    """Return the successfully parsed rows from `parse_session_calls`."""
    return parse_session_calls(calls, fields).filter(isnotnull("sessions"))


def explode_age_dose_pairs() -> Column:
    """Return a generator column that produces one row per `age` group and `dose`."""
    return inline(array(*(struct(*age_dose) for age_dose in _build_age_dose_pairs())))


def _build_age_dose_pairs() -> list[tuple[Column, Column]]:
    return [
        (lit(age).alias("age"), lit(dose).alias("dose"))
        for age in AGES
        for dose in DOSES
    ]


def dose_capacity(session: Column, dose: Column) -> Column:
    """Return a session's available capacity for the first or second dose."""
    return when(dose == 1, session["available_capacity_dose1"]).otherwise(
        session["available_capacity_dose2"]
    )


def is_open(session: Column, age: Column, dose: Column) -> Column:
    """Return whether a session has available slots for an age group and dose. Missing values can yield null."""
    return (
        (session["available_capacity"] > 0)
        & (session["min_age_limit"] <= age)
        & (dose_capacity(session, dose) > 0)
    )


def aggregate_poll_checks(parsed_polls: DataFrame) -> DataFrame:
    """Reduce each poll to a `checks` array with the `open_sessions` count for each `age` and `dose`."""

    def build_check(age: Column, dose: Column) -> Column:
        open_session_count = size(
            F.filter("sessions", lambda session: is_open(session, age, dose))
        )
        return struct(age, dose, open_session_count.alias("open_sessions"))

    return parsed_polls.select(
        *POLL_COLUMNS,
        array(*(build_check(*age_dose) for age_dose in _build_age_dose_pairs())).alias(
            "checks"
        ),
    )


def explode_checks(poll_checks: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the output of `aggregate_poll_checks` into one row per check, retaining `extra_columns`."""
    exploded_df = poll_checks.select("*", inline("checks"))
    return exploded_df.select(
        "call_id",
        *AGE_DOSE_COLUMNS,
        *SERIES_KEY,
        "fetched_at",
        "open_sessions",
        *extra_columns,
    )


def explode_open_sessions(df: DataFrame) -> DataFrame:
    """Explode `sessions` into one row per session open for the row's `age` and `dose`, with centre details."""
    session = col("session")
    age = col("age")
    dose = col("dose")
    return (
        df.select("*", posexplode("sessions").alias("place", "session"))
        .filter(is_open(session, age, dose))
        .select(
            *df.drop("sessions").columns,
            (col("place") + 1).alias("session_pos"),
            *(session[name].alias(name) for name in CENTRE_FIELDS),
            dose_capacity(session, dose).alias("dose_capacity"),
        )
    )


@scratch_scope()
def load_sessions(calls: DataFrame, folder: str) -> DataFrame:
    """Write and return `sessions`, one row per poll and session entry. Quarantine parse failures in `unreadable`."""
    parsed_calls = parse_session_calls(calls, list(SESSION_FIELDS))
    malformed_body = when(isnull("sessions"), col("body")).alias("body")
    responses = materialize(
        parsed_calls.select(*POLL_COLUMNS, "sessions", malformed_body).distinct()
    )
    sessions = responses.select(
        *POLL_COLUMNS, posexplode("sessions").alias("place", "session")
    ).select(
        "call_id",
        (col("place") + 1).alias("session_pos"),
        "district_id",
        parse_short_date("query_date").alias("session_date"),
        "fetched_at",
        "session.*",
    )
    malformed_responses = responses.filter(isnull("sessions")).drop("sessions")
    session_table, _ = run_concurrently(
        calls.sparkSession,
        lambda: write_table(sessions, join_path(folder, "sessions")),
        lambda: write_table(malformed_responses, join_path(folder, "unreadable")),
    )
    return session_table


def build_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten polls from the landing zone into a persisted, typed table, quarantining malformed responses."""
    return load_sessions(
        round_trip_through_landing(read_table(spark, data_dir, "slot_calls")),
        new_scratch_path(spark, "sessions"),
    )
