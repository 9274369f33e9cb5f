"""Date arithmetic on wall-clock (NTZ) timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    to_date,
    when,
)

from quayside.functions.columns import as_column
from quayside.functions.text import matches_pattern

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, discarding any time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since the Unix epoch, so that every day has 86,400 seconds."""
    seconds = (as_column(timestamp) - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(20,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def format_short_date(day: Column | str) -> Column:
    """Format a date as dd-MM-yy."""
    return date_format(day, "dd-MM-yy")


def parse_short_date(text: Column | str) -> Column:
    """Parse dd-MM-yy as a date from 2000 to 2099, returning null for other formats and invalid dates."""
    iso_date = regexp_replace(text, r"(\d\d)-(\d\d)-(\d\d)", "20$3-$2-$1")
    return when(matches_pattern(text, r"\d\d-\d\d-\d\d"), iso_date.try_cast("date"))
