"""Deduplication for streaming data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit, timestamp_micros

from quayside.functions.dates import epoch_micros
from quayside.sinks.versioned import VersionedTable


def deduplicate_stream(
    stream: DataFrame, id_col: str, event_time_col: str, max_delay: str | None = None
) -> DataFrame:
    """Deduplicate by `id_col`, however late duplicates arrive. Only ids are kept in the state store.

    Setting `max_delay` (e.g. "2 days") adds a watermark on `event_time_col` to bound the state:
    ids older than the watermark are evicted, and rows that arrive behind it are dropped.

    Every row is shuffled to the state partition for its id, so select only the required columns first.
    """
    dedup_keys = [id_col]
    if max_delay:
        event_timestamp = timestamp_micros(epoch_micros(event_time_col))
        stream = stream.withColumn("_instant", event_timestamp).withWatermark(
            "_instant", max_delay
        )
        dedup_keys.append("_instant")
    return stream.dropDuplicates(dedup_keys).drop("_instant")


def append_new_rows(
    table: VersionedTable,
    batch_df: DataFrame,
    lookup_cols: Sequence[str],
    batch_label: str,
) -> None:
    """Append the batch's distinct rows that are not already in the table, using null-safe equality.

    Intended for rows without an id, where a state store would have to hold a full copy of the table.
    Only existing rows that match a batch row on `lookup_cols` are compared.
    """
    candidates_df = batch_df.withColumn("_is_new", lit(True))
    if table.exists():
        existing_df = table.rows_for(batch_df.select(*lookup_cols))
        candidates_df = candidates_df.unionByName(
            existing_df.withColumn("_is_new", lit(False))
        )
    deduplicated_df = candidates_df.groupBy(batch_df.columns).agg(
        bool_and("_is_new").alias("_is_new")
    )
    table.add(deduplicated_df.filter("_is_new").drop("_is_new"), batch_label)
