"""Start checkpointed streaming queries that can stop at any time and resume without data loss or duplicates.

Each function accepts a trigger `interval` (e.g. "5 seconds") to keep the query running. Without one,
the query processes the available data and stops, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.session import default_settings, is_local
from quayside.sinks.versioned import VersionedTable
from quayside.sources.scratch import scratch_scope

# Late rows are always processed, so state never expires. Use RocksDB to keep it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_folder(
    stream: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet table with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", folder)
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def upsert_into(
    aggregated_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into `table`, writing only the groups updated by each batch.

    Replayed batches are rewritten rather than skipped, because a batch must run to update the state store.
    """
    return for_each_batch(
        aggregated_df,
        lambda updates_df, _label: table.add(updates_df),
        checkpoint,
        interval,
        "update",
    )


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and a label that is stable across replays.

    The label includes the query id, so batches from a query with a new checkpoint are not
    mistaken for ones already committed. Scratch tables are cleaned up after every batch.
    """
    spark = stream.sparkSession

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, f"{query_id}-{batch_id}")

    return _start_query(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # Each shuffle partition gets a state store, and Spark's default of 200 is too many for a single machine.
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    with default_settings(spark, STATE_STORE_SETTINGS | shuffle_settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
