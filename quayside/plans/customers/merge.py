"""Batch and streaming merges of incremental loads into an SCD Type 2 dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.aggregates import sum_or_zero
from quayside.functions.columns import all_not_null
from quayside.operators.scd2 import HISTORY_FLAG, Dimension, is_current
from quayside.operators.scd2_merge import flag_key_conflicts, compute_merge_changes
from quayside.session import run_concurrently
from quayside.sinks.versioned import VersionedTable
from quayside.sources.folders import join_path, list_names, write_note
from quayside.sources.scratch import materialize, new_scratch_path, scratch_scope
from quayside.sources.tables import (
    ParquetFolder,
    TableStore,
    collect_distinct_dates,
    read_table,
    table_path,
)
from quayside.streaming.job import StreamJob
from quayside.streaming.runner import for_each_batch

CUSTOMERS = Dimension(keys=["id"], tracked=["job", "address"])


class DimensionMerge(StreamJob):
    """Merge loads into a working copy of a dimension, one `load_date` at a time.

    `working`     the dimension, with one table version per copy of the target and one per load
    `quarantine`  rows skipped because their key had conflicting values within a load

    Each load is a single commit to the working table, labelled with its date. Commits are atomic and
    idempotent: a load replayed after a restart or resent by the source is not applied twice.
    """

    def __init__(self, spark: SparkSession, folder: str, dimension: Dimension) -> None:
        super().__init__(spark, folder)
        self.dimension = dimension
        # Current rows that share a key and hash are always closed together.
        row_key = [*dimension.keys, "hash_value"]
        self.working = VersionedTable(
            spark, join_path(folder, "dimension"), row_key, is_open=is_current()
        )
        self.quarantine = self.table("quarantine", key=["load_date"])
        self._planned_changes = self.table("change_feed", key=["load_date"])
        self._receipts = join_path(folder, "published")

    @property
    def feed_schema(self) -> str:
        """The input schema as DDL: the dimension's columns, minus those the merge generates, plus `load_date`."""
        input_df = self.working.read().drop("flag", "version", "hash_value", "end_date")
        return f"{input_df.schema.toDDL()}, load_date date"

    def run(
        self, source: TableStore, target: TableStore, load_date: date | None = None
    ) -> DataFrame:
        """Merge the pending loads in `source`, overwrite `target`, and read it back.

        If `load_date` is given, the whole source is treated as that day's load and needs no `load_date` column.
        """
        self.copy_target(target)
        loads = source.read()
        self.merge_loads(
            loads.withColumn("load_date", lit(load_date)) if load_date else loads
        )
        self._publish(target)
        return target.read()

    def copy_target(self, target: TableStore) -> None:
        """Reset the working table from `target` to preserve changes made by other writers.

        If a previous run stopped before overwriting `target`, resume from its working table instead.
        """
        if not self.working.exists() or self._is_published():
            self.working.overwrite(target.read())
            self._note_published()

    @scratch_scope()
    def merge_loads(self, loads: DataFrame) -> None:
        """Merge pending loads, oldest first. Raise `ValueError` if one predates the last merged load."""
        merged_labels = self.working.labels()
        keys = list(self.dimension.keys)
        key_casts = {
            name: col(name).cast(dtype)
            for name, dtype in self.working.read().select(keys).dtypes
        }
        pending = loads.filter(
            ~col("load_date").cast("string").isin(merged_labels)
        ).withColumns(key_casts)
        flagged = materialize(flag_key_conflicts(pending, [*keys, "load_date"]))
        load_dates = collect_distinct_dates(flagged, "load_date")
        if not load_dates and self._planned_changes.exists():
            return
        if load_dates and load_dates[0].isoformat() < max(merged_labels):
            raise ValueError(
                f"The load of {load_dates[0]} is older than the last one merged, {max(merged_labels)}"
            )

        valid_rows, conflicting_rows = (
            flagged.filter(col("has_rivals") == has_conflict).drop("has_rivals")
            for has_conflict in (False, True)
        )
        planned_changes = compute_merge_changes(
            valid_rows, self.working.rows_for(valid_rows.select(keys)), self.dimension
        )
        changes = materialize(planned_changes, "load_date").select(
            planned_changes.columns
        )
        # Write the quarantine and change feed first, because a committed load is never reprocessed.
        # A placeholder row with a null action lets even a no-op load replace changes left by an interrupted run.
        placeholders = self.spark.range(1).select(
            explode(lit(load_dates).cast("array<date>")).alias("load_date")
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.add(conflicting_rows),
            lambda: self._planned_changes.add(
                changes.unionByName(placeholders, allowMissingColumns=True)
            ),
        )
        for load_date in load_dates:
            self.working.add(
                changes.filter(col("load_date") == load_date).drop(
                    "load_date", "action"
                ),
                load_date.isoformat(),
            )

    def change_feed(self) -> DataFrame:
        """Return the rows closed or inserted by each committed load, with their `load_date` and `action`."""
        is_committed = col("load_date").cast("string").isin(self.working.labels())
        return self._planned_changes.read().filter(is_committed & isnotnull("action"))

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(
            stream,
            lambda batch_df, _label: self.merge_loads(batch_df),
            self.checkpoint,
            interval,
        )

    def result(self) -> DataFrame:
        return self.working.read()

    def roll_back(self, snapshot_no: int, target: TableStore) -> None:
        """Restore the dimension to an earlier snapshot and publish it to `target`.

        Rolled-back loads stay in the change feed and still count as merged, so the next run
        does not reapply a bad load. Send corrected rows under a new `load_date`.
        """
        self.working.overwrite(self.working.read(snapshot_no))
        self._publish(target)

    def snapshot_summary(self) -> DataFrame:
        """Return counts for each snapshot of the working table, derived from each stored row's snapshot range."""
        keys = self.dimension.keys
        labels = self.working.labels()
        count_conditions = {
            "total_rows": lit(True),
            "current_rows": is_current(),
            "history_rows": col("flag") == HISTORY_FLAG,
        }
        count_aggs = [
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
        total_aggs = [
            *(sum_or_zero(name).alias(name) for name in count_conditions),
            F.max("max_version").alias("max_version"),
        ]
        # To avoid double counting an id, each snapshot range counts it only once its earlier ranges have ended.
        prior_ranges_window = (
            Window.partitionBy(*keys)
            .orderBy("since", "until")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        first_counted_snapshot = when(
            all_not_null(keys),
            greatest("since", F.max("until").over(prior_ranges_window)),
        )
        snapshot_counts = (
            self.working.lifetimes()
            .groupBy(*keys, "since", "until")
            .agg(*count_aggs, F.max("version").alias("max_version"))
            .withColumn("counts_from", first_counted_snapshot)
            .groupBy("since", "until", "counts_from")
            .agg(*total_aggs, count("*").alias("ids"))
            .withColumn("snapshot_no", explode(sequence("since", col("until") - 1)))
        )
        all_snapshots = self.spark.range(len(labels)).select(
            col("id").cast("int").alias("snapshot_no")
        )
        id_count = when(col("snapshot_no") >= col("counts_from"), col("ids"))
        return (
            snapshot_counts.unionByName(all_snapshots, allowMissingColumns=True)
            .groupBy("snapshot_no")
            .agg(*total_aggs, sum_or_zero(id_count).alias("distinct_ids"))
            .withColumn("load_date", get(lit(labels), "snapshot_no").try_cast("date"))
            .select(
                "snapshot_no",
                "load_date",
                *count_conditions,
                "distinct_ids",
                "max_version",
            )
        )

    def _publish(self, target: TableStore) -> None:
        if not self._is_published():
            target.overwrite(self.working.read())
            self._note_published()

    def _is_published(self) -> bool:
        """Return whether the working table's latest version is marked as published to the target."""
        return str(len(self.working.labels()) - 1) in list_names(
            self.spark, self._receipts
        )

    def _note_published(self) -> None:
        write_note(self.spark, self._receipts, str(len(self.working.labels()) - 1))


def _open_stored_table(spark: SparkSession, data_dir: str, name: str) -> ParquetFolder:
    return ParquetFolder(spark, table_path(data_dir, name))


def _build_customer_merge(spark: SparkSession, data_dir: str) -> DimensionMerge:
    merge = DimensionMerge(spark, new_scratch_path(spark, "customer-merge"), CUSTOMERS)
    merge.copy_target(_open_stored_table(spark, data_dir, "customer_target"))
    return merge


def merged_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every load into a copy of the target customer dimension, and return that copy."""
    target = ParquetFolder(spark, new_scratch_path(spark, "customers"))
    target.overwrite(read_table(spark, data_dir, "customer_target"))
    merge = DimensionMerge(spark, new_scratch_path(spark, "customer-merge"), CUSTOMERS)
    return merge.run(_open_stored_table(spark, data_dir, "customer_source"), target)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows closed or inserted by each load, for downstream consumers."""
    merge = _build_customer_merge(spark, data_dir)
    merge.merge_loads(read_table(spark, data_dir, "customer_source"))
    return merge.change_feed()


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension's counts before the first load and after each load."""
    merge = _build_customer_merge(spark, data_dir)
    merge.merge_loads(read_table(spark, data_dir, "customer_source"))
    return merge.snapshot_summary()


def streamed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loads as they arrive on a stream, and return the final dimension."""
    return _build_customer_merge(spark, data_dir).replay(
        read_table(spark, data_dir, "customer_source"), "load_date"
    )
