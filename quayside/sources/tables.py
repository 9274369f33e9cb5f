"""Helpers for reading and writing plain Parquet tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from quayside.session import get_broadcast_threshold
from quayside.sources.folders import join_path

# 1 MB of compressed text justifies the overhead of a task. Parquet row groups rarely exceed 128 MB.
PARSE_TASK_BYTES = 2**20
ROW_GROUP_BYTES = 2**27


class TableStore(ABC):
    """Storage-agnostic interface for reading and overwriting a table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows using the schema reported by the store."""

    @abstractmethod
    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows."""

    def snapshot(self) -> DataFrame:
        """Read the table for use in a query plan that scans it more than once."""
        return self.read()


@dataclass(frozen=True)
class ParquetFolder(TableStore):
    """A `TableStore` backed by a Parquet folder. It cannot be overwritten by a DataFrame that reads from it."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table that is much more expensive to parse than to scan.

    Each row group is read by a single task, so a medium-sized table with too few row groups is
    repartitioned across the cores. Large tables always have enough row groups.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    target_partitions = min(num_cores, size_bytes // PARSE_TASK_BYTES)
    if target_partitions < 2 or size_bytes > num_cores * ROW_GROUP_BYTES:
        return df
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df.repartition(target_partitions)
        if 2 * non_empty_partitions < target_partitions
        else df
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. For a stored table, this is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold. Does not trigger a job."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it. Fails if `path` already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def register_view(rows: DataFrame, name: str) -> DataFrame:
    """Register `rows` as the temporary view `name` and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def collect_distinct_dates(rows: DataFrame, date_col: str) -> list:
    """Return the distinct dates in `date_col` in ascending order. Low cardinality makes them safe to collect."""
    return sorted(day for (day,) in rows.select(date_col).distinct().collect())
