"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from quayside.session import run_concurrently
from quayside.sinks.versioned import VersionedTable
from quayside.sources.folders import join_path, list_names
from quayside.sources.landing import LandingZone
from quayside.sources.scratch import new_scratch_path


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder and resumes from it on restart."""

    feed_schema: str
    feed_format = "parquet"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.checkpoint = join_path(folder, "checkpoint")

    @abstractmethod
    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query on `stream` triggered every `interval`. If unset, process the available data and stop."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output table. Only available once `has_run` returns True."""

    def has_run(self) -> bool:
        """Return whether the stream has committed at least one batch."""
        return bool(list_names(self.spark, join_path(self.checkpoint, "commits")))

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Column | None = None
    ) -> VersionedTable:
        """Return the versioned table `name` in the job's folder."""
        return VersionedTable(
            self.spark, join_path(self.folder, name), key, partition_by=partition_by
        )

    def landing(self, folder: str) -> LandingZone:
        """Return a landing zone at `folder` with the job's feed schema and format."""
        return LandingZone(self.spark, folder, self.feed_schema, self.feed_format)

    def follow(self, folder: str, interval: str | None = None) -> StreamingQuery:
        """Start the job on the files arriving in `folder`."""
        return self.start(self.landing(folder).stream(), interval)

    def replay(self, history_df: DataFrame, arrival_col: str) -> DataFrame:
        """Backfill the job's tables from historical data and return the result.

        The rows are split into two deliveries at the approximate median of `arrival_col`. The job
        stops after the earlier one and resumes from its checkpoint for the later one.
        """
        landing = self.landing(new_scratch_path(self.spark, "landing"))
        (median,) = history_df.agg(percentile_approx(arrival_col, 0.5, 100)).first()
        is_early = col(arrival_col) <= lit(median)
        uploads = (
            partial(landing.upload, history_df.filter(predicate))
            for predicate in (is_early, ~is_early | isnull(arrival_col))
        )
        for delivery in run_concurrently(self.spark, *uploads):
            landing.release(delivery)
            self.follow(landing.folder).awaitTermination()
        return self.result()
