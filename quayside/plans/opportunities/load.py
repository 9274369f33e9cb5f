"""Load a dimension from a full extract through a staging table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.functions.dates import timestamp_ntz_literal
from quayside.operators import scd2
from quayside.plans.opportunities.dimension import OPPORTUNITIES
from quayside.sinks.versioned import VersionedTable
from quayside.sources.folders import join_path, list_names, write_note
from quayside.sources.scratch import new_scratch_path, scratch_scope
from quayside.sources.tables import ParquetFolder, TableStore, read_table, table_path

log = logging.getLogger(__name__)

# Run time of the nightly load for the stored extract.
EXTRACT_RUN_TIME = datetime(2024, 3, 5, 2, 0)

RUN_NAME_FORMAT = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class ExtractLoad:
    """One run that applies the extract in `source` to the dimension in `target`.

    The result is computed from the target, so it is fully staged before the target is overwritten.
    Runs are identified by `run_time`: retrying a run interrupted after staging only publishes the
    staged result, and retrying a completed run is a no-op. If `run_time` is None, the run first
    publishes any such interrupted run and then uses the current time.

    If `ledger` is set, each completed rewrite appends its `scd2.compute_rewrite_counts` to that audit
    table, along with its `run_no`, `run_time` and the target's final row count (`closing_rows`).
    """

    spark: SparkSession
    source: TableStore
    target: TableStore
    dimension: scd2.Dimension
    run_time: datetime | None
    staging_folder: str
    ledger: VersionedTable | None = None

    def rewrite(self, strict: bool = False) -> DataFrame:
        """Load by comparing row hashes (`scd2.rewrite`), and return the updated target."""
        run = self._timed()

        def transform(source: DataFrame, target: DataFrame) -> DataFrame:
            if self.ledger:
                run._counts.overwrite(
                    scd2.compute_rewrite_counts(source, target, self.dimension)
                )
            return scd2.rewrite(source, target, self.dimension, run.run_time, strict)

        return run._run(transform)

    def synchronize(self, quarantine: VersionedTable) -> DataFrame:
        """Load by comparing column values (`scd2.synchronize`), appending rejected extract rows to `quarantine`."""
        run = self._timed()

        def transform(source: DataFrame, target: DataFrame) -> DataFrame:
            synchronized, rejected = scd2.synchronize(
                source, target, self.dimension, run.run_time
            )
            quarantine.add(rejected, run._name)
            return synchronized

        return run._run(transform)

    @property
    def _name(self) -> str:
        return self.run_time.strftime(RUN_NAME_FORMAT)

    @property
    def _staged(self) -> VersionedTable:
        """The staging table. A versioned target is used directly because it stages its own commits."""
        is_versioned = isinstance(self.target, VersionedTable)
        return (
            self.target
            if is_versioned
            else VersionedTable(self.spark, self.staging_folder)
        )

    @property
    def _counts(self) -> VersionedTable:
        return VersionedTable(
            self.spark, join_path(self.staging_folder, "counts", self._name)
        )

    @property
    def _receipts(self) -> str:
        return join_path(self.staging_folder, "published")

    def _unfinished(self) -> set[str]:
        return set(self._staged.labels()) - {
            "",
            *list_names(self.spark, self._receipts),
        }

    def _timed(self) -> ExtractLoad:
        if self.run_time:
            return self
        for run_name in self._unfinished():
            replace(
                self, run_time=datetime.strptime(run_name, RUN_NAME_FORMAT)
            )._publish()
        return replace(self, run_time=datetime.now())

    @scratch_scope()
    def _run(self, transform: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        if self._name in list_names(self.spark, self._receipts):
            log.info("The run of %s has been published before", self.run_time)
            return self.target.read()
        # A run interrupted while publishing may have left the target partially written.
        unpublished_runs = self._unfinished()
        if unpublished_runs - {self._name}:
            raise RuntimeError(
                f"The run {min(unpublished_runs)} was staged but not published; repeat it first"
            )
        if not unpublished_runs:
            self._staged.overwrite(
                transform(self.source.snapshot(), self.target.snapshot()), self._name
            )
        self._publish()
        return self.target.read()

    def _publish(self) -> None:
        if self._staged is not self.target:
            self.target.overwrite(self._staged.read())
        if self.ledger and self._counts.exists():
            run_no = lit(len(self.ledger.labels()) + 1).alias("run_no")
            final_row_count = (
                lit(self.target.read().count()).cast("bigint").alias("closing_rows")
            )
            audit_record = self._counts.read().select(
                run_no,
                timestamp_ntz_literal(self.run_time).alias("run_time"),
                "*",
                final_row_count,
            )
            self.ledger.add(audit_record, self._name)
        write_note(self.spark, self._receipts, self._name)
        log.info("Published the run of %s", self.run_time)


def _build_extract_load(
    target: TableStore, spark: SparkSession, data_dir: str, run_time: datetime | None
) -> ExtractLoad:
    target.overwrite(read_table(spark, data_dir, "oppty_target"))
    source = ParquetFolder(spark, table_path(data_dir, "oppty_source"))
    return ExtractLoad(
        spark,
        source,
        target,
        OPPORTUNITIES,
        run_time,
        new_scratch_path(spark, "staging"),
    )


def rewritten_dimension(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_RUN_TIME
) -> DataFrame:
    """Rewrite a copy of the target dimension: keep history, close changed rows and insert new versions."""
    target = ParquetFolder(spark, new_scratch_path(spark, "opportunities"))
    return _build_extract_load(target, spark, data_dir, run_time).rewrite()


def synchronized_dimension(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_RUN_TIME
) -> DataFrame:
    """Fully synchronize a copy of the target dimension with the extract in one atomic commit."""
    target = VersionedTable(spark, new_scratch_path(spark, "opportunities"))
    quarantine = VersionedTable(spark, new_scratch_path(spark, "quarantine"))
    return _build_extract_load(target, spark, data_dir, run_time).synchronize(
        quarantine
    )


def nightly_ledger(spark: SparkSession, data_dir: str, num_runs: int = 2) -> DataFrame:
    """Rewrite a copy of the target `num_runs` times, and return each run's counts of added, copied and lost rows."""
    target = ParquetFolder(spark, new_scratch_path(spark, "opportunities"))
    audit_table = VersionedTable(spark, new_scratch_path(spark, "ledger"))
    load = replace(
        _build_extract_load(target, spark, data_dir, None), ledger=audit_table
    )
    for _ in range(num_runs):
        load.rewrite()
    return audit_table.read()
