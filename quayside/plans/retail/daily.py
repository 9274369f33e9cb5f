"""The daily batch: refine the day's dump against the held sales, then enrich it to build the report."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    left,
    lit,
    map_from_arrays,
    substring_index,
    to_date,
    try_element_at,
)

from quayside.operators.hold import refine
from quayside.operators.joins import anti_join
from quayside.plans.retail.enrichment import MasterTables, enrich
from quayside.plans.retail.layout import (
    SALE_COLUMNS,
    SALE_HOLD,
    DailyFolders,
    RetailLayout,
)
from quayside.session import run_concurrently
from quayside.sources.delimited import DelimitedFormat
from quayside.sources.folders import (
    get_completion_time,
    fingerprint,
    is_complete,
    write_note,
)
from quayside.sources.scratch import cached, materialize, scratch_scope

log = logging.getLogger(__name__)

# Marker file written to a day's report folder once the report has also been written to `Final`.
PUBLISHED_MARKER = "_PUBLISHED"
# Marker file written to a day's hold folder after refinement. Its name includes the input files' fingerprint.
REFINED_MARKER = "_REFINED_{}"


class IncompleteFolderError(RuntimeError):
    """A folder that a task depends on is missing or only partially written."""


@dataclass(frozen=True)
class DailyBatch:
    """The daily batch for one folder layout. All state from earlier runs is read from those folders.

    Each task overwrites only its own day's folders, so tasks are idempotent.
    A failed task is retried up to `retries` times, `retry_delay` seconds apart.
    """

    spark: SparkSession
    layout: RetailLayout
    retries: int = 1
    retry_delay: float = 0

    def run_day(self, day: date) -> None:
        """Run the day's refine task and, if it succeeds, the report task."""
        self._attempt(self.refine, day)
        self._attempt(self.report, day)

    @scratch_scope()
    def catch_up(self, until: date = date.max) -> None:
        """Process the dumps dated before `until` in order, skipping completed tasks.

        A task is also rerun if its input files have changed, so a late or corrected dump file
        propagates to later days. Refinement depends only on the previous day's hold, so it runs
        concurrently with the previous day's report. The master files are parsed once.
        """
        days = [day for day in self.layout.dumps.days(self.spark) if day < until]
        get_masters = cache(self._stored_masters)
        for previous_day, day in pairwise([None, *days, None]):
            run_concurrently(
                self.spark,
                partial(self._report_if_due, previous_day, get_masters),
                partial(self._refine_if_due, day),
            )

    @scratch_scope()
    def refine(self, day: date) -> None:
        """Fill missing values in the day's dump from the previous hold, and write its valid sales and new hold."""
        layout = self.layout
        previous_hold_path = self._previous_hold(day)
        # Fingerprint the inputs before reading, so that a file arriving mid-run triggers a rerun.
        marker = self._refined_marker(day)
        raw_sales = layout.dump_format.read(self.spark, layout.dumps.of(day))
        previous_hold = (
            layout.hold_format.read(self.spark, previous_hold_path)
            if previous_hold_path
            else None
        )
        valid_sales, new_hold = refine(
            raw_sales, previous_hold, SALE_HOLD, layout.lossless_hold, keep=cached
        )
        run_concurrently(
            self.spark,
            lambda: layout.valid_format.write(valid_sales, layout.valid.of(day)),
            lambda: layout.hold_format.write(new_hold, layout.hold.of(day)),
        )
        write_note(self.spark, layout.hold.of(day), marker)
        log.info("Refined the dump of %s", day)

    def enrich(self, day: date) -> None:
        """Overwrite `Final` with the report of the day's valid sales."""
        self.layout.final_format.write(
            self._enriched(day, self._masters()), self.layout.final
        )

    def report(self, day: date, masters: MasterTables | None = None) -> None:
        """Write the day's report to a permanent dated folder, copy it to `Final`, and mark the day as published."""
        folder = self.layout.reports.of(day)
        self._enriched(day, masters or self._masters()).write.mode("overwrite").parquet(
            folder, compression="zstd"
        )
        self.layout.final_format.write(self._read_reports(folder), self.layout.final)
        write_note(self.spark, folder, PUBLISHED_MARKER)
        log.info("Reported the sales of %s", day)

    def corrections(self) -> DataFrame:
        """Run `catch_up`, and return the sales whose row count changed in a day's Valid or Hold `folder`.

        The before and after counts start at the first day that needs refinement.
        """
        pending_days = (
            day
            for day in self.layout.dumps.days(self.spark)
            if not self._is_refined(day)
        )
        start_date = next(pending_days, date.max)
        before_snapshot = materialize(self._published(start_date))
        self.catch_up()
        is_before = col("is_before")
        return (
            before_snapshot.withColumn("is_before", lit(True))
            .union(self._published(start_date).withColumn("is_before", lit(False)))
            .groupBy(before_snapshot.columns)
            .agg(
                count_if(is_before).alias("rows_before"),
                count_if(~is_before).alias("rows_after"),
            )
            .filter(col("rows_before") != col("rows_after"))
        )

    def final_report(self) -> DataFrame:
        """Read the report for the most recently enriched day."""
        return self.layout.final_format.read(
            self.spark, self._completed(self.layout.final)
        )

    def landed_sales(self) -> DataFrame:
        """Read the dumps for all days, with a `dump_date` column."""
        dump_folders = self.layout.dumps
        paths = [dump_folders.of(day) for day in dump_folders.days(self.spark)]
        return _with_dump_date(
            self.layout.dump_format.read(self.spark, paths), dump_folders
        )

    def valid_sales(self) -> DataFrame:
        """Read the valid sales for all days, with a `dump_date` column."""
        valid_folders = self.layout.valid
        return _with_dump_date(
            self.layout.valid_format.read(self.spark, self._finished(valid_folders)),
            valid_folders,
        )

    def held_sales(self) -> DataFrame:
        """Read the held sales for all days, with a `dump_date` column."""
        hold_folders = self.layout.hold
        return _with_dump_date(
            self.layout.hold_format.read(self.spark, self._finished(hold_folders)),
            hold_folders,
        )

    def reports(self) -> DataFrame:
        """Read the reports for all days, with a `dump_date` column."""
        report_folders = self.layout.reports
        return _with_dump_date(
            self._read_reports(*self._finished(report_folders)), report_folders
        )

    def lost_sales(self) -> DataFrame:
        """Return the held sales that the refinement on `lost_date` neither updated nor carried forward."""
        days = self.layout.hold.days(self.spark)
        next_day_map = map_from_arrays(
            *(lit(dates).cast("array<date>") for dates in (days[:-1], days[1:]))
        )
        held_sales = self.held_sales()
        opening_hold = held_sales.withColumn(
            "dump_date", try_element_at(next_day_map, "dump_date")
        ).dropna(subset="dump_date")
        join_keys = ["dump_date", "sale_id"]
        observed_keys = (
            self.landed_sales().select(join_keys).union(held_sales.select(join_keys))
        )
        dropped_sales = anti_join(opening_hold, observed_keys, join_keys).filter(
            lit(not self.layout.lossless_hold)
        )
        return dropped_sales.withColumnRenamed("dump_date", "lost_date")

    def control_totals(self) -> DataFrame:
        """Count the rows in the dump and in each output folder, per `dump_date`."""
        stages = {
            "landed_rows": self.landed_sales(),
            "valid_rows": self.valid_sales(),
            "hold_rows": self.held_sales(),
            "report_rows": self.reports(),
        }
        tagged_dfs = (
            df.select("dump_date", lit(name).alias("stage"))
            for name, df in stages.items()
        )
        counts = (count_if(col("stage") == name).alias(name) for name in stages)
        return reduce(DataFrame.union, tagged_dfs).groupBy("dump_date").agg(*counts)

    def _published(self, start_date: date) -> DataFrame:
        def read_sales(
            name: str, folders: DailyFolders, file_format: DelimitedFormat
        ) -> DataFrame:
            paths = (
                folders.of(day) for day in folders.days(self.spark) if day >= start_date
            )
            df = file_format.read(
                self.spark, [path for path in paths if is_complete(self.spark, path)]
            )
            return _with_dump_date(df, folders).select(
                "dump_date", lit(name).alias("folder"), *SALE_COLUMNS
            )

        valid_sales = read_sales("Valid", self.layout.valid, self.layout.valid_format)
        return valid_sales.union(
            read_sales("Hold", self.layout.hold, self.layout.hold_format)
        )

    def _masters(self) -> MasterTables:
        master_files = self.layout.master_files
        return MasterTables(
            **{
                name: file_format.read(self.spark, folder)
                for name, (folder, file_format) in master_files.items()
            }
        )

    def _stored_masters(self) -> MasterTables:
        return MasterTables(
            *run_concurrently(
                self.spark, *(partial(materialize, df) for df in self._masters())
            )
        )

    def _enriched(self, day: date, masters: MasterTables) -> DataFrame:
        sales = self.layout.valid_format.read(
            self.spark, self._completed(self.layout.valid.of(day))
        )
        return enrich(sales, masters, self.layout.keep_landed_amounts)

    def _read_reports(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(self.layout.final_format.schema).parquet(*folders)

    def _refine_if_due(self, day: date | None) -> None:
        if day and not self._is_refined(day):
            self._attempt(self.refine, day)

    def _report_if_due(
        self, day: date | None, get_masters: Callable[[], MasterTables]
    ) -> None:
        # Refinement always rewrites the day's valid sales, so a report that predates them is stale.
        if day and (self._reported_at(day) or 0) < get_completion_time(
            self.spark, self.layout.valid.of(day)
        ):
            self._attempt(lambda day: self.report(day, get_masters()), day)

    def _attempt(self, task: Callable[[date], None], day: date) -> None:
        for _ in range(self.retries):
            try:
                return task(day)
            except Exception:
                log.exception("A task failed for %s and will be tried again", day)
                time.sleep(self.retry_delay)
        return task(day)

    def _previous_hold(self, day: date) -> str | None:
        """Return the hold folder of the latest day before `day` with a dump or a hold, or None for the first day."""
        known_days = self.layout.dumps.days(self.spark) + self.layout.hold.days(
            self.spark
        )
        previous_day = max(
            (known_day for known_day in known_days if known_day < day), default=None
        )
        return previous_day and self._completed(self.layout.hold.of(previous_day))

    def _refined_marker(self, day: date) -> str:
        input_paths = filter(
            None, [self.layout.dumps.of(day), self._previous_hold(day)]
        )
        return REFINED_MARKER.format(fingerprint(self.spark, *input_paths))

    def _is_refined(self, day: date) -> bool:
        """Check whether the day's valid and hold folders were fully written from its current input files."""
        valid_path = self.layout.valid.of(day)
        hold_path = self.layout.hold.of(day)
        outputs_complete = is_complete(self.spark, valid_path) and is_complete(
            self.spark, hold_path
        )
        return (
            outputs_complete
            and get_completion_time(self.spark, hold_path, self._refined_marker(day))
            is not None
        )

    def _reported_at(self, day: date) -> int | None:
        return get_completion_time(
            self.spark, self.layout.reports.of(day), PUBLISHED_MARKER
        )

    def _completed(self, folder: str) -> str:
        if not is_complete(self.spark, folder):
            raise IncompleteFolderError(
                f"{folder} is missing or was not written to the end"
            )
        return folder

    def _finished(self, folders: DailyFolders) -> list[str]:
        return [self._completed(folders.of(day)) for day in folders.days(self.spark)]


def _with_dump_date(df: DataFrame, folders: DailyFolders) -> DataFrame:
    date_string = left(
        substring_index("_metadata.file_path", f"/{folders.stem}", -1), lit(8)
    )
    return df.select(to_date(date_string, "ddMMyyyy").alias("dump_date"), "*")
