"""Backfill the daily batch by exporting historical tables to its input layout and running it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.retail.daily import DailyBatch
from quayside.plans.retail.enrichment import MasterTables
from quayside.plans.retail.layout import SALE_HOLD, RetailLayout
from quayside.session import run_concurrently
from quayside.sources.delimited import find_multiline_tables
from quayside.sources.folders import join_path, list_names, publish
from quayside.sources.scratch import new_scratch_path
from quayside.sources.tables import read_table


def export_dumps(raw_sales: DataFrame, layout: RetailLayout) -> None:
    """Write one dump folder per `dump_date`, in a single pass."""
    spark = raw_sales.sparkSession
    staging_path = join_path(layout.input_folder, "_export")
    layout.dump_format.write(raw_sales, staging_path, "dump_date")
    for name in list_names(spark, staging_path):
        if name.startswith("dump_date="):
            day = date.fromisoformat(name.removeprefix("dump_date="))
            publish(spark, join_path(staging_path, name), layout.dumps.of(day))


def export_masters(masters: MasterTables, layout: RetailLayout) -> None:
    """Write the three master data files."""
    write_tasks = (
        partial(file_format.write, getattr(masters, name), folder)
        for name, (folder, file_format) in layout.master_files.items()
    )
    run_concurrently(masters.products.sparkSession, *write_tasks)


def create_scratch_batch(spark: SparkSession, **tables: DataFrame) -> DailyBatch:
    """Create a batch over empty scratch folders, with file formats that support the given tables.

    Outputs are compressed because a backfill writes each day's sales as text several times.
    """
    input_path, output_path = (
        join_path(new_scratch_path(spark, "retail"), name)
        for name in ("Inputs", "Outputs")
    )
    return DailyBatch(
        spark,
        RetailLayout(
            input_path,
            output_path,
            multiline=find_multiline_tables(tables),
            compress_outputs=True,
        ),
    )


def _prepare_refined_batch(spark: SparkSession, data_dir: str) -> DailyBatch:
    raw_sales = read_table(spark, data_dir, "sales_landing")
    batch = create_scratch_batch(spark, sales=raw_sales)
    export_dumps(raw_sales, batch.layout)
    for day in batch.layout.dumps.days(spark):
        batch.refine(day)
    return batch


def _prepare_landed_batch(spark: SparkSession, data_dir: str) -> DailyBatch:
    raw_sales = read_table(spark, data_dir, "sales_landing")
    masters = MasterTables.from_tables(spark, data_dir)
    batch = create_scratch_batch(spark, sales=raw_sales, **masters._asdict())
    run_concurrently(
        spark,
        lambda: export_dumps(raw_sales, batch.layout),
        lambda: export_masters(masters, batch.layout),
    )
    return batch


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine all dumps in order, and return each day's valid sales."""
    return _prepare_refined_batch(spark, data_dir).valid_sales()


def held_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine all dumps in order, and return the sales on hold at the end of each day."""
    return _prepare_refined_batch(spark, data_dir).held_sales()


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine all dumps in order, and return the held sales dropped due to null ids so they can be resent."""
    return _prepare_refined_batch(spark, data_dir).lost_sales()


def build_complete_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all sales that arrived with both a quantity and a vendor, in a single run."""
    raw_sales = read_table(spark, data_dir, "sales_landing")
    masters = MasterTables.from_tables(spark, data_dir)
    batch = create_scratch_batch(spark, sales=raw_sales, **masters._asdict())
    layout = batch.layout
    day = raw_sales.agg(F.max("dump_date")).first()[0] or date.today()
    run_concurrently(
        spark,
        lambda: layout.valid_format.write(
            raw_sales.filter(SALE_HOLD.reason().isNull()), layout.valid.of(day)
        ),
        lambda: export_masters(masters, layout),
    )
    batch.enrich(day)
    return batch.final_report()


def build_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch for each day in order, and return the daily reports."""
    batch = _prepare_landed_batch(spark, data_dir)
    batch.catch_up()
    return batch.reports()


def simulate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop between the middle day's two tasks, restart, rerun the last day, and return the control totals."""
    batch = _prepare_landed_batch(spark, data_dir)
    days = batch.layout.dumps.days(spark)
    if days:
        middle_day = days[(len(days) - 1) // 2]
        batch.catch_up(until=middle_day)
        batch.refine(middle_day)

        batch = DailyBatch(spark, batch.layout)
        batch.catch_up()
        batch.run_day(days[-1])
    return batch.control_totals()
