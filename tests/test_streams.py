"""Tests that streaming jobs match the batch result despite out-of-order rows and replayed micro-batches."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from quayside.plans.retail import sql as retail_sql
from quayside.plans.retail.streams import HoldAndRelease
from quayside.sources.tables import read_table
from tests.support import assert_matches_sql, stopped_at, table


def remove_last_batch_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job.checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink()


def test_held_sales_are_recovered_after_failure_between_commits(
    spark, rough_dir, tmp_path
):
    sales_df = read_table(spark, rough_dir, "sales_landing")
    job = HoldAndRelease(spark, str(tmp_path / "job"))
    landing = job.landing(str(tmp_path / "landing"))
    dump_date = col("dump_date")
    failure_date = date(2024, 2, 26)

    def ingest_dumps(date_filter):
        landing.deliver(sales_df.filter(date_filter))
        job.follow(landing.folder).awaitTermination()

    ingest_dumps(dump_date < failure_date)
    with stopped_at(job.held, "overwrite"):
        ingest_dumps(dump_date == failure_date)
    ingest_dumps(dump_date > failure_date)
    assert_matches_sql(job.result().toArrow(), retail_sql.RELEASED_SALES_SQL, rough_dir)
