"""Tests for loading an SCD Type 2 dimension from full extracts."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from hashlib import sha1

import pytest
from quayside.operators import scd2
from quayside.plans.opportunities.load import ExtractLoad, nightly_ledger
from quayside.plans.opportunities.sql import NIGHTLY_LEDGER_SQL
from quayside.sinks.versioned import VersionedTable
from quayside.sources.tables import ParquetFolder
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_file_mtimes,
    get_final_plan,
    stopped_at,
    table,
)

DIMENSION = scd2.Dimension(keys=["id"], tracked=["status"])
SOURCE_SCHEMA = "id int, status string"
TARGET_SCHEMA = f"""{SOURCE_SCHEMA}, inserted_timestamp timestamp_ntz, hash_value string, version int, flag string,
    updated_timestamp timestamp_ntz"""
THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 3, 5, 2)


def version(key, status, version_no, since=THEN, until=None):
    return (
        key,
        status,
        since,
        sha1(status.encode()).hexdigest(),
        version_no,
        "Y" if until else "N",
        until,
    )


EXPIRED_ROWS = [version(2, "first", 1, until=THEN), version(4, "gone", 1, until=THEN)]
TARGET_ROWS = [
    *EXPIRED_ROWS,
    version(1, "same", 1),
    version(2, "old", 2),
    version(3, "absent", 1),
]
SOURCE_ROWS = [(1, "same"), (2, "changed"), (4, "back"), (5, "new"), (None, "keyless")]
EXPECTED_COMMON_ROWS = [
    *EXPIRED_ROWS,
    version(1, "same", 1),
    version(2, "old", 2, until=NOW),
    version(2, "changed", 3, NOW),
    version(5, "new", 1, NOW),
]
EXPECTED_REWRITE_ROWS = [
    *EXPECTED_COMMON_ROWS,
    version(3, "absent", 1),
    version(4, "back", 1, NOW),
    version(None, "keyless", 1, NOW),
]
EXPECTED_SYNC_ROWS = [
    *EXPECTED_COMMON_ROWS,
    version(3, "absent", 1, until=NOW),
    version(4, "back", 2, NOW),
]


@pytest.fixture
def load(spark, tmp_path):
    source, target = (
        ParquetFolder(spark, str(tmp_path / name)) for name in ("source", "target")
    )
    source.overwrite(table(spark, SOURCE_SCHEMA, SOURCE_ROWS))
    target.overwrite(table(spark, TARGET_SCHEMA, TARGET_ROWS))
    return ExtractLoad(spark, source, target, DIMENSION, NOW, str(tmp_path / "staging"))


def test_completed_rewrite_is_not_reapplied(load):
    assert collect_multiset(load.rewrite()) == Counter(EXPECTED_REWRITE_ROWS)
    mtimes = get_file_mtimes(load.target.path)
    load.rewrite()
    assert get_file_mtimes(load.target.path) == mtimes


def test_interrupted_publish_resumes_from_staging(spark, load):
    with stopped_at(ParquetFolder, "overwrite"):
        load.rewrite()
    load.target.overwrite(table(spark, TARGET_SCHEMA, EXPECTED_REWRITE_ROWS[:2]))
    with pytest.raises(RuntimeError, match="staged but not published"):
        replace(load, run_time=NOW + timedelta(days=1)).rewrite()
    assert collect_multiset(load.rewrite()) == Counter(EXPECTED_REWRITE_ROWS)


def test_rewrite_without_run_time_resumes_interrupted_run_then_uses_current_time(
    spark, load, tmp_path
):
    load = replace(load, ledger=VersionedTable(spark, str(tmp_path / "ledger")))
    with stopped_at(ParquetFolder, "overwrite"):
        load.rewrite()
    start_time = datetime.now()
    result_df = replace(load, run_time=None).rewrite()

    first_run, second_run = load.ledger.read().orderBy("run_no").collect()
    assert first_run == (1, NOW, 5, 3, 1, 0, 0, 9) and second_run[2:] == (
        9,
        1,
        0,
        0,
        0,
        10,
    )
    assert start_time < second_run.run_time < datetime.now()
    assert collect_multiset(result_df) == Counter(
        [*EXPECTED_REWRITE_ROWS, version(None, "keyless", 1, second_run.run_time)]
    )


def test_nightly_ledger_matches_reference_sql(spark, rough_dir):
    assert_matches_sql(
        nightly_ledger(spark, rough_dir).drop("run_time").toArrow(),
        NIGHTLY_LEDGER_SQL,
        rough_dir,
    )


def test_synchronize_quarantines_rejected_rows_and_is_idempotent(spark, load, tmp_path):
    load.source.overwrite(
        table(spark, SOURCE_SCHEMA, [*SOURCE_ROWS, (5, "new"), (1, "rival")])
    )
    quarantine = VersionedTable(spark, str(tmp_path / "quarantine"))
    assert collect_multiset(load.synchronize(quarantine)) == Counter(EXPECTED_SYNC_ROWS)
    assert collect_multiset(quarantine.read()) == Counter(
        [
            (None, "keyless", "null_key"),
            (1, "same", "rival_rows"),
            (1, "rival", "rival_rows"),
        ]
    )
    rerun = scd2.synchronize(
        load.source.read(), load.target.read(), DIMENSION, NOW + timedelta(days=1)
    )
    assert collect_multiset(rerun.rows) == Counter(EXPECTED_SYNC_ROWS)


@pytest.mark.parametrize(
    ("hash_value", "flag", "complaint"),
    [(None, "N", "no hash"), ("h", "n", "unknown flag")],
)
def test_strict_rewrite_raises_on_invalid_target_row(
    spark, hash_value, flag, complaint
):
    target_df = table(
        spark, TARGET_SCHEMA, [(1, "same", THEN, hash_value, 1, flag, None)]
    )
    with pytest.raises(Exception, match=complaint):
        scd2.rewrite(
            table(spark, SOURCE_SCHEMA, SOURCE_ROWS),
            target_df,
            DIMENSION,
            NOW,
            strict=True,
        ).collect()


def test_rewrite_uses_single_join(load):
    assert (
        get_final_plan(
            scd2.rewrite(load.source.read(), load.target.read(), DIMENSION, NOW)
        ).count("Join ")
        == 1
    )
