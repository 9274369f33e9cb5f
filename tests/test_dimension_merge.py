"""Tests for merging incremental loads into an SCD Type 2 dimension."""

from collections import Counter
from datetime import date
from hashlib import sha1
from unittest.mock import patch

import pytest

from quayside import cli
from quayside.operators.scd2 import Dimension
from quayside.plans.customers.merge import DimensionMerge
from quayside.sources.tables import ParquetFolder
from tests.support import collect_multiset, stopped_at, table

DIMENSION = Dimension(keys=["id"], tracked=["job"])
SOURCE_SCHEMA = "id int, job string, start_date date, load_date date"
TARGET_SCHEMA = "id int, job string, flag string, version int, hash_value string, start_date date, end_date date"
LONG_AGO = date(2021, 1, 1)
FIRST = date(2024, 2, 5)
SECOND = date(2024, 2, 12)


def version(key, job, version_no, start=LONG_AGO, end=date.max):
    return (
        key,
        job,
        "N" if end == date.max else "Y",
        version_no,
        sha1(job.encode()).hexdigest(),
        start,
        end,
    )


def make_load_rows(load_date, *rows):
    return [(key, job, load_date, load_date) for key, job in rows]


UNCHANGED_ROWS = [version(2, "baker", 1), version(3, "retired", 1, end=LONG_AGO)]
STORED_ROWS = [version(1, "clerk", 1), *UNCHANGED_ROWS]
FIRST_LOAD = make_load_rows(
    FIRST,
    (1, "cook"),
    (1, "cook"),
    (2, "pilot"),
    (2, "poet"),
    (3, "back"),
    (None, "keyless"),
)
SECOND_LOAD = make_load_rows(SECOND, (1, "clerk"), (2, "baker"), (4, "new"))
EXPECTED_MERGED_ROWS = [
    *UNCHANGED_ROWS,
    version(1, "clerk", 1, end=FIRST),
    version(1, "cook", 2, FIRST, SECOND),
    version(1, "clerk", 3, SECOND),
    version(None, "keyless", 1, FIRST),
    version(4, "new", 1, SECOND),
]


@pytest.fixture
def source(spark, tmp_path):
    store = ParquetFolder(spark, str(tmp_path / "source"))
    store.overwrite(table(spark, SOURCE_SCHEMA, SECOND_LOAD + FIRST_LOAD))
    return store


@pytest.fixture
def target(spark, tmp_path):
    store = ParquetFolder(spark, str(tmp_path / "target"))
    store.overwrite(table(spark, TARGET_SCHEMA, STORED_ROWS))
    return store


@pytest.fixture
def merge(spark, tmp_path):
    return DimensionMerge(spark, str(tmp_path / "work"), DIMENSION)


def test_restart_resumes_from_uncommitted_load(spark, merge, source, target):
    with stopped_at(merge.working, "add"):
        merge.run(source, target)
    assert (
        collect_multiset(merge.result())
        == collect_multiset(target.read())
        == Counter(STORED_ROWS)
    )

    restarted = DimensionMerge(spark, merge.folder, DIMENSION)
    assert collect_multiset(restarted.run(source, target)) == Counter(
        EXPECTED_MERGED_ROWS
    )
    assert collect_multiset(restarted.quarantine.read(), "id", "job") == Counter(
        [(2, "pilot"), (2, "poet")]
    )
    assert collect_multiset(restarted.change_feed(), "load_date", "action") == Counter(
        (load_date, action)
        for load_date in (FIRST, SECOND)
        for action in ("close", "succeed", "insert")
    )


def replay_change_feed(feed_df):
    """Apply the change feed to the stored rows as a downstream consumer would, and return the result."""
    rows = list(STORED_ROWS)
    for _, action, *row in feed_df.orderBy("load_date", "action").collect():
        if action == "close":
            rows.remove((*row[:2], "N", *row[3:-1], date.max))
        rows.append(tuple(row))
    return Counter(rows)


def test_change_feed_includes_only_committed_loads(spark, merge, source, target):
    third_date = date(2024, 2, 19)
    commit = merge.working.add

    def fail_on_third_load(df, label):
        if label == str(third_date):
            raise OSError("stopped on purpose")
        commit(df, label)

    source.overwrite(
        table(
            spark,
            SOURCE_SCHEMA,
            FIRST_LOAD + SECOND_LOAD + make_load_rows(third_date, (4, "mistaken")),
        )
    )
    with patch.object(merge.working, "add", fail_on_third_load), pytest.raises(
        OSError, match="on purpose"
    ):
        merge.run(source, target)
    assert (
        replay_change_feed(merge.change_feed())
        == collect_multiset(merge.result())
        == Counter(EXPECTED_MERGED_ROWS)
    )

    source.overwrite(
        table(spark, SOURCE_SCHEMA, make_load_rows(third_date, (4, "new")))
    )
    assert (
        collect_multiset(merge.run(source, target))
        == replay_change_feed(merge.change_feed())
        == Counter(EXPECTED_MERGED_ROWS)
    )


def test_manual_edits_are_preserved_and_out_of_order_load_is_rejected(
    spark, merge, source, target
):
    merge.run(source, target)
    edited_rows = [*EXPECTED_MERGED_ROWS[1:], version(7, "by hand", 1)]
    third_date = date(2024, 2, 19)
    target.overwrite(table(spark, TARGET_SCHEMA, edited_rows))
    source.overwrite(
        table(
            spark, SOURCE_SCHEMA, FIRST_LOAD + make_load_rows(third_date, (8, "late"))
        )
    )
    expected = Counter([*edited_rows, version(8, "late", 1, third_date)])
    assert collect_multiset(merge.run(source, target)) == expected
    assert sorted(
        collect_multiset(
            merge.snapshot_summary(), "snapshot_no", "total_rows", "distinct_ids"
        )
    ) == [
        (0, 3, 3),
        (1, 5, 3),
        (2, 7, 4),
        (3, 7, 4),
        (4, 8, 5),
    ]

    source.overwrite(
        table(spark, SOURCE_SCHEMA, make_load_rows(date(2024, 2, 14), (8, "earlier")))
    )
    with pytest.raises(ValueError, match="older than the last one merged"):
        merge.run(source, target)
    assert collect_multiset(target.read()) == expected


@pytest.mark.parametrize(
    ("stored_type", "stored", "sent_type", "sent"),
    [
        ("binary", [b"\x90\x01", b"\xa0\x02"], "binary", [b"\x90\x01", b"\xa0\x02"]),
        ("bigint", [9, 10], "string", ["9", "10"]),
    ],
    ids=["binary", "text against numbers"],
)
def test_merge_matches_binary_and_mixed_type_keys(
    spark, merge, source, target, any_size, stored_type, stored, sent_type, sent
):
    target.overwrite(
        table(
            spark,
            TARGET_SCHEMA.replace("int", stored_type, 1),
            [version(key, "old", 1) for key in stored],
        )
    )
    source.overwrite(
        table(
            spark,
            SOURCE_SCHEMA.replace("int", sent_type),
            make_load_rows(FIRST, *((key, "new") for key in sent)),
        )
    )
    assert collect_multiset(merge.run(source, target), "job", "flag", "version") == {
        ("old", "Y", 1): 2,
        ("new", "N", 2): 2,
    }


def test_redelivered_load_is_not_applied_twice(spark, merge, target, tmp_path):
    merge.copy_target(target)
    landing = merge.landing(str(tmp_path / "landing"))
    for load_rows in (FIRST_LOAD, FIRST_LOAD + SECOND_LOAD):
        landing.deliver(table(spark, SOURCE_SCHEMA, load_rows))
        merge.follow(landing.folder).awaitTermination()
    assert collect_multiset(merge.result()) == Counter(EXPECTED_MERGED_ROWS)


def test_cli_merges_and_rolls_back_load_without_load_date_column(
    spark, merge, source, target
):
    source.overwrite(
        table(spark, SOURCE_SCHEMA, make_load_rows(FIRST, (4, "new"))).drop("load_date")
    )
    dimension_args = [
        "--target",
        target.path,
        "--keys",
        "id",
        "--tracked",
        "job",
        "--work",
        merge.folder,
    ]
    cli.main(
        [
            "merge-loads",
            *dimension_args,
            "--source",
            source.path,
            "--load-date",
            str(FIRST),
        ]
    )
    assert collect_multiset(target.read()) == Counter(
        [*STORED_ROWS, version(4, "new", 1, FIRST)]
    )

    cli.main(["roll-back", *dimension_args, "--snapshot", "0"])
    assert collect_multiset(target.read()) == Counter(STORED_ROWS)
    snapshots = collect_multiset(
        merge.snapshot_summary(), "snapshot_no", "load_date", "total_rows"
    )
    assert snapshots == Counter([(0, None, 3), (1, FIRST, 4), (2, None, 3)])
