"""Tests for atomic commits, upserts and time travel on a versioned Parquet table."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from quayside.sinks import versioned
from quayside.sinks.versioned import VersionedTable
from tests.support import collect_multiset, stopped_at, table

SCHEMA = "key int, value int"


@pytest.fixture
def keyed(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), key=["key"])


def test_upserts_match_dict_model_at_every_version(spark, keyed, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACTION_FAN_IN", 2)
    rng, expected_states = random.Random(3), [{}]
    for version in range(7):
        updates = dict.fromkeys(rng.sample([None, *range(6)], 3), version)
        keyed.add(table(spark, SCHEMA, updates.items()))
        expected_states.append(expected_states[-1] | updates)

    reopened_table = VersionedTable(spark, keyed.path, key=["key"])
    assert [collect_multiset(reopened_table.read(version)) for version in range(7)] == [
        Counter(state.items()) for state in expected_states[1:]
    ]
    assert (
        len({path.split("/attempt=")[0] for path in reopened_table.read().inputFiles()})
        == 3
    )

    history_rows = reopened_table.lifetimes().collect()
    for version, state in enumerate(expected_states[1:]):
        assert Counter(
            row[:2] for row in history_rows if row.since <= version < row.until
        ) == Counter(state.items())


def test_rows_for_returns_current_rows_for_requested_keys(spark, keyed, any_size):
    keyed.add(table(spark, SCHEMA, [(None, 0), (1, 0), (2, 0), (3, 0)]))
    keyed.add(table(spark, SCHEMA, [(2, 1), (2, 2), (4, 1)]))
    lookup_keys_df = table(spark, "key int", [(None,), (1,), (2,), (2,)])
    assert collect_multiset(keyed.rows_for(lookup_keys_df)) == Counter(
        [(None, 0), (1, 0), (2, 1), (2, 2)]
    )


def test_merge_is_idempotent_per_label(spark, keyed):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    for label in ["monday", "a/b: c.d", "monday", "a/b: c.d"]:
        keyed.merge(table(spark, SCHEMA, [(1, 5)]), sum_by_key, label)
    assert keyed.labels() == ["monday", "a/b: c.d"]
    assert collect_multiset(keyed.read()) == Counter([(1, 10)])


def test_failure_before_commit_leaves_table_unchanged(spark, keyed):
    keyed.add(table(spark, SCHEMA, [(1, 0)]))
    with stopped_at(versioned, "write_note"):
        keyed.overwrite(table(spark, SCHEMA, [(9, 9)]), "load")
    assert collect_multiset(keyed.read()) == Counter([(1, 0)])
    keyed.add(table(spark, SCHEMA, [(2, 0)]), "load")
    assert collect_multiset(keyed.read()) == Counter([(1, 0), (2, 0)])


def test_restore_creates_new_version(spark, tmp_path):
    unkeyed_table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):
        unkeyed_table.add(table(spark, SCHEMA, [(1, 0)]))
    unkeyed_table.overwrite(unkeyed_table.read(0))
    assert [unkeyed_table.read(version).count() for version in range(3)] == [1, 2, 1]
    with pytest.raises(LookupError):
        unkeyed_table.read(3)
