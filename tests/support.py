"""Test helpers for building small DataFrames, injecting failures and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.operators.skew import HOT_KEY_CONFIG_KEY

# Exercise the large-data code paths on small inputs: disable auto-broadcast and lower the hot key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_CONFIG_KEY: "5",
}


def table(spark, schema, rows):
    """Create a DataFrame from the given tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(2)


def collect_multiset(df, *columns):
    """Collect a DataFrame, or only the given columns, into a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


@contextmanager
def settings(spark, values):
    """Override Spark session configs, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(owner, method):
    """Simulate a crash by making the given method raise, and assert that the block fails with that error."""
    with patch.object(owner, method, side_effect=OSError("stopped on purpose")):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def run_cases_concurrently(spark, run_case, cases):
    """Return a completed `run_case(session, case)` future per case. Small jobs mostly wait, so they run in parallel."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, spark.newSession(), case) for case in cases}


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Execute the query and return the final plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_file_mtimes(folder):
    """Return the modification time of every file under a folder, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@cache
def within_edits(a, b, edits):
    """Return whether the Levenshtein distance between two strings is at most `edits`."""
    if edits < 0 or not a or not b:
        return len(a) + len(b) <= edits
    if a[0] == b[0]:
        return within_edits(a[1:], b[1:], edits)
    return any(
        within_edits(a[i:], b[j:], edits - 1) for i, j in [(1, 0), (0, 1), (1, 1)]
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual, sql, data_dir):
    """Assert that an Arrow table matches the query's schema and rows, ignoring row order and float rounding."""
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual_sorted = _sort_for_comparison(actual)
    expected_sorted = _sort_for_comparison(expected)
    for field in actual_sorted.schema:
        actual_col, expected_col = (
            actual_sorted[field.name],
            expected_sorted[field.name],
        )
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual_sorted.slice(mismatch_index, 1).to_pylist()
                == expected_sorted.slice(mismatch_index, 1).to_pylist()
            )


def _sort_for_comparison(result):
    """Sort by the non-float columns, then by the float columns cast to float32 to ignore rounding differences."""
    float_columns = [
        field.name for field in result.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = result.drop_columns(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(name, result[name].cast(pa.float32()))
    return result.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
