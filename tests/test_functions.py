"""Tests for column expressions. All malformed input is synthetic."""

import csv
import hashlib
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count_distinct, transform

from quayside.functions.aggregates import last_non_null, sum_positive
from quayside.functions.columns import finite_or_null
from quayside.functions.dates import (
    epoch_micros,
    parse_short_date,
    format_short_date,
    start_of_hour,
)
from quayside.functions.documents import parse_json_document
from quayside.functions.hashing import row_hash
from quayside.functions.text import ISO_DATE, clean, parse_as, split_fields, unquote
from tests.support import settings, table


def assert_expression_results(spark, value_type, expression, expected):
    """Assert that `expression`, evaluated on the `value` column, maps each key of `expected` to its value."""
    df = table(spark, f"value {value_type}", [(value,) for value in expected])
    assert (
        dict(zip(expected, (result for (result,) in df.select(expression).collect())))
        == expected
    )


def test_clean_strips_spaces_only(spark):
    assert_expression_results(
        spark,
        "string",
        clean("value"),
        {" a b ": "a b", "  ": None, "": None, "\ta": "\ta", None: None},
    )


def test_parse_as_is_stricter_than_cast(spark):
    int_cases = {
        "007": 7,
        "+3": None,
        " 4": None,
        "5\n": None,
        "٣": None,
        "1234567890": None,
    }
    assert_expression_results(
        spark, "string", parse_as("value", r"\d{1,9}", "int"), int_cases
    )
    date_cases = {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-1": None,
        "2024": None,
    }
    assert_expression_results(
        spark, "string", parse_as("value", ISO_DATE, "date"), date_cases
    )


@pytest.mark.parametrize("delimiter", ",|")
def test_split_fields_round_trips_csv_writer_output(spark, delimiter):
    rng, expected = random.Random(1), {}
    records = [
        ["".join(rng.choices('ab ,|"é\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    for fields in [*records, ['x",' * 50_000, ""]]:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert_expression_results(
        spark, "string", transform(split_fields("value", delimiter), unquote), expected
    )


@pytest.mark.parametrize("delimiter", ["", "||", '"'])
def test_split_fields_rejects_invalid_delimiter(spark, delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        split_fields("value", delimiter)


def test_parse_and_format_short_date(spark):
    date_cases = {
        "29-02-24": date(2024, 2, 29),
        "01-01-99": date(2099, 1, 1),
        "29-02-23": None,
        "1-3-24": None,
    }
    assert_expression_results(spark, "string", parse_short_date("value"), date_cases)
    assert_expression_results(
        spark, "date", format_short_date("value"), {date(2024, 3, 1): "01-03-24"}
    )


def test_timestamp_ntz_functions_ignore_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_expression_results(
            spark,
            "timestamp_ntz",
            start_of_hour("value"),
            {dst_gap_timestamp: datetime(2024, 3, 10, 2)},
        )
        assert_expression_results(
            spark,
            "timestamp_ntz",
            epoch_micros("value"),
            {dst_gap_timestamp: 1_710_037_800_000_001},
        )


def test_finite_or_null_and_sum_positive(spark):
    assert_expression_results(
        spark,
        "double",
        finite_or_null("value"),
        {1.5: 1.5, float("nan"): None, float("-inf"): None},
    )
    assert_expression_results(
        spark,
        "array<int>",
        sum_positive(col("value")),
        {(2**31 - 1, 1, -5, None): 2**31, (): 0},
    )


def test_last_non_null_skips_nulls(spark):
    df = table(
        spark, "place int, value string", [(1, "first"), (3, None), (2, "second")]
    )
    assert df.agg(last_non_null("value", "place")).first()[0] == "second"


def test_row_hash_is_sha1_of_concatenated_values(spark):
    df = table(
        spark, "a string, b string, c decimal(18,2)", [("é", None, Decimal(10**10))]
    )
    expected = hashlib.sha1("é||10000000000.00".encode()).hexdigest()
    assert df.select(row_hash(["a", "b", "c"])).first()[0] == expected


def test_row_hash_distinguishes_null_positions_only_with_null_token(spark):
    df = table(spark, "a string, b string", [("x", None), (None, "x")])
    hash_counts_df = df.agg(
        count_distinct(row_hash(["a", "b"])), count_distinct(row_hash(["a", "b"], "~"))
    )
    assert tuple(hash_counts_df.first()) == (1, 2)


def test_parse_json_document_distinguishes_malformed_json_from_schema_mismatch(spark):
    expected = {
        '{"items": [1, 2], "extra": true}': (True, [1, 2]),
        ' {"items": []} ': (True, []),
        '{"error": "busy"}': (True, None),
        '{"items": "none"}': (True, None),
        "[1]": (True, None),
        '{"items": [1, "2", {}, 4]}': (True, [1, None, None, 4]),
        '{"items": "[1]"}': (True, None),
        '{"items": [1]},"ttl":24': (False, None),
        '{"items": [1]}]': (False, None),
        '{"items": [1]},"closed":true} x': (False, None),
        '{"items": [1, 2': (False, None),
        '{"items": [1]} trailing': (False, None),
        "{'items': [1]}": (False, None),
        "<html></html>": (False, None),
        "": (False, None),
        None: (False, None),
    }
    bodies_df = table(spark, "body string", [(body,) for body in expected])
    parsed_df = bodies_df.select(
        "body", parse_json_document("body", "struct<items: array<int>>")
    )
    actual = parsed_df.select("body", "is_json", "document.items").collect()
    assert {body: (is_json, items) for body, is_json, items in actual} == expected
