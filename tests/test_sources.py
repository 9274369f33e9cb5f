"""Tests for file sources, databases and scratch storage. All malformed lines and credentials are synthetic."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from quayside.sources.delimited import DelimitedFormat
from quayside.sources.folders import (
    is_complete,
    list_names,
    read_metadata_file,
    write_note,
)
from quayside.sources.landing import LandingZone
from quayside.sources.schema_text import schema_from_text
from quayside.sources.scratch import (
    RollingCheckpoint,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from quayside.sources.tables import register_view
from tests.rough_tables import EDGE_CASE_STRINGS
from tests.support import collect_multiset, table

SCHEMA = "name StringType,count IntegerType,price DoubleType,at TimestampType"
SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)


def test_schema_from_text_returns_nullable_columns(spark):
    schema = schema_from_text(SCHEMA)
    assert (
        schema.simpleString()
        == "struct<name:string,count:int,price:double,at:timestamp_ntz>"
    )
    assert all(field.nullable for field in schema)


@pytest.mark.parametrize(
    "text", ["id LongType", "id", "id StringType,", "id StringType NOT NULL"]
)
def test_schema_from_text_rejects_invalid_input(spark, text):
    with pytest.raises(ValueError):
        schema_from_text(text)


@pytest.mark.parametrize("header", [False, True])
def test_delimited_format_round_trips_edge_case_values(spark, tmp_path, header):
    file_format = DelimitedFormat(SCHEMA, header=header, multiline=True)
    rows = [
        (text, -1, 0.1 + 0.2, SAMPLE_TIMESTAMP)
        for text in [*EDGE_CASE_STRINGS, "x" * 100_000]
        if text
    ] + [(None,) * 4]
    file_format.write(table(spark, file_format.schema, rows), str(tmp_path))
    assert collect_multiset(file_format.read(spark, str(tmp_path))) == Counter(rows)


def test_empty_output_is_marked_complete(spark, tmp_path):
    file_format = DelimitedFormat(SCHEMA, header=True)
    output_dir = str(tmp_path / "out")
    file_format.write(table(spark, file_format.schema, []), output_dir)
    assert is_complete(spark, output_dir)
    assert file_format.read(spark, output_dir).isEmpty()


def test_malformed_fields_become_null_without_dropping_rows(spark, tmp_path):
    (tmp_path / "dump").write_text(
        "a|two|1.5|never\nb|2\nc|3|free|2024-03-01 10:00:00|extra\n"
    )
    assert collect_multiset(
        DelimitedFormat(SCHEMA).read(spark, str(tmp_path))
    ) == Counter(
        [
            ("a", None, 1.5, None),
            ("b", 2, None, None),
            ("c", 3, None, datetime(2024, 3, 1, 10)),
        ]
    )


def test_timestamp_parsing_ignores_utc_offset(spark, tmp_path):
    (tmp_path / "dump").write_text(
        "a|||2024-03-01T10:00:00.000Z\nb|||2024-03-01T10:00:00.000+05:30\n"
    )
    assert collect_multiset(
        DelimitedFormat(SCHEMA).read(spark, str(tmp_path)), "at"
    ) == Counter({(datetime(2024, 3, 1, 10),): 2})


def test_parse_lines_supports_custom_delimiter_without_header(spark):
    lines = [
        (1, "f", '"a;b";+2; 1.5 ;2024-03-01'),
        (2, "f", "  "),
        (3, "f", "c; 2;;"),
        (4, "f", "d"),
    ]
    parsed_df = DelimitedFormat(SCHEMA, ";").parse_lines(
        table(spark, "line_id int, file_name string, line string", lines)
    )
    assert sorted(collect_multiset(parsed_df)) == [
        (1, "a;b", 2, 1.5, datetime(2024, 3, 1), False),
        (3, "c", None, None, None, True),
        (4, "d", None, None, None, True),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_uploaded_batch_is_not_visible_until_released(spark, tmp_path, file_format):
    landing = LandingZone(spark, str(tmp_path), "at timestamp_ntz", file_format)
    batch = landing.upload(table(spark, landing.schema, [(SAMPLE_TIMESTAMP,)]))
    assert landing.read().isEmpty()
    landing.release(batch)
    assert collect_multiset(landing.read()) == Counter([(SAMPLE_TIMESTAMP,)])


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    metadata_dir = str(tmp_path / "notes")
    assert list_names(spark, metadata_dir) == []
    write_note(spark, metadata_dir, "a %2F é", "first")
    with pytest.raises(FileExistsError):
        write_note(spark, metadata_dir, "a %2F é", "second")
    assert "a %2F é" in list_names(spark, metadata_dir)
    assert read_metadata_file(spark, metadata_dir, "a %2F é") == "first"


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = get_input_dir(materialize(spark.range(1)))
    with scratch_scope():
        inner_dir = get_input_dir(materialize(spark.range(1)))
        assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not inner_dir.exists()


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.save(spark.range(3))
    first_dir = get_input_dir(first_df)
    assert checkpoint.save(first_df.filter("id > 0")).count() == 2
    assert not first_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_registered_view_is_queryable_with_sql(spark):
    register_view(spark.range(3), "three")
    assert spark.sql("SELECT count(*) FROM three").first()[0] == 3


def test_multiline_read_handles_per_file_line_endings_and_preserves_embedded_newlines(
    spark, tmp_path
):
    lines = ['"a\r\nb"|1|EUR', "", '5" disk|2|"two\nlines"', "short|3", "empty|x|"]
    (tmp_path / "dos file.txt").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    (tmp_path / "unix.txt").write_bytes(
        "".join(f"{line}\n" for line in [*lines, 'last|4|"cr\r"']).encode()
    )
    expected = [
        ("a\r\nb", 1, "EUR"),
        ('5" disk', 2, "two\nlines"),
        ("short", 3, None),
        ("empty", None, None),
    ]
    file_format = DelimitedFormat(
        "name StringType,number IntegerType,note StringType", multiline=True
    )
    assert collect_multiset(file_format.read(spark, str(tmp_path))) == Counter(
        [*expected * 2, ("last", 4, "cr\r")]
    )
