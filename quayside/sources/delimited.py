"""Read and write delimited text with a configured schema. Malformed values become null and the row is kept."""

from __future__ import annotations

import re
import urllib.parse
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.functions.columns import all_of, is_true
from quayside.functions.text import (
    ISO_DATE,
    empty_to_null,
    parse_as,
    split_fields,
    unquote,
)
from quayside.sources.folders import read_bytes
from quayside.sources.schema_text import schema_from_text
from quayside.sources.scratch import materialize_unless_small

# Escape quotes by doubling them and preserve surrounding whitespace so that values survive a round trip.
CSV_OPTIONS = {
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
FIRST_RECORD_BYTES = 2**16
# gzip is widely supported, and its fastest level achieves most of the size reduction.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Patterns that a raw value must match to be parsed as each type.
CELL_PATTERNS = {
    "int": r"[+-]?\d+",
    "double": r" *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+",
    "timestamp_ntz": rf" *+{ISO_DATE}([ T]\d\d:\d\d:\d\d(\.\d++)?)? *+",
}


@dataclass(frozen=True)
class DelimitedFormat:
    """Schema and options for a delimited file format.

    `multiline` allows line breaks inside quoted values. Such files are not splittable, so it suits
    directories of many files, such as Spark output, rather than one huge file. The same applies to
    `compressed`, which writes gzip files. Reads always accept both compressed and uncompressed files.
    """

    schema_text: str
    delimiter: str = "|"
    header: bool = False
    multiline: bool = False
    compressed: bool = False

    @cached_property
    def schema(self) -> StructType:
        return schema_from_text(self.schema_text)

    def read(self, spark: SparkSession, path: str | list[str]) -> DataFrame:
        """Read typed rows from one or more files or directories with LF or CRLF line endings.

        Timestamps with a UTC offset keep their local time; the offset is discarded.
        """
        # The CSV reader returns null for timestamps with an offset, so read them as strings and cast.
        timestamp_columns = [
            field.name for field in self.schema if field.dataType == TimestampNTZType()
        ]
        read_schema = StructType(
            [
                StructField(f.name, StringType()) if f.name in timestamp_columns else f
                for f in self.schema
            ]
        )
        df = self._read_cells(spark, path, read_schema)
        if self.multiline and (
            crlf_files := [
                file for file in df.inputFiles() if self._ends_in_crlf(spark, file)
            ]
        ):
            string_schema = StructType(
                [StructField(name, StringType()) for name in read_schema.names]
            )
            df = _strip_carriage_returns(
                self._read_cells(spark, path, string_schema), crlf_files, read_schema
            )
        return df.withColumns(
            {name: col(name).try_cast("timestamp_ntz") for name in timestamp_columns}
        )

    def write(self, df: DataFrame, path: str, *partition_by: str) -> None:
        """Overwrite `path` with the schema's columns from `df`, even if `df` is empty."""
        (
            df.select(*self.schema.names, *partition_by)
            .write.mode("overwrite")
            .partitionBy(*partition_by)
            .options(
                sep=self.delimiter, header=self.header, lineSep="\n", **CSV_OPTIONS
            )
            .options(
                timestampNTZFormat=TIMESTAMP_FORMAT,
                **(GZIP_OPTIONS if self.compressed else {}),
            )
            .csv(path)
        )

    def parse_lines(self, lines: DataFrame) -> DataFrame:
        """Parse numbered lines (`line_id`, `file_name`, `line`) into typed rows, skipping headers and blank lines.

        `malformed` flags lines with the wrong field count or a value that failed to parse.
        """
        if self.header:
            headers = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
            lines = lines.join(
                materialize_unless_small(headers.select("line_id")),
                "line_id",
                "left_anti",
            )
        column_names = self.schema.names
        raw_df = with_fields(
            lines.filter(trim("line") != ""), column_names, self.delimiter
        )
        parsed_columns = {
            field.name: _parse_cell(field.name, field.dataType) for field in self.schema
        }
        all_parsed = all_of(
            isnull(name) | value.isNotNull() for name, value in parsed_columns.items()
        )
        return raw_df.select(
            "line_id",
            *(value.alias(name) for name, value in parsed_columns.items()),
            ((col("field_count") != len(column_names)) | ~all_parsed).alias(
                "malformed"
            ),
        )

    def _read_cells(
        self, spark: SparkSession, path: str | list[str], schema: StructType
    ) -> DataFrame:
        reader = spark.read.schema(schema).options(
            sep=self.delimiter, header=self.header, **CSV_OPTIONS
        )
        # Set lineSep explicitly, since auto-detection would also normalize line breaks inside values.
        return (
            reader.options(multiLine=True, lineSep="\n") if self.multiline else reader
        ).csv(path)

    def _ends_in_crlf(self, spark: SparkSession, file_uri: str) -> bool:
        """Return whether the file's first record ends in CRLF."""
        path = urllib.parse.unquote(file_uri)
        head = read_bytes(spark, path, FIRST_RECORD_BYTES, unpack=True).decode(
            errors="replace"
        )
        unquoted = re.sub(rf'(^|{re.escape(self.delimiter)})("[^"]*")+', "", head)
        return unquoted.partition("\n")[0].endswith("\r")


def _strip_carriage_returns(
    raw_df: DataFrame, crlf_files: list[str], schema: StructType
) -> DataFrame:
    """Strip the trailing CR from each record in `crlf_files`, then parse the fields according to `schema`."""
    scheme_pattern = r"^[^:]*:/*"
    in_crlf_file = regexp_replace("_metadata.file_path", scheme_pattern, "").isin(
        [re.sub(scheme_pattern, "", f) for f in crlf_files]
    )

    def is_last_crlf_field(index: int) -> Column:
        return all_of([in_crlf_file, *map(isnull, schema.names[index + 1 :])])

    def parse_field(index: int, field: StructField) -> Column:
        stripped = empty_to_null(regexp_replace(field.name, r"\r\z", ""))
        value = when(is_last_crlf_field(index), stripped).otherwise(col(field.name))
        return (
            value
            if field.dataType == StringType()
            else from_csv(value, f"v {field.dataType.simpleString()}")["v"]
        )

    is_blank = is_true(is_last_crlf_field(0) & (col(schema.names[0]) == "\r"))
    return raw_df.filter(~is_blank).withColumns(
        {field.name: parse_field(index, field) for index, field in enumerate(schema)}
    )


def _parse_cell(name: str, data_type: DataType) -> Column:
    pattern = CELL_PATTERNS.get(data_type.simpleString())
    return parse_as(name, pattern, data_type) if pattern else col(name)


def with_fields(lines: DataFrame, column_names: list[str], delimiter: str) -> DataFrame:
    """Add `field_count` and the unquoted leading fields of `line`. Empty or missing fields become null."""
    fields = {
        name: empty_to_null(unquote(get("_fields", index)))
        for index, name in enumerate(column_names)
    }
    return (
        lines.withColumn("_fields", split_fields("line", delimiter))
        .withColumns({"field_count": size("_fields"), **fields})
        .drop("_fields")
    )


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, matching a round trip through a delimited file."""
    return df.withColumns(
        {name: empty_to_null(name) for name in _get_string_columns(df)}
    )


def find_multiline_tables(tables: Mapping[str, DataFrame]) -> list[str]:
    """Return the names of tables that need a `multiline` format because their values contain line breaks."""

    def find_multiline_rows(name: str, df: DataFrame) -> DataFrame:
        is_single_line = all_of(
            ~col(column).contains(char)
            for column in _get_string_columns(df)
            for char in "\r\n"
        )
        return df.filter(~is_single_line).select(lit(name))

    table_names_df = reduce(
        DataFrame.union, map(find_multiline_rows, tables.keys(), tables.values())
    )
    return sorted(name for (name,) in table_names_df.distinct().collect())


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]
