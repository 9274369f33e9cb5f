"""String cleaning and parsing of typed values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DataType

from quayside.functions.columns import as_column

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(trim(text))


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Return true if the entire string, including any trailing newline, matches the regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column | str, pattern: str, data_type: DataType | str) -> Column:
    """Cast a string to `data_type`, returning null if it does not match `pattern` or the cast fails.

    A plain cast is too lenient for validation: it accepts padding, signs and partial dates.
    """
    return when(matches_pattern(text, pattern), as_column(text).try_cast(data_type))


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Split a line on delimiters outside double quotes. The fields keep their quotes."""
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            f"The delimiter must be one character other than a quote: {delimiter!r}"
        )
    line = as_column(line)
    escaped_delimiter = re.escape(delimiter)
    # Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
    field_pattern = rf'((?:[^{escaped_delimiter}"]++|"[^"]*+"|")*+){escaped_delimiter}'
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(delimiter)), lit(field_pattern), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, escaped_delimiter)
    )


def unquote(field: Column | str) -> Column:
    """Strip a field's enclosing double quotes and unescape the doubled quotes inside it."""
    trimmed = trim(field)
    is_quoted = trimmed.startswith('"') & trimmed.endswith('"') & (length(trimmed) > 1)
    unescaped = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(as_column(field))
