"""Row hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, sha1

from quayside.functions.columns import as_column

SEPARATOR = "||"


def row_hash(columns: Sequence[Column | str], null_token: str | None = None) -> Column:
    """Return the lowercase hex SHA-1 of the values, cast to strings and joined by `||`.

    Nulls are skipped to match the hashes in existing dimensions, so moving a value into an adjacent
    null column does not change the hash. New dimensions can avoid this collision with a `null_token`.
    """
    string_columns = [as_column(column).cast("string") for column in columns]
    if null_token is not None:
        string_columns = [
            coalesce(column, lit(null_token)) for column in string_columns
        ]
    return sha1(concat_ws(SEPARATOR, *string_columns))
