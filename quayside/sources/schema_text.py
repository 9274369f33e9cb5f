"""Schemas written as configuration text, such as `sale_id StringType,quantity_sold IntegerType`."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Type names supported in configuration. Feed timestamps have no time zone.
SQL_TYPES = {
    "StringType": "string",
    "IntegerType": "int",
    "DoubleType": "double",
    "TimestampType": "timestamp_ntz",
}


def schema_from_text(text: str) -> StructType:
    """Parse comma-separated `Name Type` pairs into an all-nullable schema. Raise ValueError on invalid input."""
    return StructType.fromDDL(
        ", ".join(
            _parse_column_definition(definition) for definition in text.split(",")
        )
    )


def _parse_column_definition(definition: str) -> str:
    match definition.split():
        case [name, type_name] if type_name in SQL_TYPES:
            return f"`{name.replace('`', '``')}` {SQL_TYPES[type_name]}"
        case [name, type_name]:
            raise ValueError(
                f"{name} has unknown type {type_name}; use one of {', '.join(SQL_TYPES)}"
            )
        case _:
            raise ValueError(f"Expected 'Name Type', found {definition!r}")
