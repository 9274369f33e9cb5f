"""Strict parsing of JSON response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline_outer,
    json_array_length,
    lit,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from quayside.functions.columns import is_true

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_document(body: Column | str, schema: str) -> Column:
    """Parse a JSON body with the given schema. Selecting the result yields two columns: `is_json` and `document`.

    A value whose type does not match the schema becomes null without affecting other values: a
    non-object element keeps its position in its array.

    `from_json` ignores trailing content after the first value, so the body is validated by wrapping
    it in an envelope that must parse to the end, and in an array that must have exactly one element.
    The few corrupt records (malformed JSON or schema mismatches) are reparsed as variants. The
    result is a generator expression, which stops Spark from reparsing the body for every filter on it.
    """
    envelope = concat(lit('{"document":'), body, lit(',"closed":true}'))
    parsed = from_json(
        envelope,
        f"document {schema}, closed boolean, misfit string",
        STRICT_JSON_OPTIONS,
    )
    is_single_value = json_array_length(_wrap_in_json_array(body)) == 1

    def unwrap_variant(variant: Column) -> Column:
        document = _try_cast_variant(
            try_variant_get(variant, "$.document", "variant"), DataType.fromDDL(schema)
        )
        return _build_parse_result(
            try_variant_get(variant, "$.closed", "boolean"), document
        )

    def unwrap_envelope(record: Column) -> Column:
        typed_result = _build_parse_result(record["closed"], record["document"])
        return when(record["misfit"].isNull(), typed_result).otherwise(
            transform(array(try_parse_json(record["misfit"])), unwrap_variant)[0]
        )

    return inline_outer(
        transform(array(when(is_single_value, parsed)), unwrap_envelope)
    )


def _wrap_in_json_array(json: Column | str) -> Column:
    return concat(lit("["), json, lit("]"))


def _build_parse_result(is_closed: Column, document: Column) -> Column:
    return struct(
        is_true(is_closed).alias("is_json"), when(is_closed, document).alias("document")
    )


def _try_cast_variant(variant: Column, data_type: DataType) -> Column:
    """Recursively cast a variant to `data_type`, replacing mismatched values with null."""
    if isinstance(data_type, StructType):
        field_values = {
            field.name: try_variant_get(variant, f"$['{field.name}']", "variant")
            for field in data_type
        }
        return struct(
            *(
                _try_cast_variant(value, data_type[name].dataType).alias(name)
                for name, value in field_values.items()
            )
        )
    if isinstance(data_type, ArrayType):
        return transform(
            variant.try_cast("array<variant>"),
            lambda element: _try_cast_variant(element, data_type.elementType),
        )
    # A cast would coerce strings to numbers, unlike the initial `from_json` parse.
    return get(
        from_json(_wrap_in_json_array(to_json(variant)), ArrayType(data_type)), 0
    )
