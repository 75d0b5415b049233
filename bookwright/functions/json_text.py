"""JSON parsing and serialization."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from bookwright.schema import STRING, build_schema

# Serialization options for records in files and messages.
WIRE_FORMAT = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

# Omit the date and timestamp formats on read: Spark's faster default parsers handle both.
STRICT_READ_OPTIONS = {"mode": "FAILFAST"}

_STRICT_SYNTAX = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "syntax_error",
}

# Randomized per process so that producers cannot spoof either value in an input line.
_WRAPPER_KEY = f"line_{secrets.token_hex(8)}"
_END_SENTINEL = secrets.token_hex(8)


def encode(fields: Sequence[str]) -> Column:
    """Serialize the named columns as a JSON object, preserving order and including nulls."""
    return to_json(struct(*fields), WIRE_FORMAT)


def decode(text: Column, schema: StructType) -> Column:
    """Deserialize trusted JSON written by :func:`encode`, without applying defaults."""
    return from_json(text, schema, STRICT_READ_OPTIONS)


def _wrap_with_sentinel(text: Column, sentinel_field: str) -> Column:
    """Wrap ``text`` in a JSON array that ends with a sentinel object.

    Spark's parsers stop after the first value, so they would accept two concatenated objects as
    one. The sentinel is parsed as the second array element only if the text is exactly one value.
    """
    sentinel = f'{{"{sentinel_field}":"{_END_SENTINEL}"}}'
    return concat(lit(f'{{"{_WRAPPER_KEY}":['), text, lit(f",{sentinel}]}}"))


def scan_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse untrusted ``text``, reading ``fields`` as strings.

    Unpack the result with :func:`extract_single_object`.
    """
    array_type = ArrayType(build_schema(**dict.fromkeys(fields, STRING)))
    schema = build_schema(**{_WRAPPER_KEY: array_type}, syntax_error=STRING)
    return from_json(_wrap_with_sentinel(text, fields[0]), schema, _STRICT_SYNTAX)


def extract_single_object(parsed: Column, fields: Sequence[str]) -> Column:
    """Extract the struct of ``fields`` from a :func:`scan_object` result.

    Return null unless the input was exactly one JSON object.
    """
    values = parsed[_WRAPPER_KEY]
    has_sentinel = (size(values) == 2) & (get(values, 1)[fields[0]] == _END_SENTINEL)
    return when(parsed["syntax_error"].isNull() & has_sentinel, get(values, 0))


def member_as_json(text: Column, name: str) -> Column:
    """Return a top-level member's value as JSON text, preserving the quotes around strings."""
    return to_json(try_variant_get(try_parse_json(text), f"$.{name}", "variant"))


def parse_as_variant(text: Column) -> Column:
    """Parse untrusted ``text`` without a schema. Unpack with :func:`extract_object_members`."""
    return try_parse_json(_wrap_with_sentinel(text, "end"))


def extract_object_members(parsed: Column) -> Column:
    """Extract a map of member names to variants from a :func:`parse_as_variant` result.

    Return null unless the input was exactly one JSON object.
    """
    sentinel = try_variant_get(parsed, f"$.{_WRAPPER_KEY}[1].end", "string")
    members = try_variant_get(parsed, f"$.{_WRAPPER_KEY}[0]", "map<string, variant>")
    return when(sentinel == _END_SENTINEL, members)


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = coalesce(schema_of_variant(value), lit("VOID"))
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
