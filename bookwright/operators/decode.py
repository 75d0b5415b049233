"""Parse raw JSON lines and message bodies into typed trade records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    is_valid_utf8,
    json_object_keys,
    lit,
    struct,
    try_validate_utf8,
    when,
)

from bookwright.functions import json_text, parsing
from bookwright.schema import PARSE_ERROR, DIMENSION_FIELDS, TRADE_FIELDS, VALID

# Values of the ``origin`` column.
EVENTS = "events"
SNAPSHOT = "snapshot"


def _with_optimization_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so Catalyst cannot inline it into filters."""
    return rows.select("*", explode_outer(array(value)).alias(name))


def with_raw_fields(rows: DataFrame, source: str) -> DataFrame:
    """Add ``raw``, the trade fields extracted as strings from the text or binary column ``source``.

    ``raw`` is null unless the source is valid UTF-8 and exactly one JSON object.
    """
    text = try_validate_utf8(col(source).cast("string"))
    scanned = _with_optimization_barrier(
        rows, "raw", json_text.scan_object(text, TRADE_FIELDS)
    )
    return scanned.withColumn(
        "raw", json_text.extract_single_object(col("raw"), TRADE_FIELDS)
    )


def explode_members(rows: DataFrame, source: str) -> DataFrame:
    """Explode JSON objects to one row per top-level member, with ``field_name`` and ``json_kind``."""
    parsed = _with_optimization_barrier(
        rows, "parsed", json_text.parse_as_variant(col(source))
    )
    members = explode(json_text.extract_object_members(col("parsed"))).alias(
        "field_name", "member"
    )
    return parsed.select(*rows.columns, members).select(
        *rows.columns,
        "field_name",
        json_text.json_kind(col("member")).alias("json_kind")
    )


def _typed_fields(text: Column, raw: Column) -> Column:
    def parse_integer_field(name: str) -> Column:
        return parsing.parse_integer(raw[name], json_text.member_as_json(text, name))

    typed = {
        "quantity": parse_integer_field("quantity"),
        "price": parsing.parse_price(raw["price"]),
        "version": parse_integer_field("version"),
        "trade_date": parsing.parse_date(raw["trade_date"]),
        "maturity_date": parsing.parse_date(raw["maturity_date"]),
        "updated_at": parsing.parse_timestamp(raw["updated_at"]),
        "status": coalesce(raw["status"], lit(VALID)),
    }
    return struct(*[typed.get(name, raw[name]).alias(name) for name in TRADE_FIELDS])


def _is_absent(text: Column, name: Column | str) -> Column:
    return ~array_contains(json_object_keys(text), name)


def _first_bad_field(text: Column, typed: Column) -> Column:
    def is_invalid(name: str) -> Column:
        is_null = typed[name].isNull()
        return is_null & _is_absent(text, name) if name in DIMENSION_FIELDS else is_null

    return coalesce(*[when(is_invalid(name), name) for name in TRADE_FIELDS])


def _error_reason(text: Column, raw: Column, bad_field: Column) -> Column:
    field_error = when(_is_absent(text, bad_field), " is missing").otherwise(
        " is null or unreadable"
    )
    return (
        when(bad_field.isNotNull(), concat(bad_field, field_error))
        .when(raw.isNotNull(), None)
        .when(~is_valid_utf8(text), "not valid UTF-8")
        .when(parsing.is_blank(text), "blank")
        .otherwise("not exactly one JSON object")
    )


@cache
def _decode_expressions(source: str) -> tuple[Column, Column, tuple[Column, ...]]:
    """Build the :func:`decode_trades` expressions. Cached, as this takes about 1,000 JVM calls."""
    text = col(source).cast("string")
    raw = col("raw")
    typed = col("typed")
    trade = when(raw.isNotNull() & col("bad_field").isNull(), typed)
    outputs = (
        *[trade[name].alias(name) for name in TRADE_FIELDS],
        col("bad_field"),
        _error_reason(text, raw, col("bad_field")).alias("problem"),
    )
    return (
        _typed_fields(text, raw),
        when(raw.isNotNull(), _first_bad_field(text, typed)),
        outputs,
    )


def decode_trades(rows: DataFrame, source: str = "line_text") -> DataFrame:
    """Decode the JSON in column ``source``, preserving all input rows and columns.

    Well-formed rows get the eleven trade fields and a null ``problem``. For malformed rows, the
    fields are null, ``problem`` holds the error message and, if the text is a JSON object,
    ``bad_field`` names the first invalid field. All fields except status are required, only the
    dimension fields and status are nullable, and unknown fields are dropped.
    """
    typed, bad_field, outputs = _decode_expressions(source)
    return (
        with_raw_fields(rows, source)
        .transform(_with_optimization_barrier, "typed", typed)
        .transform(_with_optimization_barrier, "bad_field", bad_field)
        .select(*rows.columns, *outputs)
    )


def filter_well_formed(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded rows, without the error columns."""
    return decoded.filter(col("problem").isNull()).drop(*PARSE_ERROR.names)


def malformed(decoded: DataFrame) -> DataFrame:
    """Return the rows that failed to decode, with their error details."""
    return decoded.filter(col("problem").isNotNull()).drop(*TRADE_FIELDS)


def normalize(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the parsed trade fields, dropping malformed lines."""
    return filter_well_formed(decode_trades(lines)).drop("line_text")


def keep_malformed_text(decoded: DataFrame, source: str = "line_text") -> DataFrame:
    """Set ``source`` to null for well-formed rows to avoid storing it alongside the parsed fields."""
    return decoded.withColumn(source, when(col("problem").isNotNull(), col(source)))


def drop_blank_lines(snapshot_lines: DataFrame) -> DataFrame:
    """Drop blank snapshot lines. Blank lines are padding in snapshots but errors in event input."""
    return snapshot_lines.filter(~parsing.is_blank(col("line_text")))


def union_with_origin(
    event_lines: DataFrame, snapshot_lines: DataFrame | None
) -> DataFrame:
    """Union the event and snapshot lines, tagging each row with its ``origin``."""
    events = event_lines.withColumn("origin", lit(EVENTS))
    if snapshot_lines is None:
        return events
    snapshot = drop_blank_lines(snapshot_lines).withColumn("origin", lit(SNAPSHOT))
    return events.unionByName(snapshot, allowMissingColumns=True)
