"""Strict parsers for a trade's JSON field values. Each returns null for invalid input.

Spark's casts are lenient: they accept ``2026`` as a date and ``1.5f`` as a number. Each parser
therefore validates the format with a regex, then relies on the cast to validate the value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from bookwright.functions.amounts import is_finite

# Accepted formats. After the year, leading zeros are optional.
_INTEGER = r"\s*[+-]?\d+\s*"
_NUMBER = r"\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*"
_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIMESTAMP = _DATE + r"T\d\d?:\d\d?:\d\d?Z"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only ASCII whitespace."""
    return _full_match(text, r"\s*")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return when(_full_match(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid UTC timestamp (YYYY-MM-DDTHH:MM:SSZ) with no fractional seconds or offset."""
    return when(_full_match(text, _TIMESTAMP), text.try_cast("timestamp"))


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    return when(_full_match(text, _NUMBER) & is_finite(number), number)


def parse_integer(text: Column, json_value: Column) -> Column:
    """Parse a 64-bit integer from quoted or unquoted digits, or truncate a JSON number toward zero.

    ``text`` is unquoted, so it cannot distinguish the number 10.9 from the invalid string "10.9".
    ``json_value`` is the same value with quotes preserved; it is evaluated only for those few rows.
    """
    truncated = json_value.try_cast("decimal(38, 19)").try_cast("bigint")
    return when(_full_match(text, _INTEGER), text.try_cast("bigint")).when(
        text.isNotNull(), truncated
    )
