"""Calculations on quantities and prices. The acceptance rules validate neither field."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(number) < math.inf


def has_valid_price() -> Column:
    """Check that the price is finite and positive. Supports Parquet predicate pushdown."""
    return (col("price") > 0) & (col("price") < math.inf)


def notional() -> Column:
    """Return a trade's gross notional, ``abs(quantity * price)``, or 0 if null or non-finite."""
    gross = F.abs(col("quantity") * col("price"))
    return when(is_finite(gross), gross).otherwise(0.0)


def exposure_totals() -> list[Column]:
    """Return aggregates for the trade count (``trades``) and total ``notional``."""
    return [count("*").alias("trades"), F.sum(notional()).alias("notional")]
