"""Compute daily exposure for trades that are active over a date range."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when

from bookwright.functions.amounts import exposure_totals


def exposure_by_day(
    spans: DataFrame, generate_days: Callable[[Column, Column], Column] = sequence
) -> DataFrame:
    """Aggregate ``trades``, ``notional`` and ``ending`` per portfolio and ``day``.

    Each trade in ``spans`` is active from ``first_day`` through ``last_day``, given as day numbers.
    ``generate_days`` returns the days to report between two bounds; the default is every day.

    Trades are aggregated per span rather than exploded per day. Spans with the same first day are
    cumulatively summed, longest first, into disjoint intervals. Only those intervals are exploded,
    so the row count is bounded by the date range. Nothing is subtracted, so a very large trade
    leaves no rounding error after it ends.
    """
    start, end = col("first_day"), col("last_day")
    per_span = (
        spans.filter(start <= end)
        .groupBy("portfolio", start, end)
        .agg(*exposure_totals())
    )
    longest_first = Window.partitionBy("portfolio", start).orderBy(end.desc())
    intervals = per_span.select(
        "portfolio",
        coalesce(lead(end).over(longest_first) + 1, start).alias("step_from"),
        end,
        col("trades").alias("ending"),
        F.sum("trades").over(longest_first).alias("trades"),
        F.sum("notional").over(longest_first).alias("notional"),
    )
    return (
        intervals.withColumn("day", explode(generate_days(col("step_from"), end)))
        .groupBy("portfolio", "day")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("notional").alias("notional"),
            F.sum(when(col("day") == end, col("ending")).otherwise(0)).alias("ending"),
        )
    )
