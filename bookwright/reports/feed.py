"""Data quality and volume metrics for the event feed, before any business rule is applied."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_date,
    unix_micros,
    xxhash64,
)

from bookwright.functions import rules
from bookwright.functions.times import (
    HOUR,
    floor_time,
    micros,
    micros_between,
    seconds_between,
    utc_date,
)
from bookwright.operators.decode import explode_members
from bookwright.schema import TRADE_FIELDS

LATE_AFTER = timedelta(minutes=5)

# HyperLogLog with 2^15 registers has a relative standard error of about 0.6%.
_SKETCH_BITS = 15

# Quantile estimates have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def is_late() -> Column:
    """Return whether an event was received more than five minutes after its event time."""
    return micros_between("updated_at", "received_at") > micros(LATE_AFTER)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile top-level fields by JSON type, with line counts and first and last seen times."""
    return (
        explode_members(lines.select("run_at", "line_text"), "line_text")
        .groupBy("field_name", "json_kind")
        .agg(
            count("*").alias("line_count"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
        .withColumn("in_schema", col("field_name").isin(*TRADE_FIELDS))
    )


def hourly_health(events: DataFrame) -> DataFrame:
    """Count total, incomplete and late events per hour, including hours with no events."""
    hour_start = floor_time("received_at", HOUR)
    hourly_counts = events.groupBy(hour_start.alias("hour_start")).agg(
        count("*").alias("event_count"),
        count_distinct("trade_id").alias("trades"),
        count_if(~rules.is_complete()).alias("incomplete"),
        count_if(is_late()).alias("late"),
    )
    hour_micros = unix_micros(hour_start)
    first_hour, last_hour = events.agg(F.min(hour_micros), F.max(hour_micros)).first()
    bounds = (0, 0) if first_hour is None else (first_hour, last_hour + 1)
    hours = events.sparkSession.range(*bounds, micros(HOUR))
    return (
        hours.select(timestamp_micros("id").alias("hour_start"))
        .join(hourly_counts, "hour_start", "left")
        .fillna(0)
        .withColumn("silent", col("event_count") == 0)
    )


def estimate_distinct_trades(events: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct trade counts per portfolio.

    Events are read once, into one small HyperLogLog sketch per portfolio and day. Longer periods
    are computed by merging those sketches.
    """
    daily_sketches = (
        events.filter(col("trade_id").isNotNull())
        .groupBy("portfolio", utc_date("received_at").alias("received_on"))
        .agg(
            count("*").alias("event_count"),
            # Hash first, because the sketch would ignore an empty trade_id.
            hll_sketch_agg(xxhash64("trade_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    date_window = Window.partitionBy("portfolio").orderBy(unix_date("received_on"))

    def estimate_distinct_since(start_offset: int) -> Column:
        frame = date_window.rangeBetween(start_offset, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("sketch").over(frame))

    return daily_sketches.select(
        "portfolio",
        "received_on",
        "event_count",
        hll_sketch_estimate("sketch").alias("trades_day"),
        estimate_distinct_since(-6).alias("trades_7d"),
        estimate_distinct_since(Window.unboundedPreceding).alias("trades_to_date"),
    )


def estimate_lag_quantiles(events: DataFrame) -> DataFrame:
    """Return approximate percentiles and the maximum of delivery lag per counterparty, in seconds."""
    percentiles = (50, 90, 99)
    lag = seconds_between("updated_at", "received_at")
    estimates = percentile_approx(
        lag, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    timestamped_events = events.filter(col("updated_at").isNotNull())
    return timestamped_events.groupBy("counterparty").agg(
        count("*").alias("event_count"),
        *[
            estimates[index].alias(f"lag_p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
        F.max(lag).alias("max_lag"),
    )


def find_heavy_hitters(events: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Return event counts for trades that account for at least ``1 / threshold_divisor`` of all events.

    Counts are exact. Map-side aggregation reduces a hot key to one row per task before the shuffle.
    """
    trade_ids = events.select("trade_id").filter(col("trade_id").isNotNull())
    total_events = trade_ids.count()
    event_counts = trade_ids.groupBy("trade_id").agg(
        count("*").alias("estimated_events")
    )
    return event_counts.filter(
        col("estimated_events") * threshold_divisor >= total_events
    ).withColumn("total_events", lit(total_events).cast("bigint"))
