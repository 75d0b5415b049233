"""Hourly event volume forecasting."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    median,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    weekday,
    when,
)

from bookwright.functions.times import (
    EPOCH,
    HOUR,
    as_utc,
    floor_time,
    from_micros,
    micros,
    micros_between,
    utc_date,
)

_WEEK = timedelta(weeks=1)
_MIN_DAYS_PER_DAY_TYPE = 3

# Exponential decay factor: the weight of a day's level relative to the same day one week later.
_WEEKLY_DECAY = 0.25


def _hourly_counts(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return ``actual_events`` for every hour in ``[start, end)``, filling gaps with zero."""
    in_period = events.filter(
        (col("received_at") >= start) & (col("received_at") < end)
    )
    counts = in_period.groupBy(
        floor_time("received_at", HOUR).alias("hour_start")
    ).count()
    hours = events.sparkSession.range(
        (start - EPOCH) // HOUR, (end - EPOCH) // HOUR, 1, 1
    ).select(
        timestamp_micros(col("id") * micros(HOUR)).alias("hour_start"),
        pmod("id", lit(24)).alias("hour_of_day"),
    )
    joined = hours.join(counts, "hour_start", "left")
    return joined.withColumn("actual_events", coalesce("count", lit(0)))


def _with_seasonal_baseline(hours: DataFrame) -> DataFrame:
    """Add ``usual``, the median count by hour of day and day type (weekday or weekend).

    Falls back to the median over all days when a day type has too few observations to be robust
    to a single outlier.
    """
    is_weekend = weekday(utc_date("hour_start")) >= 5
    hour_window = Window.partitionBy("hour_of_day")
    hour_day_type_window = Window.partitionBy("hour_of_day", is_weekend)
    medians = hours.withColumns(
        {
            "of_all": median("observed").over(hour_window),
            "of_kind": median("observed").over(hour_day_type_window),
            "days": count("observed").over(hour_day_type_window),
        }
    )
    has_enough_days = (
        F.min("days").over(Window.partitionBy(is_weekend)) >= _MIN_DAYS_PER_DAY_TYPE
    )
    baseline = coalesce(when(has_enough_days, col("of_kind")), "of_all", lit(0.0))
    return medians.select(*hours.columns, baseline.alias("usual"))


def forecast_volume(events: DataFrame, cutoff: datetime, hours: int = 72) -> DataFrame:
    """Return forecast and actual counts for each hour from ``cutoff``, fitted on all prior hours.

    The forecast is the hour's seasonal baseline times the mean level for that day of the week,
    weighted towards recent weeks. Both are based on medians, so they are robust to an outage and
    the catch-up spike after it. A week with no events lowers the level but is excluded from the
    baseline. All steps after the first aggregation operate on one row per hour.
    """
    cutoff = as_utc(cutoff)
    if (cutoff - EPOCH) % HOUR:
        raise ValueError("The cutoff must be a full hour.")
    first_hour = least(floor_time(F.min("received_at"), HOUR), lit(cutoff))
    start = from_micros(events.agg(unix_micros(first_hour)).first()[0])

    hour_start = col("hour_start")
    actual = col("actual_events")
    day = utc_date("hour_start")
    past_count = when(hour_start < cutoff, actual)
    weeks_ago = ceil(micros_between(hour_start, lit(cutoff)) / micros(_WEEK))
    in_active_week = F.sum(past_count).over(Window.partitionBy(weeks_ago)) > 0
    level = median(try_divide(past_count, "usual")).over(Window.partitionBy(day))
    weight = when(col("level").isNotNull(), F.pow(lit(_WEEKLY_DECAY), weeks_ago))
    weekday_window = Window.partitionBy(weekday(day))
    mean_level = try_divide(
        F.sum(weight * col("level")).over(weekday_window),
        F.sum(weight).over(weekday_window),
    )
    return (
        _hourly_counts(events, start, cutoff + hours * HOUR)
        .withColumn("observed", when(in_active_week, past_count))
        .transform(_with_seasonal_baseline)
        .withColumn("level", level)
        .withColumn("forecast_events", col("usual") * coalesce(mean_level, lit(1.0)))
        .filter(hour_start >= cutoff)
        .select(hour_start, actual, "forecast_events")
    )
