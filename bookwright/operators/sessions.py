"""Sessionize activity per key based on inactivity gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from bookwright.functions.times import floor_time, micros, micros_between
from bookwright.operators.sliced_window import SlicedWindow, max_before


def partial_sessions(
    activity: DataFrame,
    key: str,
    gap: timedelta,
    aggs: dict[str, Column],
    group_cols: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Pre-aggregate ``activity`` into partial sessions labelled with their ``session_start``.

    Each row spans ``start`` to ``end``, which are equal for a point-in-time event. Inactivity
    longer than ``gap`` starts a new session. Rows starting in the same gap-sized time bucket always
    share a session, so they are aggregated with ``aggs`` before sorting, using ``group_cols`` as
    additional grouping columns. Group the result by ``key`` and ``session_start`` to get complete
    sessions.
    """
    partials = activity.groupBy(
        key, floor_time("start", gap).alias("period"), *group_cols
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[agg.alias(name) for name, agg in aggs.items()],
    )
    window = SlicedWindow(activity, [key], ["start", *group_cols], row_count)
    is_within_gap = micros_between("active_until", "start") <= micros(gap)
    with_starts = window.scan(partials, active_until=max_before(col("end"))).withColumn(
        "opens_at", when(is_within_gap, None).otherwise(col("start"))
    )
    sessionized = window.scan(with_starts, opened_at=max_before(col("opens_at")))
    session_start = coalesce("opens_at", "opened_at").alias("session_start")
    return sessionized.select(key, session_start, "end", *group_cols, *aggs)
