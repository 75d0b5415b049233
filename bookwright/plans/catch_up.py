"""Backfill pending daily runs, each starting from the previous run's book."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from bookwright.functions.times import DAY, midnight
from bookwright.operators.reconcile import (
    audit_records,
    reconcile_daily,
    refresh_status,
    run_dates,
)
from bookwright.schema import AUDIT, TRADE_FIELDS
from bookwright.sinks.replaceable import open_book
from bookwright.sinks.tables import open_table

# Metadata key for the book's high-water mark: the last processed run date.
CAUGHT_UP_THROUGH = "caught_up_through"


def catch_up(
    events: DataFrame,
    book_table: str,
    audit_table: str,
    *,
    through: date | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Process each day of ``received_at`` after the high-water mark and return the updated book.

    ``accepted_on`` is the run date on which a row was accepted, or null for a pre-existing row.

    Each day is processed only once, so set ``through`` to exclude days still receiving events. All
    days are reconciled together, with a single write to the book. Each day's rejections are
    appended to the audit table under that date before the high-water mark advances.
    """
    spark = events.sparkSession
    book = open_book(spark, book_table)
    audit = open_table(spark, audit_table, AUDIT)
    if watermark := book.notes.get(CAUGHT_UP_THROUGH):
        events = events.filter(
            col("received_at") >= midnight(date.fromisoformat(watermark) + DAY)
        )
    if through:
        events = events.filter(col("received_at") < midnight(through + DAY))
    days = run_dates(events)
    if not days:
        return book.read().select(*TRADE_FIELDS, "accepted_on")

    daily_runs = reconcile_daily(events, book.read())
    rejected = daily_runs.rejected().withColumn(
        "run_id", col("run_date").cast("string")
    )
    audit.append_runs(
        audit_records(rejected, clock, "run_id"), [day.isoformat() for day in days]
    )
    current = daily_runs.current().withColumn(
        "accepted_on", coalesce("run_date", "accepted_on")
    )
    last_day = days[-1]
    new_book = book.replace(
        refresh_status(current, last_day), {CAUGHT_UP_THROUGH: str(last_day)}
    )
    return new_book.select(*TRADE_FIELDS, "accepted_on")
