"""UTC date and time utilities that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Duration of the tumbling windows used to group streaming events.
WINDOW = timedelta(minutes=5)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def as_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to UTC. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def resolve_run_date(run_date: date | None = None) -> date:
    """Return ``run_date`` or today's UTC date. Call once per job to keep outputs consistent."""
    return run_date or as_utc().date()


def midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, UTC)


def floor_to_window(timestamp: datetime) -> datetime:
    """Return the start of the tumbling window that contains ``timestamp``."""
    return timestamp - (timestamp - EPOCH) % WINDOW


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of length ``step``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(step))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        (unix_micros(floor_time(timestamp, DAY)) / micros(DAY)).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / micros(SECOND)


def audit_timestamp(clock: datetime | None = None) -> Column:
    """Return the audit record timestamp: ``clock`` (default: now), truncated to seconds."""
    return lit(as_utc(clock).replace(microsecond=0))
