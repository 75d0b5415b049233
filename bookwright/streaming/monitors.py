"""Stream monitoring steps: throughput, late arrivals, bad messages and amendment bursts.

Counts are additive, so each batch appends only its partial counts and readers sum them. Late
deliveries therefore need no state or corrections.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from bookwright.functions.rules import has_matured
from bookwright.functions.times import (
    WINDOW,
    floor_time,
    interval,
    micros,
    micros_between,
    utc_date,
    floor_to_window,
)
from bookwright.operators.sessions import partial_sessions
from bookwright.schema import LONG, STRING, TIMESTAMP, TRADE, build_schema
from bookwright.sinks.tables import BY_RUN
from bookwright.streaming.corrections import ChangeLog
from bookwright.streaming.inbox import MicroBatch
from bookwright.streaming.stream import Step, Stream


def _sum_window_counts(
    partial_counts: DataFrame, window_start: Column | str, *count_cols: str
) -> DataFrame:
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    return partial_counts.groupBy(window_start).agg(*totals)


class ThroughputMonitor(Step):
    """Counts deliveries, messages, keys and bytes per five-minute window, in ``<name>_counts``."""

    reads_trades = False
    _COUNTS = ("deliveries", "messages", "trade_keys", "body_bytes")

    def __init__(self, stream: Stream):
        schema = build_schema(
            window_start=TIMESTAMP, **dict.fromkeys(self._COUNTS, LONG)
        )
        self._shares = stream.table("counts", schema)

    def on_batch(self, batch: MicroBatch) -> None:
        window_start = floor_time("arrived_at", WINDOW).alias("window_start")
        first_window = floor_to_window(batch.progress.earliest)
        recent_messages = batch.inbox.messages(batch.back_to(first_window))
        is_new = col("batch_id") == batch.id
        is_new_key = col("trade_key").isNotNull() & every(is_new)
        key_counts = (
            recent_messages.filter(col("arrived_at") >= first_window)
            .groupBy("window_start", "trade_key")
            .agg(
                count_if(is_new).alias("messages"),
                is_new_key.cast("bigint").alias("trade_keys"),
                F.sum(when(is_new, col("body_bytes"))).alias("body_bytes"),
            )
            .filter(col("messages") > 0)
        )
        delivery_counts = batch.deliveries.select(
            window_start, lit(1).alias("deliveries")
        )
        partial_counts = key_counts.unionByName(
            delivery_counts, allowMissingColumns=True
        )
        self._shares.append(
            _sum_window_counts(partial_counts, "window_start", *self._COUNTS), batch.id
        )

    def read(self) -> DataFrame:
        """Return the total counts for each window with at least one delivery."""
        window_end = timestamp_micros(unix_micros("window_start") + micros(WINDOW))
        totals = _sum_window_counts(self._shares.read(), "window_start", *self._COUNTS)
        return totals.select(
            "window_start", window_end.alias("window_end"), *self._COUNTS
        )


class LateArrivalMonitor(Step):
    """Windows events by event time (``updated_at``) and appends late ones to ``<name>_catch_up``.

    An event is late if it arrives ``allowed_delay`` or more after the end of its window.
    """

    def __init__(
        self, stream: Stream, allowed_delay: timedelta = timedelta(minutes=10)
    ):
        self._deadline = WINDOW + allowed_delay
        self.catch_up = stream.table(
            "catch_up", build_schema(TRADE, message_id=LONG, arrived_at=TIMESTAMP)
        )
        self._shares = stream.table(
            "lateness",
            build_schema(
                window_start=TIMESTAMP,
                on_time=LONG,
                late=LONG,
                last_arrived_at=TIMESTAMP,
            ),
        )

    def on_batch(self, batch: MicroBatch) -> None:
        events = batch.events.withColumn(
            "window_start", floor_time("updated_at", WINDOW)
        )
        is_late = micros_between("window_start", "arrived_at") >= micros(self._deadline)
        self.catch_up.append(events.filter(is_late), batch.id)
        partial_counts = events.groupBy("window_start").agg(
            count_if(~is_late).alias("on_time"),
            count_if(is_late).alias("late"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        self._shares.append(partial_counts, batch.id)

    def read(self) -> DataFrame:
        """Return one row per event-time window with at least one event."""
        return (
            self._shares.read()
            .groupBy("window_start")
            .agg(
                F.sum("on_time").alias("on_time"),
                F.sum("late").alias("late"),
                F.max("last_arrived_at").alias("last_arrived_at"),
            )
        )


class SurgeMonitor(Step):
    """Records an alert in ``<name>_alerts`` for each sliding window with a high bad-message rate.

    Windows have length ``span`` and slide every five minutes. A window alerts if it has at least
    ``min_messages`` and the fraction that are malformed or already matured reaches ``bad_share``.
    The alert is written once, when the stream passes the window's end or at an explicit end of
    input. It is retracted only if late deliveries bring the rate below the threshold.
    """

    _COUNTS = ("messages", "malformed", "matured")

    def __init__(
        self,
        stream: Stream,
        span: timedelta = timedelta(minutes=30),
        min_messages: int = 10,
        bad_share: float = 0.25,
    ):
        if span % WINDOW:
            raise ValueError("The span of an alert must be a multiple of five minutes.")
        self._span = span
        self._min_messages = min_messages
        self._bad_share = bad_share
        schema = build_schema(
            window_start=TIMESTAMP, **dict.fromkeys(self._COUNTS, LONG)
        )
        self._shares = stream.table("quality", schema)
        self.alerts = ChangeLog(
            stream, "alerts", build_schema(window_start=TIMESTAMP), BY_RUN
        )

    def _sliding(self, partial_counts: DataFrame) -> DataFrame:
        """Roll five-minute counts up into sliding windows, to avoid replicating raw messages."""
        window = F.window("window_start", interval(self._span), interval(WINDOW))
        totals = _sum_window_counts(
            partial_counts, window["start"].alias("window_start"), *self._COUNTS
        )
        message_count = col("messages")
        bad_count = col("malformed") + col("matured")
        return totals.withColumn(
            "alert",
            (message_count >= self._min_messages)
            & (bad_count >= self._bad_share * message_count),
        )

    def on_batch(self, batch: MicroBatch) -> None:
        partial_counts = batch.messages.groupBy("window_start").agg(
            count("*").alias("messages"),
            count("problem").alias("malformed"),
            count_if(has_matured(utc_date("arrived_at"))).alias("matured"),
        )
        self._shares.append(partial_counts, batch.id)
        has_ended = col("window_start") <= batch.progress.reached - self._span
        self._raise(batch, batch.affects_from, has_ended, "running")

    def on_end(self, last_batch: MicroBatch) -> None:
        self._raise(last_batch, last_batch.progress.reached, lit(True), "ended")

    def _raise(
        self, batch: MicroBatch, since: datetime, is_closed: Column, phase: str
    ) -> None:
        """Update the alerts for closed windows that end after ``since``."""
        first_window = floor_to_window(since) - self._span + WINDOW
        first_batch_id = batch.back_to(first_window)[-1].batch_id
        in_scope = is_closed & (col("window_start") >= first_window)
        partial_counts = self._shares.read().filter(col("batch_id") >= first_batch_id)
        self.alerts.record(
            f"{batch.id:012d}-{phase}",
            self._sliding(partial_counts).filter(in_scope & col("alert")),
            instead_of=self.alerts.read(
                in_scope & (col("run_id") >= f"{first_batch_id:012d}")
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per non-empty sliding window, whether or not it alerts."""
        return self._sliding(self._shares.read())


class AmendmentSessions(Step):
    """Groups each key's messages at most ``gap`` apart into sessions, in ``<name>_sessions``.

    New messages are merged with recent session aggregates rather than the underlying messages, so
    the state of a session that never closes remains a single row.
    """

    reads_trades = False

    def __init__(self, stream: Stream, gap: timedelta = timedelta(minutes=10)):
        self._gap = gap
        schema = build_schema(
            trade_key=STRING,
            first_arrived_at=TIMESTAMP,
            last_arrived_at=TIMESTAMP,
            messages=LONG,
        )
        self.log = ChangeLog(stream, "sessions", schema)

    def on_batch(self, batch: MicroBatch) -> None:
        keyed_messages = batch.messages.filter(col("trade_key").isNotNull())
        # Treat each new message as a session that starts and ends at its arrival time.
        activity = keyed_messages.select(
            "trade_key", "arrived_at", "arrived_at", lit(1)
        ).toDF("trade_key", "start", "end", "messages")
        cutoff = batch.progress.earliest - self._gap
        open_sessions = None
        recent_batches = batch.back_to(cutoff)
        if len(recent_batches) > 1:
            is_recent = col("batch_id") >= recent_batches[-1].batch_id
            open_sessions = self.log.read(
                is_recent & (col("last_arrived_at") >= cutoff)
            )
            activity = activity.union(open_sessions)
        message_count = F.sum("messages")
        row_count = sum(progress.deliveries for progress in recent_batches)
        sessions = (
            partial_sessions(
                activity,
                "trade_key",
                self._gap,
                {"messages": message_count},
                row_count=row_count,
            )
            .groupBy("trade_key", col("session_start").alias("first_arrived_at"))
            .agg(F.max("end").alias("last_arrived_at"), message_count.alias("messages"))
        )
        self.log.record(batch.id, sessions, instead_of=open_sessions)

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return self.log.read()
