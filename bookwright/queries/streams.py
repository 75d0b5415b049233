"""Streaming jobs that run until all messages in the dataset have been consumed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bookwright.operators.reconcile import union_outputs
from bookwright.queries import sql_parts as sql
from bookwright.queries.sandbox import RUN_DATE, Sandbox
from bookwright.schema import TRADE_FIELDS
from bookwright.sinks.outputs import Outputs
from bookwright.sources.dataset import read_repartitioned
from bookwright.streaming import monitors
from bookwright.streaming.book import ARRIVAL_ORDER, LiveBook
from bookwright.streaming.followers import (
    AuditLogWriter,
    ExpiryNotices,
    LiveExposure,
    OutcomeWriter,
)
from bookwright.streaming.landing import (
    QuarantineWriter,
    TypedEventWriter,
    archive_stream,
    landing_report,
)
from bookwright.streaming.stream import Stream
from bookwright.streaming.watermarked import with_window
from bookwright.streaming.windowed import WindowReconciler, merge_windows

_ARRIVAL_DAY = sql.utc_date("arrived_at")
_FIRST_DAY = f"(SELECT min({_ARRIVAL_DAY}) FROM trade_messages)"
_LAST_DAY = f"(SELECT max({_ARRIVAL_DAY}) FROM trade_messages)"
_IN_WINDOW = "updated_at, version, message_id"
_WINDOWS = sql.reconcile_per_run_sql(
    "window_start", sql.MESSAGE_EVENTS, sql.RUN_DATE_SQL, _IN_WINDOW
)


def live_book_sql(events: str = sql.MESSAGE_EVENTS, stored: str = "trade_book") -> str:
    """Build the WITH clause that applies message ``events`` to a ``stored`` book in window order."""
    return sql.reconcile_sql(
        events, stored, _ARRIVAL_DAY, f"window_start, {_IN_WINDOW}"
    )


LIVE_BOOK_RUN = live_book_sql()


def scan_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every delivery from the subscription, preserving the raw bytes."""
    sandbox = Sandbox(spark, data_dir)
    return archive_stream(
        sandbox.stream().messages, sandbox.path("archive"), sandbox.path("checkpoint")
    )


SCAN_MESSAGE_STREAM_SQL = (
    "SELECT message_id, arrived_at, trade_key, body FROM trade_messages"
)


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to a five-minute tumbling window."""
    sandbox = Sandbox(spark, data_dir)
    windowed = with_window(sandbox.stream().messages).select(
        "message_id",
        "arrived_at",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )
    return archive_stream(windowed, sandbox.path("archive"), sandbox.path("checkpoint"))


TUMBLING_WINDOW_SQL = f"""
    SELECT message_id, arrived_at, {sql.floor_time("arrived_at")} AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end
    FROM trade_messages"""


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream as deduplicated, typed events and quarantine malformed messages."""
    stream = Sandbox(spark, data_dir).stream()
    event_writer = TypedEventWriter(stream)
    quarantine_writer = QuarantineWriter(stream)
    stream.run(event_writer, quarantine_writer)
    return landing_report(event_writer, quarantine_writer)


STREAM_MESSAGE_INGEST_SQL = f"""
    SELECT message_id, m.arrived_at, m.trade_key, trade_id IS NOT NULL AS well_formed,
        coalesce(m.trade_key = trade_id, false) AS key_matches, {sql.FIELDS}
    FROM {sql.MESSAGES} m LEFT JOIN {sql.MESSAGE_EVENTS} USING (message_id)"""


def reconcile_windows(
    stream: Stream, data_dir: str, run_date: date = RUN_DATE, end_of_input: bool = False
) -> Outputs:
    """Reconcile each window against the dataset's snapshot, writing the stream's valid and audit tables."""
    outputs = Outputs(
        valid_table=stream.table_name("valid"),
        rejected_table=stream.table_name("audit"),
    )
    snapshot = read_repartitioned(stream.spark, data_dir, "snapshot_lines")
    reconciler = WindowReconciler(stream, outputs, snapshot, run_date)
    stream.run(QuarantineWriter(stream), reconciler, end_of_input=end_of_input)
    return outputs


def flatten_window_outputs(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """Union the windowed job's valid and rejected tables into one flat DataFrame."""
    combined = union_outputs(
        spark.table(outputs.valid_table), spark.table(outputs.rejected_table)
    )
    return combined.select("window_start", "route", *TRADE_FIELDS, "reason")


def stream_window_reconcile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return valid and rejected rows per five-minute window, reconciled against the startup snapshot."""
    outputs = reconcile_windows(Sandbox(spark, data_dir).stream(), data_dir, run_date)
    return flatten_window_outputs(spark, outputs)


STREAM_WINDOW_RECONCILE_SQL = f"""{_WINDOWS}
    SELECT window_start, 'valid' AS route, {sql.trade_fields_as_of()}, reason FROM latest
    UNION ALL
    SELECT window_start, 'rejected', {sql.FIELDS}, reason
    FROM classified WHERE reason IS NOT NULL"""


def stream_stage_merge(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage each window's valid rows, merge them into the book and return the result."""
    sandbox = Sandbox(spark, data_dir)
    outputs = reconcile_windows(sandbox.stream(), data_dir, run_date)
    return merge_windows(spark, outputs.valid_table, sandbox.copy_of_book())


STREAM_STAGE_MERGE_SQL = f"""{_WINDOWS},
    staging AS (SELECT window_start, {sql.trade_fields_as_of()} FROM latest)
    SELECT * FROM {sql.merge_book_sql(sql.deduplicate_staging_sql("staging", "window_start DESC"))}"""


def _create_live_book(
    spark: SparkSession, data_dir: str, **options
) -> tuple[Stream, LiveBook]:
    sandbox = Sandbox(spark, data_dir)
    stream = sandbox.stream()
    return stream, LiveBook(stream, sandbox.copy_of_book(), **options)


def stream_continuous_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the book from the stream, reconciling each window against the latest state."""
    stream, book = _create_live_book(spark, data_dir)
    stream.run(QuarantineWriter(stream), AuditLogWriter(stream, book), book)
    return book.read()


STREAM_CONTINUOUS_RECONCILE_SQL = (
    f"{LIVE_BOOK_RUN} SELECT {sql.trade_fields_as_of(_LAST_DAY)} FROM latest"
)


def stream_instant_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each message in arrival order, without windowing."""
    stream, book = _create_live_book(spark, data_dir, order=ARRIVAL_ORDER)
    outcome_writer = OutcomeWriter(stream, book)
    stream.run(outcome_writer, book)
    return outcome_writer.read()


STREAM_INSTANT_VERDICTS_SQL = f"""
    {sql.reconcile_sql(sql.MESSAGE_EVENTS, day=_ARRIVAL_DAY, order="arrived_at, message_id")}
    SELECT message_id, trade_id, version, current_version, coalesce(reason, 'ACCEPTED') AS outcome
    FROM classified"""


def stream_live_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update live exposure per portfolio as amendments are accepted."""
    stream, book = _create_live_book(spark, data_dir)
    exposure = LiveExposure(stream, book)
    stream.run(book, exposure)
    return exposure.read()


STREAM_LIVE_EXPOSURE_SQL = f"""{LIVE_BOOK_RUN}
    SELECT portfolio, count(*) AS trades, sum({sql.NOTIONAL}) AS notional
    FROM latest WHERE {sql.is_live(_LAST_DAY)} GROUP BY portfolio"""


def stream_expiry_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit expiry notices when stream time passes midnight, including for trades with no messages."""
    stream, book = _create_live_book(spark, data_dir)
    notices = ExpiryNotices(stream, book)
    stream.run(notices, book)
    return notices.read()


STREAM_EXPIRY_NOTICES_SQL = f"""{LIVE_BOOK_RUN},
    midnights AS (
        SELECT unnest(generate_series({_FIRST_DAY} + 1, {_LAST_DAY}, INTERVAL 1 DAY))::DATE
            AS expired_on)
    SELECT trade_id, expired_on, version, portfolio, maturity_date
    FROM midnights JOIN states ON coalesce(run_date < expired_on, true)
    QUALIFY row_number() OVER (PARTITION BY expired_on, trade_id ORDER BY event_no DESC) = 1
        AND maturity_date = expired_on - 1"""


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the subscription's throughput and redeliveries per five-minute window."""
    stream = Sandbox(spark, data_dir).stream()
    monitor = monitors.ThroughputMonitor(stream)
    stream.run(monitor)
    return monitor.read()


STREAM_WINDOW_COUNTS_SQL = f"""
    SELECT {sql.floor_time("arrived_at")} AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end, sum(copies)::BIGINT AS deliveries,
        count(*) AS messages, count(DISTINCT trade_key) AS trade_keys,
        sum(octet_length(body))::BIGINT AS body_bytes
    FROM (SELECT *, count(*) AS copies FROM trade_messages GROUP BY ALL) GROUP BY window_start"""


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late messages per event-time window, routing late ones to a catch-up table."""
    stream = Sandbox(spark, data_dir).stream()
    monitor = monitors.LateArrivalMonitor(stream)
    stream.run(monitor)
    return monitor.read()


STREAM_LATE_ARRIVALS_SQL = f"""
    SELECT window_start,
        count(*) FILTER (arrived_at < window_start + INTERVAL 15 MINUTE) AS on_time,
        count(*) - on_time AS late, max(arrived_at) AS last_arrived_at
    FROM (
        SELECT arrived_at, {sql.floor_time("updated_at")} AS window_start FROM {sql.MESSAGE_EVENTS})
    GROUP BY window_start"""


def stream_rejection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in malformed or already matured trades over 30-minute sliding windows."""
    stream = Sandbox(spark, data_dir).stream()
    monitor = monitors.SurgeMonitor(stream)
    stream.run(monitor, end_of_input=True)
    return monitor.read()


STREAM_REJECTION_ALERTS_SQL = f"""
    SELECT window_start - to_minutes(age) AS window_start, count(*) AS messages,
        count(*) FILTER (NOT readable) AS malformed,
        count(*) FILTER (readable AND maturity_date < {_ARRIVAL_DAY}) AS matured,
        messages >= 10 AND 4 * (malformed + matured) >= messages AS alert
    FROM (
        SELECT *, doc IS NOT NULL AND bad_field IS NULL AS readable, unnest(range(0, 30, 5)) AS age
        FROM {sql.decoded(sql.MESSAGES, "body_text")})
    GROUP BY 1"""


def stream_amendment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each trade's messages to detect bursts of amendments in real time."""
    stream = Sandbox(spark, data_dir).stream()
    sessions = monitors.AmendmentSessions(stream)
    stream.run(sessions)
    return sessions.read()


STREAM_AMENDMENT_SESSIONS_SQL = f"""
    SELECT trade_key, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
        count(*) AS messages
    FROM {sql.with_session_number(sql.MESSAGES, "trade_key", "arrived_at", 600)}
    GROUP BY trade_key, session_no"""
