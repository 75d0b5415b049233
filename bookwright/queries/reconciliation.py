"""Queries for the final outputs and individual steps of reconciling events with the book."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from bookwright.functions.rules import has_matured, is_complete
from bookwright.functions.times import resolve_run_date
from bookwright.operators import reconcile as ops
from bookwright.operators.decode import normalize
from bookwright.plans.catch_up import catch_up
from bookwright.queries import sql_parts as sql
from bookwright.queries.intake import snapshot_last_wins
from bookwright.queries.sandbox import (
    CLOCK,
    RUN_DATE,
    Sandbox,
    load_events_and_book,
    reconcile_typed_events,
)
from bookwright.reports import decisions
from bookwright.schema import (
    AUDIT,
    BOOK,
    INVALID_MATURITY_DATE,
    LONG,
    LOWER_VERSION,
    STRING,
    TRADE_FIELDS,
    build_schema,
)
from bookwright.session import materialize
from bookwright.sinks.replaceable import ReplaceTable
from bookwright.sinks.tables import AppendTable
from bookwright.sources.dataset import read_repartitioned, read_table


def reconcile_trades(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the current row for each trade referenced by the events."""
    return reconcile_typed_events(spark, data_dir, run_date).valid()


RECONCILE_TRADES_SQL = (
    f"{sql.TYPED_RUN} SELECT {sql.trade_fields_as_of()} FROM latest WHERE touched"
)


def rejection_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Write rejected events to a compliance audit table and return the flattened records."""
    table = AppendTable(
        spark, Sandbox(spark, data_dir).table("audit"), build_schema(AUDIT, seq=LONG)
    )
    rejected = reconcile_typed_events(spark, data_dir, run_date).rejected()
    table.append(ops.audit_records(rejected, clock, "seq"), run_date)
    return ops.flatten_audit(table.read()).select(
        "seq", *TRADE_FIELDS, "reason", "rejected_at"
    )


REJECTION_AUDIT_SQL = f"""{sql.TYPED_RUN}
    SELECT seq, {sql.FIELDS}, reason, {sql.CLOCK_SQL} AS rejected_at
    FROM classified WHERE reason IS NOT NULL"""


def full_book_expiry(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the full reconciled book to a new table; matured trades expire even without events."""
    book = ReplaceTable(
        spark, Sandbox(spark, data_dir).table("book"), build_schema(BOOK, origin=STRING)
    )
    return book.replace(reconcile_typed_events(spark, data_dir, run_date).whole_book())


FULL_BOOK_EXPIRY_SQL = f"""{sql.TYPED_RUN}
    SELECT {sql.trade_fields_as_of()},
        CASE WHEN is_event THEN 'event' WHEN touched THEN 'kept' ELSE 'untouched' END AS origin
    FROM latest"""


def catch_up_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the book with one run per backlog day, each starting from the previous result."""
    sandbox = Sandbox(spark, data_dir)
    events = read_table(spark, data_dir, "trade_events")
    return catch_up(events, sandbox.copy_of_book(), sandbox.table("audit"), clock=CLOCK)


CATCH_UP_DAILY_RUNS_SQL = f"""{sql.DAILY_RUNS},
    last_run AS (SELECT max({sql.utc_date("received_at")}) FROM trade_events)
    SELECT {sql.trade_fields_as_of("(FROM last_run)")}, run_date AS accepted_on FROM latest"""


def reconcile_raw_records(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Parse JSON lines, reconcile them with the snapshot and return valid and rejected rows."""
    lines = read_repartitioned(spark, data_dir, "trade_lines").select(
        "seq", "line_text"
    )
    events = materialize(normalize(lines), "events")
    snapshot = snapshot_last_wins(spark, data_dir).select(*TRADE_FIELDS)
    return ops.flatten_routed(
        ops.reconcile(events, snapshot, run_date=run_date).routed(), clock
    )


RECONCILE_RAW_RECORDS_SQL = sql.LINES_RUN + sql.VALID_AND_REJECTED_SQL


def route_outputs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Return both valid and rejected rows for the typed events, using a single shuffle."""
    return ops.flatten_routed(
        reconcile_typed_events(spark, data_dir, run_date).routed(), clock
    )


ROUTE_OUTPUTS_SQL = sql.TYPED_RUN + sql.VALID_AND_REJECTED_SQL


def snapshot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each event to its stored trade and compare versions, before applying any rules."""
    return decisions.join_stored_trades(*load_events_and_book(spark, data_dir))


SNAPSHOT_LOOKUP_SQL = """
    SELECT seq, e.trade_id, e.version, b.version AS stored_version,
        b.maturity_date AS stored_maturity_date, b.status AS stored_status,
        CASE WHEN b.trade_id IS NULL THEN 'NEW'
            WHEN e.version IS NULL OR b.version IS NULL THEN 'UNKNOWN'
            WHEN e.version < b.version THEN 'LOWER'
            WHEN e.version = b.version THEN 'SAME' ELSE 'HIGHER' END AS standing
    FROM trade_events e LEFT JOIN trade_book b ON e.trade_id = b.trade_id"""


def classify_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each event's processing order, minimum acceptable version and outcome."""
    return decisions.event_outcomes(*load_events_and_book(spark, data_dir), run_date)


CLASSIFY_EVENTS_SQL = f"""{sql.TYPED_RUN}
    SELECT seq, trade_id, version, event_no, current_version,
        coalesce(reason, 'ACCEPTED') AS outcome
    FROM classified"""


def tag_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union a run's complete events and stored rows, tagging each with ``is_event``."""
    records = ops.tag_records(*load_events_and_book(spark, data_dir))
    return records.select("is_event", "seq", *TRADE_FIELDS)


TAG_RECORDS_SQL = f"{sql.TYPED_RUN} SELECT is_event, seq, {sql.FIELDS} FROM records"


def processing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each trade's events, ordered by event time, version and input sequence."""
    return decisions.number_events(read_table(spark, data_dir, "trade_events"))


PROCESSING_ORDER_SQL = f"""{sql.TYPED_RUN}
    SELECT trade_id, updated_at, version, seq, event_no FROM classified"""


def running_version_bar(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the trade's version just before each event and whether the event increased it."""
    increases_version = ops.is_accepted() & ~col("version").eqNullSafe(
        col("current_version")
    )
    events = reconcile_typed_events(spark, data_dir, run_date).events()
    return events.select(
        "seq",
        "trade_id",
        "version",
        "current_version",
        increases_version.alias("raises_bar"),
    )


RUNNING_VERSION_BAR_SQL = f"""{sql.TYPED_RUN}
    SELECT seq, trade_id, version, current_version,
        reason IS NULL AND version IS DISTINCT FROM current_version AS raises_bar
    FROM classified"""


def reject_past_maturity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return events rejected as past maturity. The check needs no history, so a scan suffices."""
    events = read_table(spark, data_dir, "trade_events")
    return events.filter(is_complete() & has_matured(run_date)).select(
        "seq",
        "trade_id",
        "version",
        "maturity_date",
        lit(INVALID_MATURITY_DATE).alias("reason"),
    )


REJECT_PAST_MATURITY_SQL = f"""{sql.TYPED_RUN}
    SELECT seq, trade_id, version, maturity_date, reason
    FROM classified WHERE reason = 'INVALID_MATURITY_DATE'"""


def reject_lower_version(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return events rejected for a lower version, along with the trade's version at that point."""
    events = reconcile_typed_events(spark, data_dir, run_date).events()
    rejected = events.filter(col("reason") == LOWER_VERSION)
    return rejected.select("seq", "trade_id", "version", "current_version", "reason")


REJECT_LOWER_VERSION_SQL = f"""{sql.TYPED_RUN}
    SELECT seq, trade_id, version, current_version, reason
    FROM classified WHERE reason = 'LOWER_VERSION'"""


def accept_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all accepted events as trade rows, including those later superseded."""
    accepted = (
        reconcile_typed_events(spark, data_dir, run_date)
        .classified()
        .filter(ops.is_accepted())
    )
    return ops.refresh_status(accepted, run_date).select("seq", *TRADE_FIELDS)


ACCEPT_EVENTS_SQL = (
    f"{sql.TYPED_RUN} SELECT seq, {sql.trade_fields_as_of()} FROM states WHERE is_event"
)


def latest_accepted(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest accepted event for each trade that has one."""
    latest_events = (
        reconcile_typed_events(spark, data_dir, run_date)
        .carrying()
        .current()
        .filter("is_event")
    )
    return latest_events.select("trade_id", "seq", "version", "updated_at")


LATEST_ACCEPTED_SQL = f"""{sql.TYPED_RUN}
    SELECT trade_id, seq, version, updated_at FROM latest WHERE is_event"""


def refresh_status(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the book with each trade's status recomputed as of the run date."""
    return ops.refresh_status(read_table(spark, data_dir, "trade_book"), run_date)


REFRESH_STATUS_SQL = f"SELECT {sql.trade_fields_as_of()} FROM trade_book"


def stamp_rejections(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock: datetime | None = CLOCK,
) -> DataFrame:
    """Return each audit record's trade ID, version, reason and run timestamp in whole seconds."""
    return ops.audit_records(
        reconcile_typed_events(spark, data_dir, run_date).rejected(), clock
    ).drop("payload")


STAMP_REJECTIONS_SQL = f"""{sql.TYPED_RUN}
    SELECT trade_id, version, reason, {sql.CLOCK_SQL} AS rejected_at
    FROM classified WHERE reason IS NOT NULL"""


def bind_process_date(
    spark: SparkSession, data_dir: str, run_date: date | None = RUN_DATE
) -> DataFrame:
    """Count matured and maturing events and stored rows as of ``run_date`` (today if None)."""
    run_date = resolve_run_date(run_date)
    records = ops.tag_records(*load_events_and_book(spark, data_dir))
    return records.groupBy(lit(run_date).alias("run_date"), "is_event").agg(
        count("*").alias("records"),
        count_if(has_matured(run_date)).alias("matured"),
        count_if(col("maturity_date") == run_date).alias("maturing"),
    )


BIND_PROCESS_DATE_SQL = f"""{sql.TYPED_RUN}
    SELECT {sql.RUN_DATE_SQL} AS run_date, is_event, count(*) AS records,
        count(*) FILTER (maturity_date < {sql.RUN_DATE_SQL}) AS matured,
        count(*) FILTER (maturity_date = {sql.RUN_DATE_SQL}) AS maturing
    FROM records GROUP BY is_event"""
