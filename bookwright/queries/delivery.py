"""Queries that write to file, table and topic sinks and read the output back."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from bookwright.functions import json_text
from bookwright.operators.decode import normalize
from bookwright.operators.reconcile import (
    audit_records,
    flatten_audit,
    union_outputs,
    unnest_payload,
)
from bookwright.plans.batch import append_daily_runs
from bookwright.plans.export import export_events, export_snapshot
from bookwright.queries import sql_parts as sql
from bookwright.queries.reconciliation import (
    RECONCILE_TRADES_SQL,
    REJECTION_AUDIT_SQL,
    reconcile_trades,
)
from bookwright.queries.sandbox import CLOCK, RUN_DATE, Sandbox, reconcile_typed_events
from bookwright.schema import AUDIT, BOOK, TRADE, TRADE_FIELDS
from bookwright.sinks.folders import OutputFolder
from bookwright.sinks.tables import open_table
from bookwright.sinks.topics import FolderTopic, to_rejection_messages, trade_messages
from bookwright.sources.dataset import read_repartitioned, read_table
from bookwright.sources.lines import read_lines

# JSON serialization truncates timestamps to whole seconds.
_IN_WHOLE_SECONDS = "* REPLACE (date_trunc('second', updated_at) AS updated_at)"


def export_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unreconciled events for replay in the batch job's input format."""
    events_df = read_table(spark, data_dir, "trade_events")
    return export_events(events_df, Sandbox(spark, data_dir).path("events"))


EXPORT_EVENTS_JSONL_SQL = (
    f"SELECT {sql.FIELDS} FROM (SELECT {_IN_WHOLE_SECONDS} FROM trade_events)"
)


def export_book_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the book as a snapshot and load it as the next run would."""
    sandbox = Sandbox(spark, data_dir)
    book_df = read_table(spark, data_dir, "trade_book")
    export_snapshot(book_df, sandbox.path("snapshot"), sandbox.path("quarantine"))
    return normalize(read_lines(spark, sandbox.path("snapshot"))).select(*TRADE_FIELDS)


EXPORT_BOOK_SNAPSHOT_SQL = f"""
    SELECT {sql.FIELDS_WITHOUT_STATUS}, coalesce(status, 'VALID') AS status
    FROM (SELECT {_IN_WHOLE_SECONDS} FROM trade_book)
    WHERE {sql.IS_COMPLETE_SQL} AND quantity IS NOT NULL AND trade_date IS NOT NULL AND isfinite(price)"""


def _published(sandbox: Sandbox, messages: DataFrame, schema: StructType) -> DataFrame:
    published_df = FolderTopic(sandbox.path("topic")).publish(messages)
    record = json_text.decode(col("body").cast("string"), schema)
    return published_df.select("trade_key", record.alias("record")).select(
        "trade_key", "record.*"
    )


def publish_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events as JSON messages keyed by trade_id and return the decoded messages."""
    messages = trade_messages(read_repartitioned(spark, data_dir, "trade_events"))
    return _published(Sandbox(spark, data_dir), messages, TRADE)


PUBLISH_KEYED_MESSAGES_SQL = f"""
    SELECT trade_id AS trade_key, * FROM ({EXPORT_EVENTS_JSONL_SQL}) WHERE trade_id IS NOT NULL"""


def publish_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish audit records to the rejected trades topic and return the decoded messages."""
    messages = to_rejection_messages(read_table(spark, data_dir, "rejection_log"))
    return unnest_payload(_published(Sandbox(spark, data_dir), messages, AUDIT))


PUBLISH_REJECTIONS_SQL = f"""
    SELECT * REPLACE (date_trunc('second', payload_updated_at) AS payload_updated_at)
    FROM (
        SELECT trade_id AS trade_key, trade_id, version, reason,
            date_trunc('second', rejected_at) AS rejected_at, {sql.UNNESTED_PAYLOAD}
        FROM rejection_log)"""


def encode_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each event to the JSON format used in files and messages."""
    events_df = read_repartitioned(spark, data_dir, "trade_events")
    return events_df.select("seq", json_text.encode(TRADE_FIELDS).alias("json_text"))


def sink_valid_jsonl(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile the typed events and write the current trade rows as JSON Lines."""
    folder = OutputFolder(spark, Sandbox(spark, data_dir).path("valid"))
    return folder.replace(reconcile_trades(spark, data_dir, run_date))


SINK_VALID_JSONL_SQL = f"SELECT {_IN_WHOLE_SECONDS} FROM ({RECONCILE_TRADES_SQL})"


def sink_valid_table(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile the typed events and append the current trade rows to a new table."""
    table = open_table(spark, Sandbox(spark, data_dir).table("valid"), BOOK)
    table.append(reconcile_trades(spark, data_dir, run_date), run_date)
    return table.read().drop("run_id")


SINK_VALID_TABLE_SQL = RECONCILE_TRADES_SQL


def sink_rejected_jsonl(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Reconcile the typed events and write the rejections as JSON Lines with nested payloads."""
    folder = OutputFolder(spark, Sandbox(spark, data_dir).path("rejected"))
    audit_df = audit_records(
        reconcile_typed_events(spark, data_dir, run_date).rejected(), clock
    )
    return flatten_audit(folder.replace(audit_df))


_REJECTIONS = f"SELECT * EXCLUDE (seq) FROM ({REJECTION_AUDIT_SQL})"
SINK_REJECTED_JSONL_SQL = f"SELECT {_IN_WHOLE_SECONDS} FROM ({_REJECTIONS})"


def sink_rejected_table(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Reconcile the typed events, append rejections to the audit table and return the table."""
    table = open_table(
        spark, Sandbox(spark, data_dir).plain_copy_of("rejection_log"), AUDIT
    )
    table.append(
        audit_records(
            reconcile_typed_events(spark, data_dir, run_date).rejected(), clock
        ),
        run_date,
    )
    return flatten_audit(table.read())


SINK_REJECTED_TABLE_SQL = f"{_REJECTIONS} UNION ALL SELECT * FROM {sql.FLAT_AUDIT_LOG}"


def append_to_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily runs to externally created valid and audit tables and return their union."""
    sandbox = Sandbox(spark, data_dir)
    valid_table = sandbox.plain_copy_of("trade_book")
    audit_table = sandbox.plain_copy_of("rejection_log")
    append_daily_runs(
        read_repartitioned(spark, data_dir, "trade_lines"),
        read_repartitioned(spark, data_dir, "snapshot_lines"),
        valid_table=valid_table,
        audit_table=audit_table,
        quarantine_folder=sandbox.path("quarantine"),
    )
    return union_outputs(spark.table(valid_table), spark.table(audit_table))


_LINES_BY_DAY = f"(SELECT *, {sql.utc_date('run_at')} AS run_day FROM trade_lines)"
APPEND_TO_EXISTING_TABLES_SQL = f"""
    {sql.reconcile_per_run_sql("run_day", sql.parse_trades_sql(_LINES_BY_DAY), "run_day", sql.RUN_ORDER_SQL)},
    clocks AS (
        SELECT run_day, date_trunc('second', max(run_at)) AS clock
        FROM {_LINES_BY_DAY} GROUP BY run_day)
    SELECT 'valid' AS route, {sql.trade_fields_as_of("run_day")}, NULL AS reason, NULL AS rejected_at
    FROM latest
    UNION ALL SELECT 'valid', {sql.FIELDS}, NULL, NULL FROM trade_book
    UNION ALL SELECT 'rejected', * FROM {sql.FLAT_AUDIT_LOG}
    UNION ALL SELECT 'rejected', {sql.FIELDS}, reason, clock
    FROM classified JOIN clocks USING (run_day) WHERE reason IS NOT NULL"""
