"""Raw line and message ingestion: parsing, quarantine, snapshot loading and file validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8

from bookwright.functions.parsing import parse_date, parse_timestamp
from bookwright.operators import decode
from bookwright.operators.latest import deduplicate_snapshot
from bookwright.plans.gate import gate_files
from bookwright.queries import sql_parts as sql
from bookwright.queries.sandbox import RUN_DATE, Sandbox
from bookwright.reports.feed import profile_fields
from bookwright.schema import PARSE_ERROR, LONG, STRING, TRADE_FIELDS, build_schema
from bookwright.session import repartition_if_needed
from bookwright.sinks.tables import AppendTable
from bookwright.sources.dataset import read_repartitioned, read_table

LINE_QUARANTINE = build_schema(
    build_schema(origin=STRING, seq=LONG, line_text=STRING), PARSE_ERROR
)


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed event lines into typed trade records."""
    lines = read_repartitioned(spark, data_dir, "trade_lines")
    return decode.normalize(lines).select("seq", *TRADE_FIELDS)


NORMALIZE_TRADES_SQL = f"SELECT seq, {sql.FIELDS} FROM {sql.LINE_EVENTS}"


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed event and snapshot lines for repair, each with its first parse error."""
    lines = decode.union_with_origin(
        read_repartitioned(spark, data_dir, "trade_lines"),
        read_repartitioned(spark, data_dir, "snapshot_lines"),
    )
    table = AppendTable(
        spark, Sandbox(spark, data_dir).table("quarantine"), LINE_QUARANTINE
    )
    table.append(decode.malformed(decode.decode_trades(lines)), RUN_DATE)
    return table.read().drop("run_id")


QUARANTINE_MALFORMED_LINES_SQL = rf"""
    WITH lines AS (
        SELECT 'events' AS origin, seq, line_text FROM trade_lines
        UNION ALL SELECT 'snapshot', seq, line_text FROM snapshot_lines
        WHERE regexp_matches(line_text, '[^\s\v]'))
    SELECT origin, seq, line_text, bad_field, CASE
        WHEN json_exists(doc, bad_field) THEN bad_field || ' is null or unreadable'
        WHEN doc IS NOT NULL THEN bad_field || ' is missing'
        WHEN regexp_matches(line_text, '[^\s\v]') THEN 'not exactly one JSON object'
        ELSE 'blank' END AS problem
    FROM {sql.decoded("lines")} WHERE doc IS NULL OR bad_field IS NOT NULL"""


def snapshot_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the snapshot, keeping the last well-formed line for each trade."""
    return deduplicate_snapshot(
        decode.normalize(read_repartitioned(spark, data_dir, "snapshot_lines"))
    )


SNAPSHOT_LAST_WINS_SQL = f"SELECT * FROM {sql.SNAPSHOT}"


def input_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which event files pass strict validation and quarantine the lines of failed files."""
    sandbox = Sandbox(spark, data_dir)
    lines = read_repartitioned(spark, data_dir, "trade_lines")
    return gate_files(lines, sandbox.path("ready"), sandbox.path("held"))


INPUT_FILE_GATE_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (bad) AS malformed_count,
        min(line_no) FILTER (bad) AS first_bad_line, NOT bool_or(bad) AS passed
    FROM (
        SELECT file_name, doc IS NULL OR bad_field IS NOT NULL AS bad,
            row_number() OVER (PARTITION BY file_name ORDER BY seq) AS line_no
        FROM {sql.decoded("trade_lines")})
    GROUP BY file_name"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types seen in the feed, including fields outside the schema."""
    return profile_fields(read_repartitioned(spark, data_dir, "trade_lines"))


FEED_SCHEMA_DRIFT_SQL = f"""
    SELECT member.key AS field_name,
        CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_kind,
        count(*) AS line_count, min(run_at) AS first_run_at, max(run_at) AS last_run_at,
        field_name IN {TRADE_FIELDS} AS in_schema
    FROM {sql.decoded("trade_lines")}, json_each(doc) AS member
    GROUP BY field_name, json_kind"""


def decode_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payload is valid UTF-8 and one JSON object, and extract its trade ID."""
    messages = repartition_if_needed(read_table(spark, data_dir, "trade_messages"))
    return decode.with_raw_fields(messages, "body").select(
        "message_id",
        is_valid_utf8(col("body").cast("string")).alias("is_utf8"),
        col("raw").isNotNull().alias("is_object"),
        "raw.trade_id",
    )


DECODE_JSON_PAYLOADS_SQL = f"""
    SELECT message_id, try(decode(body)) IS NOT NULL AS is_utf8, doc IS NOT NULL AS is_object,
        trade_id
    FROM {sql.decoded("trade_messages", "try(decode(body))")}"""


def _read_event_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_lines = decode.with_raw_fields(
        read_repartitioned(spark, data_dir, "trade_lines"), "line_text"
    )
    return parsed_lines.filter(col("raw").isNotNull())


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw and parsed dates; invalid dates parse to null."""
    raw_trade_date = col("raw.trade_date")
    raw_maturity_date = col("raw.maturity_date")
    return _read_event_objects(spark, data_dir).select(
        "seq",
        raw_trade_date.alias("trade_date_text"),
        parse_date(raw_trade_date).alias("trade_date"),
        raw_maturity_date.alias("maturity_date_text"),
        parse_date(raw_maturity_date).alias("maturity_date"),
    )


PARSE_DATES_SQL = f"""
    SELECT seq, doc->>'trade_date' AS trade_date_text, trade_date,
        doc->>'maturity_date' AS maturity_date_text, maturity_date
    FROM {sql.decoded("trade_lines")} WHERE doc IS NOT NULL"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw and parsed ``updated_at``; invalid or non-UTC text parses to null."""
    raw_updated_at = col("raw.updated_at")
    return _read_event_objects(spark, data_dir).select(
        "seq",
        raw_updated_at.alias("updated_at_text"),
        parse_timestamp(raw_updated_at).alias("updated_at"),
    )


PARSE_TIMESTAMPS_SQL = f"""
    SELECT seq, doc->>'updated_at' AS updated_at_text, updated_at
    FROM {sql.decoded("trade_lines")} WHERE doc IS NOT NULL"""
