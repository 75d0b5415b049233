"""Trade and run history queries for compliance and control reporting."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from bookwright.queries import sql_parts as sql
from bookwright.queries.sandbox import RUN_DATE, Sandbox, load_events_and_book
from bookwright.reports import amendments, decisions
from bookwright.schema import TERM_FIELDS
from bookwright.sinks.replaceable import ReplaceTable

AS_OF = datetime(2026, 4, 27, 12, tzinfo=UTC)


def trade_version_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build an SCD Type 2 table of every accepted trade state and its validity period."""
    history = amendments.version_history(
        *load_events_and_book(spark, data_dir), run_date
    )
    table = ReplaceTable(
        spark, Sandbox(spark, data_dir).table("history"), history.schema
    )
    return table.replace(history)


TRADE_VERSION_HISTORY_SQL = f"""{sql.TYPED_RUN}
    SELECT seq, trade_id, version, {", ".join(TERM_FIELDS)}, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY trade_id ORDER BY event_no) AS valid_to,
        valid_to IS NULL AS is_current
    FROM states WHERE is_event"""


def book_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Reconstruct the book as of ``moment``, using only the events received by then."""
    return amendments.get_book_as_of(*load_events_and_book(spark, data_dir), moment)


_KNOWN_BY_THEN = f"(FROM trade_events WHERE received_at <= TIMESTAMPTZ '{AS_OF}')"
_DAY_THEN = f"DATE '{AS_OF.date()}'"
BOOK_AS_OF_SQL = f"""{sql.reconcile_sql(_KNOWN_BY_THEN, day=_DAY_THEN)}
    SELECT {sql.trade_fields_as_of(_DAY_THEN)}, seq AS source_seq FROM latest"""


def amendment_field_changes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the field-level changes made by each accepted amendment."""
    return amendments.get_field_changes(
        *load_events_and_book(spark, data_dir), run_date
    )


def _field_change_sql(name: str) -> str:
    suffix, sql_type = (
        ("number", "DOUBLE") if name in ("quantity", "price") else ("text", "VARCHAR")
    )
    return f"""
    SELECT seq, trade_id, version, '{name}' AS field_name,
        replaced.{name}::{sql_type} AS old_{suffix}, {name}::{sql_type} AS new_{suffix}
    FROM amendments WHERE replaced.{name} IS DISTINCT FROM {name}"""


AMENDMENT_FIELD_CHANGES_SQL = f"""{sql.TYPED_RUN},
    amendments AS (
        SELECT *, lag(states) OVER (PARTITION BY trade_id ORDER BY event_no) AS replaced
        FROM states QUALIFY replaced IS NOT NULL)
    {" UNION ALL BY NAME ".join(map(_field_change_sql, TERM_FIELDS))}"""


def stale_replacements(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find stored trades that a run overwrites with an older event of the same version."""
    return amendments.find_stale_overwrites(
        *load_events_and_book(spark, data_dir), run_date
    )


STALE_REPLACEMENTS_SQL = f"""{sql.TYPED_RUN}
    SELECT trade_id, version, e.seq AS event_seq, b.updated_at AS stored_updated_at,
        e.updated_at AS event_updated_at, b.price AS stored_price, e.price AS event_price
    FROM latest e JOIN trade_book b USING (trade_id, version)
    WHERE e.is_event AND e.updated_at < b.updated_at"""


def revived_trades(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find matured trades reactivated by an amendment."""
    return amendments.find_reactivated_trades(
        *load_events_and_book(spark, data_dir), run_date
    )


REVIVED_TRADES_SQL = f"""{sql.TYPED_RUN},
    revivers AS (
        SELECT trade_id, arg_min(seq, event_no) AS revived_by_seq
        FROM states WHERE is_event GROUP BY trade_id)
    SELECT trade_id, revived_by_seq, b.version AS stored_version,
        b.maturity_date AS stored_maturity_date, e.version AS new_version,
        e.maturity_date AS new_maturity_date,
        (e.maturity_date - b.maturity_date)::INTEGER AS days_extended
    FROM revivers JOIN latest e USING (trade_id) JOIN trade_book b USING (trade_id)
    WHERE b.maturity_date < {sql.RUN_DATE_SQL}"""


def ordering_rule_impact(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare lower-version rejection counts under event-time ordering and version ordering."""
    return decisions.compute_ordering_impact(
        *load_events_and_book(spark, data_dir), run_date
    )


_TOO_LOW_PER_TRADE = f"""
    SELECT trade_id, count(*) AS event_count, {sql.REJECTION_COUNTS}
    FROM classified GROUP BY trade_id"""
ORDERING_RULE_IMPACT_SQL = f"""
    SELECT trade_id, t.event_count, t.lower_version AS time_order_rejections,
        v.lower_version AS version_order_rejections
    FROM ({sql.TYPED_RUN} {_TOO_LOW_PER_TRADE}) t
    JOIN ({sql.reconcile_sql(order="version, updated_at, seq")} {_TOO_LOW_PER_TRADE}) v
        USING (trade_id)
    WHERE t.lower_version > 0"""


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by outcome for each consecutive daily run, to verify that none were lost."""
    return decisions.control_totals(*load_events_and_book(spark, data_dir))


DAILY_CONTROL_TOTALS_SQL = f"""{sql.DAILY_RUNS},
    receipts AS (
        SELECT {sql.utc_date("received_at")} AS run_date, count(*) AS received,
            count(*) FILTER (NOT ({sql.IS_COMPLETE_SQL})) AS skipped
        FROM trade_events GROUP BY run_date),
    openers AS (
        SELECT seq, true AS opens FROM states
        QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY event_no) = 1)
    SELECT run_date, received, skipped, {sql.REJECTION_COUNTS}, count(opens) AS inserted,
        count(*) FILTER (reason IS NULL AND version = current_version) AS replaced,
        count(seq) - count(reason) - inserted - replaced AS upgraded,
        (SELECT count(*) FROM trade_book) + sum(inserted) OVER (ORDER BY run_date)::BIGINT
            AS book_rows
    FROM receipts LEFT JOIN classified USING (run_date) LEFT JOIN openers USING (seq)
    GROUP BY run_date, received, skipped"""


def counterparty_rejection_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank counterparties by rejected event count, with a breakdown by reason."""
    return decisions.counterparty_scorecard(
        *load_events_and_book(spark, data_dir), run_date
    )


COUNTERPARTY_REJECTION_SCORECARD_SQL = f"""{sql.TYPED_RUN}
    SELECT counterparty, count(*) AS event_count, {sql.REJECTION_COUNTS},
        count(reason) / count(*) AS rejection_rate,
        rank() OVER (ORDER BY count(reason) DESC) AS rejection_rank
    FROM classified GROUP BY counterparty"""


def rejection_resolution_times(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the time from each rejected event to the trade's next accepted event, if any."""
    return decisions.resolution_times(*load_events_and_book(spark, data_dir), run_date)


REJECTION_RESOLUTION_TIMES_SQL = f"""{sql.TYPED_RUN}
    SELECT r.seq, r.trade_id, r.reason, a.seq AS resolved_by_seq, a.version AS resolved_version,
        {sql.seconds("r.updated_at", "a.updated_at")} AS seconds_to_resolve
    FROM classified r ASOF LEFT JOIN states a ON r.trade_id = a.trade_id AND r.event_no < a.event_no
    WHERE r.reason IS NOT NULL"""
