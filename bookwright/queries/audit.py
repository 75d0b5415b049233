"""Reports on the rejection audit table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookwright.queries import sql_parts as sql
from bookwright.queries.sandbox import RUN_DATE
from bookwright.reports import audit
from bookwright.sources.dataset import read_table


def rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by day and reason, with rolling seven-day totals."""
    return audit.compute_daily_trend(read_table(spark, data_dir, "rejection_log"))


REJECTION_TREND_SQL = f"""
    WITH dated AS (
        SELECT trade_id, reason, {sql.utc_date("rejected_at")} AS rejected_on FROM rejection_log)
    SELECT d.rejected_on, d.reason,
        count(*) FILTER (r.rejected_on = d.rejected_on) AS rejections,
        count(DISTINCT trade_id) FILTER (r.rejected_on = d.rejected_on) AS trades,
        count(*) AS rejections_7d, count(DISTINCT trade_id) AS trades_7d
    FROM (SELECT DISTINCT rejected_on, reason FROM dated) d
    JOIN dated r ON r.reason IS NOT DISTINCT FROM d.reason
        AND r.rejected_on BETWEEN d.rejected_on - 6 AND d.rejected_on
    GROUP BY d.rejected_on, d.reason"""


def rejection_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of rejections for the same trade, which indicate a producer in a retry loop."""
    return audit.find_retry_bursts(read_table(spark, data_dir, "rejection_log"))


REJECTION_BURSTS_SQL = f"""
    SELECT trade_id, min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at,
        count(*) AS rejections, count(*) FILTER (reason = 'LOWER_VERSION') AS lower_version,
        count(DISTINCT version) AS version_count
    FROM {sql.with_session_number("rejection_log", "trade_id", "rejected_at", 3600)}
    GROUP BY trade_id, session_no HAVING count(*) >= 3"""


def audit_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audit records that are incomplete or inconsistent with their payloads."""
    return audit.check_audit_integrity(read_table(spark, data_dir, "rejection_log"))


AUDIT_INTEGRITY_CHECK_SQL = f"""
    SELECT trade_id, finding, count(*) AS record_count, max(rejected_at) AS last_rejected_at
    FROM (
        SELECT trade_id, rejected_at, unnest([
            if(rejected_at IS NULL, 'NO_TIME', NULL),
            if(reason IN ('LOWER_VERSION', 'INVALID_MATURITY_DATE'), NULL, 'UNKNOWN_REASON'),
            if(payload IS NULL, 'NO_PAYLOAD', NULL),
            if(payload IS NOT NULL AND payload.trade_id IS DISTINCT FROM trade_id,
                'KEY_MISMATCH', NULL),
            if(payload IS NOT NULL AND payload.version IS DISTINCT FROM version,
                'VERSION_MISMATCH', NULL),
            if(reason = 'INVALID_MATURITY_DATE'
                AND payload.maturity_date >= {sql.utc_date("rejected_at")}, 'NOT_MATURED', NULL)
        ]) AS finding FROM rejection_log)
    WHERE finding IS NOT NULL GROUP BY trade_id, finding"""


def replay_rejections(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report whether the current book would accept each rejected payload if resubmitted."""
    audit_df = read_table(spark, data_dir, "rejection_log")
    return audit.simulate_resubmissions(
        audit_df, read_table(spark, data_dir, "trade_book"), run_date
    )


REPLAY_REJECTIONS_SQL = f"""
    SELECT p.*, b.version AS stored_version,
        CASE WHEN p.maturity_date < {sql.RUN_DATE_SQL} THEN 'INVALID_MATURITY_DATE'
            WHEN p.version < b.version THEN 'LOWER_VERSION' ELSE 'ACCEPTED' END AS outcome
    FROM (
        SELECT trade_id, version, maturity_date, updated_at, count(*) AS times_logged
        FROM (SELECT payload.* FROM rejection_log) WHERE {sql.IS_COMPLETE_SQL} GROUP BY ALL) p
    LEFT JOIN trade_book b USING (trade_id)"""


def audit_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 25 rejections per month and reason for manual review."""
    return audit.sample_rejections(read_table(spark, data_dir, "rejection_log"))
