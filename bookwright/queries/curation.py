"""Maintenance queries for the curated trade book: merge, compaction and expiry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bookwright.operators import merge
from bookwright.plans import curate
from bookwright.queries import sql_parts as sql
from bookwright.queries.reconciliation import reconcile_trades
from bookwright.queries.sandbox import RUN_DATE, Sandbox
from bookwright.schema import TRADE_FIELDS
from bookwright.sources.dataset import read_table


def _preview(spark: SparkSession, data_dir: str) -> DataFrame:
    book_df = read_table(spark, data_dir, "trade_book")
    return merge.preview_merge(book_df, read_table(spark, data_dir, "trade_staging"))


_ALL_EQUAL = " AND ".join(
    f"s.{name} IS NOT DISTINCT FROM b.{name}" for name in TRADE_FIELDS
)
_PREVIEW = f"""(
    SELECT s.*, b.version AS stored_version, CASE
        WHEN b.trade_id IS NULL THEN 'INSERT'
        WHEN NOT coalesce(s.version >= b.version, false) THEN 'SKIP'
        WHEN {_ALL_EQUAL} THEN 'UNCHANGED' ELSE 'UPDATE' END AS merge_action
    FROM {sql.deduplicate_staging_sql()} s LEFT JOIN trade_book b ON s.trade_id = b.trade_id)"""


def merge_staged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged trades, keeping the latest version of each, and return the updated book."""
    sandbox = Sandbox(spark, data_dir)
    return curate.merge_staging(
        spark, sandbox.view_of("trade_staging"), sandbox.copy_of_book()
    )


MERGE_STAGED_TRADES_SQL = (
    f"SELECT * FROM {sql.merge_book_sql(sql.deduplicate_staging_sql())}"
)


def stage_and_merge(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage the reconciled typed events as a new batch, merge all batches and return the book."""
    sandbox = Sandbox(spark, data_dir)
    staging_table = sandbox.copy_of("trade_staging")
    curate.stage(
        reconcile_trades(spark, data_dir, run_date), staging_table, run_date.isoformat()
    )
    return curate.merge_staging(spark, staging_table, sandbox.copy_of_book())


STAGE_AND_MERGE_SQL = sql.TYPED_RUN + sql.STAGED_AND_MERGED


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action for each staged trade, including those a merge silently skips."""
    return _preview(spark, data_dir).select(
        "trade_id",
        "staged_rows",
        col("seq").alias("staged_seq"),
        col("version").alias("staged_version"),
        "stored_version",
        "merge_action",
    )


MERGE_CHANGE_FEED_SQL = f"""
    SELECT trade_id, staged_rows, seq AS staged_seq, version AS staged_version, stored_version,
        merge_action
    FROM {_PREVIEW}"""


def merge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that would overwrite a stored trade, with the version they replace."""
    is_update = col("merge_action").isin(merge.UPDATE, merge.UNCHANGED)
    return (
        _preview(spark, data_dir)
        .filter(is_update)
        .select(*TRADE_FIELDS, "stored_version")
    )


MERGE_UPDATE_SQL = f"""
    SELECT {sql.FIELDS}, stored_version FROM {_PREVIEW} WHERE version >= stored_version"""


def merge_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that a merge would insert as new trades."""
    is_insert = col("merge_action") == merge.INSERT
    return _preview(spark, data_dir).filter(is_insert).select(*TRADE_FIELDS)


MERGE_INSERT_SQL = f"SELECT {sql.FIELDS} FROM {sql.deduplicate_staging_sql()} ANTI JOIN trade_book USING (trade_id)"


def incremental_merge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batches in order and return per-batch merge metrics."""
    sandbox = Sandbox(spark, data_dir)
    staging_table = sandbox.view_of("trade_staging")
    book_table = sandbox.copy_of_book()
    return curate.merge_new_batches(
        spark, staging_table, book_table, sandbox.table("merge_log")
    )


INCREMENTAL_MERGE_LOG_SQL = """
    WITH RECURSIVE offers AS (
        SELECT trade_id, batch_id, max(version) AS version, count(*) AS staged_rows,
            row_number() OVER (PARTITION BY trade_id ORDER BY batch_id) AS turn
        FROM trade_staging GROUP BY trade_id, batch_id),
    turns AS (
        SELECT o.trade_id, 0 AS turn, b.trade_id IS NOT NULL AS in_book, b.version, 'none' AS effect
        FROM offers o LEFT JOIN trade_book b ON o.trade_id = b.trade_id WHERE o.turn = 1
        UNION ALL
        SELECT o.trade_id, o.turn, true,
            CASE WHEN NOT t.in_book OR o.version >= t.version THEN o.version ELSE t.version END,
            CASE WHEN NOT t.in_book THEN 'insert' WHEN o.version >= t.version THEN 'update'
                ELSE 'skip' END
        FROM turns t JOIN offers o ON o.trade_id = t.trade_id AND o.turn = t.turn + 1)
    SELECT batch_id, sum(staged_rows)::BIGINT AS staged_rows,
        count(*) FILTER (effect = 'insert') AS inserted,
        count(*) FILTER (effect = 'update') AS updated,
        count(*) FILTER (effect = 'skip') AS skipped,
        (SELECT count(*) FROM trade_book) + sum(inserted) OVER (ORDER BY batch_id)::BIGINT
            AS book_rows
    FROM offers JOIN turns USING (trade_id, turn) GROUP BY batch_id"""


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact staging to the rows that would still change the book, and return them."""
    sandbox = Sandbox(spark, data_dir)
    return curate.compact(
        spark, sandbox.copy_of("trade_staging"), sandbox.copy_of_book()
    )


COMPACT_STAGING_SQL = f"""
    SELECT seq, batch_id, {sql.FIELDS} FROM {_PREVIEW} WHERE merge_action IN ('INSERT', 'UPDATE')"""


def expiry_sweep(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh trade statuses as of ``run_date`` and return the trades that changed."""
    return curate.sweep_expired(
        spark, Sandbox(spark, data_dir).copy_of_book(), run_date
    )


EXPIRY_SWEEP_SQL = f"""
    SELECT trade_id, version, maturity_date, status AS old_status,
        CASE WHEN {sql.is_live()} THEN 'VALID' ELSE 'EXPIRED' END AS new_status
    FROM trade_book WHERE status IS DISTINCT FROM new_status"""
