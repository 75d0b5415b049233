"""Maintenance jobs for the curated trade book and its staging table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from bookwright.functions.rules import status_on
from bookwright.functions.times import resolve_run_date
from bookwright.operators.merge import (
    STAGING_ORDER,
    batch_effects,
    merge_trades,
    filter_effective_changes,
)
from bookwright.operators.reconcile import refresh_status
from bookwright.schema import LONG, STAGING, TRADE_FIELDS, build_schema
from bookwright.sinks.catalog import get_table_dir
from bookwright.sinks.editions import Editions
from bookwright.sinks.replaceable import ReplaceTable, open_book
from bookwright.sinks.tables import AppendTable, open_table

MERGE_LOG = build_schema(
    batch_id=LONG,
    staged_rows=LONG,
    inserted=LONG,
    updated=LONG,
    skipped=LONG,
    book_rows=LONG,
)

# Book metadata key for the last batch_id applied by an incremental merge.
MERGED_THROUGH = "merged_through"


def _high_water_mark_store(spark: SparkSession, staging_table: str) -> Editions:
    """Return the store that preserves the batch_id and seq high-water marks across compactions."""
    return Editions(spark, f"{get_table_dir(spark, staging_table)}/_numbering")


def _read_high_water_marks(spark: SparkSession, staging_table: str) -> dict[str, int]:
    """Return the highest batch_id and seq ever staged."""
    saved_marks = _high_water_mark_store(spark, staging_table).notes
    table_max = spark.table(staging_table).agg(*map(F.max, STAGING_ORDER)).first()
    return {
        name: max(value or 0, saved_marks.get(name, 0))
        for name, value in zip(STAGING_ORDER, table_max)
    }


def stage(valid_df: DataFrame, staging_table: str, run_id: str) -> None:
    """Append a run's valid trades to staging as one batch, numbered after all earlier batches."""
    staging = open_table(valid_df.sparkSession, staging_table, STAGING)
    high_water_marks = _read_high_water_marks(valid_df.sparkSession, staging_table)
    order_columns = {
        "batch_id": lit(high_water_marks["batch_id"] + 1),
        "seq": monotonically_increasing_id() + high_water_marks["seq"] + 1,
    }
    staging.append(valid_df.withColumns(order_columns), run_id)


def merge_into(
    book: ReplaceTable,
    staged_df: DataFrame,
    order_by: Sequence[str] = STAGING_ORDER,
    in_turn: bool = False,
    notes: dict | None = None,
) -> DataFrame:
    """Rewrite ``book`` with :func:`~bookwright.operators.merge.merge_trades`; return its trades."""
    source_df = staged_df.select(
        *order_by, *TRADE_FIELDS, lit(True).alias("was_staged")
    )
    merged_df = merge_trades(book.read(), source_df, order_by, in_turn)
    return book.replace(merged_df, notes).select(*TRADE_FIELDS)


def merge_staging(
    spark: SparkSession, staging_table: str, book_table: str
) -> DataFrame:
    """Upsert all staged trades into the book and return the updated book.

    Fails if the book has a null or duplicate trade_id. A failed merge leaves the book unchanged.
    """
    staged_df = open_table(spark, staging_table, STAGING, create=False).read()
    return merge_into(open_book(spark, book_table), staged_df)


def merge_new_batches(
    spark: SparkSession, staging_table: str, book_table: str, log_table: str
) -> DataFrame:
    """Incrementally merge new batches into the book and return the full merge log.

    The log is written ahead of the merge, keyed by the last merged batch, and determines which
    batches are applied. A run interrupted between the two writes therefore resumes with the same
    batches and creates no duplicate log entries.
    """
    staged_df = (
        open_table(spark, staging_table, STAGING, create=False)
        .read()
        .select(*STAGING.names)
    )
    book = open_book(spark, book_table)
    merge_log = AppendTable(spark, log_table, MERGE_LOG)
    batch_id = col("batch_id")
    max_batch_id = staged_df.agg(F.max(batch_id)).first()[0]
    last_merged_id = book.notes.get(MERGED_THROUGH)
    while max_batch_id is not None and (
        last_merged_id is None or last_merged_id < max_batch_id
    ):
        pending_df = (
            staged_df
            if last_merged_id is None
            else staged_df.filter(batch_id > last_merged_id)
        )
        run_id = "first" if last_merged_id is None else f"after_{last_merged_id}"
        merge_log.append(
            batch_effects(book.read(), pending_df.filter(batch_id <= max_batch_id)),
            run_id,
        )
        last_merged_id = (
            merge_log.read()
            .filter(col("run_id") == run_id)
            .agg(F.max(batch_id))
            .first()[0]
        )
        logged_df = pending_df.filter(batch_id <= last_merged_id)
        merge_into(
            book, logged_df, in_turn=True, notes={MERGED_THROUGH: last_merged_id}
        )
    return merge_log.read().select(*MERGE_LOG.names)


def compact(spark: SparkSession, staging_table: str, book_table: str) -> DataFrame:
    """Compact staging to the rows that would still change the book, and return them.

    Runs are rewritten oldest first, so a row is never dropped while an earlier row with the same
    version could take its place. Merging after an interrupted compaction yields the same book.
    """
    staging = AppendTable(spark, staging_table, STAGING, create=False)
    first_batches = staging.read().groupBy("run_id").agg(F.min("batch_id")).collect()
    run_ids = [run_id for run_id, _ in sorted(first_batches, key=lambda row: row[1])]
    if run_ids:
        book_df = open_book(spark, book_table, create=False).read()
        staged_df = staging.read().filter(col("run_id").isin(run_ids))
        _high_water_mark_store(spark, staging_table).note(
            _read_high_water_marks(spark, staging_table)
        )
        staging.rewrite_runs(filter_effective_changes(book_df, staged_df), run_ids)
    return staging.read().select(*STAGING.names)


def sweep_expired(
    spark: SparkSession, book_table: str, run_date: date | None = None
) -> DataFrame:
    """Refresh each stored trade's status as of ``run_date`` and return the status changes."""
    run_date = resolve_run_date(run_date)
    book = open_book(spark, book_table, create=False)
    original_df = book.read()
    book.replace(refresh_status(original_df, run_date))
    old_status = col("status")
    new_status = status_on(run_date)
    return original_df.filter(~old_status.eqNullSafe(new_status)).select(
        "trade_id",
        "version",
        "maturity_date",
        old_status.alias("old_status"),
        new_status.alias("new_status"),
    )
