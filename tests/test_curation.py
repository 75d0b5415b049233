"""Tests for merge, compaction, expiry and catch-up jobs, including partial failure recovery."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from bookwright.operators.merge import InvalidBookError
from bookwright.plans import curate
from bookwright.plans.catch_up import catch_up
from bookwright.queries import curation, reconciliation
from bookwright.queries import sql_parts as sql
from bookwright.queries.sandbox import Sandbox
from bookwright.schema import BOOK, STAGING, TRADE
from bookwright.sinks.catalog import register_table
from bookwright.sinks.replaceable import ReplaceTable
from bookwright.sinks.tables import AppendTable
from bookwright.sources.dataset import read_table
from tests.builders import NOON, TODAY, YESTERDAY, frame, trade, write_parquet
from tests.compare import assert_same_rows, run_sql


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_before_book_is_written(monkeypatch):
    def run_with_failure(job, *args, **kwargs) -> None:
        def fail_replace(*_args):
            raise SimulatedJobFailure

        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(ReplaceTable, "replace", fail_replace)
            job(*args, **kwargs)

    return run_with_failure


def test_merge_creates_book_and_is_idempotent(spark, database):
    staging_table = f"{database}.staging"
    book_table = f"{database}.book"
    batches = [
        [trade("A", 3), trade("B", None)],
        [trade("A", 3, price=2.0)],
        [trade("A", 2)],
    ]
    for run_id, rows in zip("cba", batches, strict=True):
        curate.stage(frame(spark, rows), staging_table, run_id)
    for _ in range(2):
        curate.merge_staging(spark, staging_table, book_table)
        assert_same_rows(
            spark.table(book_table), [trade("A", 3, price=2.0), trade("B", None)]
        )


def test_merge_raises_on_missing_staging_table(spark, database):
    with pytest.raises(ValueError, match="no table"):
        curate.merge_staging(spark, f"{database}.misspelt", f"{database}.book")


@pytest.mark.parametrize(
    ("second_id", "complaint"), [("A", "repeats trade_id A"), (None, "null")]
)
def test_merge_rejects_invalid_book_without_modifying_it(
    spark, database, tmp_path, second_id, complaint
):
    staging_table = f"{database}.staging"
    book_table = f"{database}.book"
    rows = [trade("A"), trade(second_id)]
    register_table(
        spark, book_table, TRADE, write_parquet(tmp_path / "book.parquet", rows, TRADE)
    )
    curate.stage(frame(spark, [trade("Z")]), staging_table, "only")
    with pytest.raises(InvalidBookError, match=complaint):
        curate.merge_staging(spark, staging_table, book_table)
    assert_same_rows(spark.table(book_table), rows)


def test_incremental_merge_resumes_from_first_unmerged_batch(
    spark, awkward_dir, stop_before_book_is_written
):
    sandbox = Sandbox(spark, awkward_dir)
    staging = AppendTable(spark, sandbox.table("staging"), STAGING)
    tables = (staging.name, sandbox.copy_of_book(), sandbox.table("log"))
    staging_df = read_table(spark, awkward_dir, "trade_staging")
    batch_id = col("batch_id")

    staging.append(staging_df.filter(batch_id <= 0), "early")
    stop_before_book_is_written(curate.merge_new_batches, spark, *tables)
    staging.append(staging_df.filter(batch_id > 0), "late")
    for _ in range(2):
        log_df = curate.merge_new_batches(spark, *tables)
        assert_same_rows(
            log_df, run_sql(curation.INCREMENTAL_MERGE_LOG_SQL, awkward_dir)
        )

    expected_book = {
        row["trade_id"]: row for row in run_sql("FROM trade_book", awkward_dir)
    }
    latest_per_batch_sql = f"""
        SELECT {sql.FIELDS} FROM trade_staging
        QUALIFY row_number() OVER (
            PARTITION BY batch_id, trade_id ORDER BY version DESC NULLS LAST, seq DESC) = 1
        ORDER BY batch_id"""
    for row in run_sql(latest_per_batch_sql, awkward_dir):
        existing = expected_book.setdefault(row["trade_id"], row)
        if (
            None not in (row["version"], existing["version"])
            and row["version"] >= existing["version"]
        ):
            expected_book[row["trade_id"]] = row
    assert_same_rows(spark.table(tables[1]), expected_book.values())


def test_incremental_merge_does_not_update_trade_inserted_with_null_version(
    spark, database
):
    tables = [f"{database}.{role}" for role in ("staging", "book", "log")]
    rows = [trade("A", None, batch_id=1, seq=1), trade("A", 5, batch_id=2, seq=2)]
    AppendTable(spark, tables[0], STAGING).append(frame(spark, rows, STAGING), "both")
    log_df = curate.merge_new_batches(spark, *tables)
    assert sorted((row.inserted, row.skipped) for row in log_df.collect()) == [
        (0, 1),
        (1, 0),
    ]
    assert_same_rows(spark.table(tables[1]), [trade("A", None)])


def test_interrupted_compaction_does_not_change_merge_result(
    spark, database, monkeypatch
):
    staging_table = f"{database}.staging"
    book_table = f"{database}.book"
    ReplaceTable(spark, book_table, BOOK).replace(frame(spark, [trade("A", price=2.0)]))
    curate.stage(frame(spark, [trade("A", price=1.0)]), staging_table, "z older")
    curate.stage(
        frame(spark, [trade("A", price=2.0), trade("B")]), staging_table, "a newer"
    )
    original_sql, location_updates = spark.sql, []

    def fail_on_second_location_update(statement: str):
        location_updates.extend([statement] if "SET LOCATION" in statement else [])
        if len(location_updates) == 2:
            raise SimulatedJobFailure
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(spark, "sql", fail_on_second_location_update)
        curate.compact(spark, staging_table, book_table)
    merged_df = curate.merge_staging(spark, staging_table, book_table)
    assert_same_rows(merged_df, [trade("A", price=2.0), trade("B")])
    assert curate.compact(spark, staging_table, book_table).isEmpty()


def test_compaction_preserves_rows_with_special_characters_in_run_id(spark, database):
    staging_table = f"{database}.staging"
    book_table = f"{database}.book"
    ReplaceTable(spark, book_table, BOOK)
    curate.stage(
        frame(spark, [trade("A")]), staging_table, "hourly 2026-05-02T09:00+00:00 100%"
    )
    assert_same_rows(
        curate.compact(spark, staging_table, book_table).select(*TRADE.names),
        [trade("A")],
    )


def test_batch_staged_after_compaction_is_merged(spark, database):
    staging_table, book_table, log_table = (
        f"{database}.{role}" for role in ("staging", "book", "log")
    )
    for version in (1, 2):
        curate.stage(
            frame(spark, [trade("A", version)]), staging_table, f"run {version}"
        )
        curate.merge_new_batches(spark, staging_table, book_table, log_table)
        assert_same_rows(spark.table(book_table), [trade("A", version)])
        assert curate.compact(spark, staging_table, book_table).isEmpty()


def test_expiry_sweep_updates_only_status_and_is_idempotent(spark, database):
    book_table = f"{database}.book"
    rows = [
        trade("A", maturity_date=YESTERDAY),
        trade("B", maturity_date=TODAY, status=None),
    ]
    ReplaceTable(spark, book_table, BOOK).replace(frame(spark, [*rows, trade("C")]))
    assert curate.sweep_expired(spark, book_table, TODAY).count() == 2
    assert curate.sweep_expired(spark, book_table, TODAY).isEmpty()
    expected = [
        rows[0] | {"status": "EXPIRED"},
        rows[1] | {"status": "VALID"},
        trade("C"),
    ]
    assert_same_rows(spark.table(book_table), expected)


def test_incremental_catch_up_matches_full_backfill(
    spark, awkward_dir, stop_before_book_is_written
):
    sandbox = Sandbox(spark, awkward_dir)
    events_df = read_table(spark, awkward_dir, "trade_events")
    tables = (sandbox.copy_of_book(), sandbox.table("audit"))

    catch_up(events_df, *tables, through=date(2026, 4, 26), clock=NOON)
    stop_before_book_is_written(
        catch_up, events_df, *tables, through=YESTERDAY, clock=NOON
    )
    for _ in range(2):
        book_df = catch_up(events_df, *tables, clock=NOON)
    assert_same_rows(
        book_df, run_sql(reconciliation.CATCH_UP_DAILY_RUNS_SQL, awkward_dir)
    )
    rejections_sql = f"""{sql.DAILY_RUNS}
        SELECT run_date::VARCHAR AS run_id, reason, {sql.FIELDS}
        FROM classified WHERE reason IS NOT NULL"""
    audit_df = spark.table(tables[1]).select("run_id", "reason", "payload.*")
    assert_same_rows(audit_df, run_sql(rejections_sql, awkward_dir))
