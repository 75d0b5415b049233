"""Batch job that reconciles event files with a snapshot and writes valid and rejected trades."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from bookwright.functions.times import (
    DAY,
    as_utc,
    from_micros,
    midnight,
    resolve_run_date,
    utc_date,
)
from bookwright.operators.reconcile import (
    Reconciliation,
    audit_records,
    tag_records,
    valid_rows,
)
from bookwright.plans.curate import merge_staging, stage
from bookwright.plans.intake import LineCounts, take_in
from bookwright.schema import AUDIT, BOOK
from bookwright.session import cached
from bookwright.sinks.folders import OutputFolder
from bookwright.sinks.outputs import Outputs
from bookwright.sinks.tables import open_table
from bookwright.sources.lines import fingerprint_files, read_lines


@dataclass(frozen=True)
class BatchRun:
    """Configuration for a single batch run.

    Attributes:
        input_path: JSON Lines event files, read in natural sort order of their paths. If events
            tie, the later line takes precedence.
        snapshot_path: JSON Lines files of stored trades. If omitted, trades have no prior state.
        quarantine_folder: Destination for malformed lines. If omitted, any such line fails the run.
        run_date: The date used for maturity checks. Defaults to today in UTC.
        clock: The timestamp recorded on rejections. Defaults to the current time.
        run_id: Idempotency key that prevents duplicate table appends on retry. By default, it is
            derived from the run date and the names, sizes and timestamps of the input files.
        whole_book: Whether the valid output also includes stored trades without events, with
            expiry applied. The output can then serve as the next run's snapshot.
    """

    input_path: str
    snapshot_path: str | None = None
    quarantine_folder: str | None = None
    run_date: date | None = None
    clock: datetime | None = None
    run_id: str | None = None
    whole_book: bool = False

    def __post_init__(self) -> None:
        if not self.input_path:
            raise ValueError("A batch run needs an input path.")


@dataclass(frozen=True)
class _Results:
    valid: DataFrame
    audit: DataFrame
    run_date: date
    counts: LineCounts


def _run_id(spark: SparkSession, run: BatchRun, run_date: date) -> str:
    paths = filter(None, (run.input_path, run.snapshot_path))
    return run.run_id or f"{run_date}-{fingerprint_files(spark, *paths)}"


@contextmanager
def _reconcile_lines(
    events: DataFrame,
    snapshot: DataFrame | None,
    run_date: date,
    clock: datetime,
    quarantine_folder: str | None,
    whole_book: bool = False,
) -> Iterator[_Results]:
    """Reconcile lines with one parse and one shuffle, caching the result for reuse across sinks."""
    with take_in(events, snapshot, strict=not quarantine_folder) as parsed:
        if quarantine_folder:
            quarantine = OutputFolder(events.sparkSession, quarantine_folder, "parquet")
            quarantine.replace(parsed.malformed)
        records = tag_records(parsed.events, parsed.stored(whole_book))
        reconciliation = Reconciliation(
            records, run_date, event_count=parsed.counts.events
        )
        with cached(reconciliation.routed(whole_book).drop("seq")) as routed:
            audit = audit_records(routed, clock)
            yield _Results(valid_rows(routed), audit, run_date, parsed.counts)


def _reconcile_files(
    spark: SparkSession, run: BatchRun
) -> AbstractContextManager[_Results]:
    return _reconcile_lines(
        read_lines(spark, run.input_path),
        read_lines(spark, run.snapshot_path) if run.snapshot_path else None,
        resolve_run_date(run.run_date),
        as_utc(run.clock),
        run.quarantine_folder,
        run.whole_book,
    )


def _append(
    spark: SparkSession, results: _Results, outputs: Outputs, run_id: str
) -> None:
    if outputs.rejected_table:
        open_table(spark, outputs.rejected_table, AUDIT).append(results.audit, run_id)
    if outputs.valid_table:
        open_table(spark, outputs.valid_table, BOOK).append(results.valid, run_id)


def run_batch(spark: SparkSession, run: BatchRun, outputs: Outputs) -> LineCounts:
    """Reconcile the run's files, overwrite output folders and append idempotently to tables."""
    with _reconcile_files(spark, run) as results:
        if outputs.rejected_folder:
            OutputFolder(spark, outputs.rejected_folder).replace(results.audit)
        if outputs.rejected_table or outputs.valid_table:
            _append(spark, results, outputs, _run_id(spark, run, results.run_date))
        # Write this folder last, because a retry may read it as its snapshot.
        if outputs.valid_folder:
            OutputFolder(spark, outputs.valid_folder).replace(results.valid)
        return results.counts


def append_daily_runs(
    lines: DataFrame,
    snapshot_lines: DataFrame | None,
    *,
    valid_table: str,
    audit_table: str,
    quarantine_folder: str,
) -> None:
    """Reconcile ``lines`` for each UTC day of ``run_at`` and append to the valid and audit tables.

    Each day starts from the snapshot and uses its latest ``run_at`` as the audit timestamp. A day
    is appended only once per table, so days can be retried in any order. Pass only complete days.
    """
    outputs = Outputs(valid_table=valid_table, rejected_table=audit_table)
    day = utc_date("run_at")
    for run_date, max_ts in sorted(
        lines.groupBy(day).agg(F.max(unix_micros("run_at"))).collect()
    ):
        start = midnight(run_date)
        run_at = col("run_at")
        events = lines.filter((run_at >= start) & (run_at < start + DAY)).select(
            "seq", "line_text"
        )
        clock = from_micros(max_ts)
        quarantine = f"{quarantine_folder}/day={run_date}"
        with _reconcile_lines(
            events, snapshot_lines, run_date, clock, quarantine
        ) as results:
            _append(lines.sparkSession, results, outputs, run_date.isoformat())


def run_and_merge(
    spark: SparkSession,
    run: BatchRun,
    *,
    staging_table: str,
    audit_table: str,
    book_table: str,
) -> DataFrame:
    """Run the production pipeline (reconcile, audit, stage, merge) and return the merged book.

    Every step is idempotent, so the pipeline can safely be rerun after a failure.
    """
    with _reconcile_files(spark, run) as results:
        run_id = _run_id(spark, run, results.run_date)
        open_table(spark, audit_table, AUDIT).append(results.audit, run_id)
        stage(results.valid, staging_table, run_id)
    return merge_staging(spark, staging_table, book_table)
