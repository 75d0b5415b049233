"""Reconcile each five-minute window independently against the initial snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from bookwright.functions.rules import rejection_reason
from bookwright.functions.times import resolve_run_date, floor_to_window
from bookwright.operators import decode
from bookwright.operators.latest import greatest_per_key
from bookwright.operators.reconcile import (
    Reconciliation,
    audit_records,
    replicate_stored_per_run,
    tag_records,
    valid_rows,
)
from bookwright.operators.skew import prune_to_keys
from bookwright.operators.sliced_window import max_before, max_overall
from bookwright.plans.curate import merge_into
from bookwright.schema import (
    AUDIT,
    BOOK,
    LONG,
    STRING,
    TIMESTAMP,
    TRADE_FIELDS,
    build_schema,
)
from bookwright.session import cached, create_empty_df
from bookwright.sinks.catalog import create_view, describe_table
from bookwright.sinks.folders import OutputFolder
from bookwright.sinks.outputs import Outputs
from bookwright.sinks.replaceable import ReplaceTable, open_book
from bookwright.sinks.tables import AppendTable, UnpartitionedTable, open_table
from bookwright.streaming.inbox import MicroBatch
from bookwright.streaming.stream import Step, Stream

WINDOW_KEY = ["window_start", "trade_id"]
ORDER_IN_WINDOW = ("updated_at", "version", "message_id", "arrived_at")

WINDOW_VALID = build_schema(BOOK, window_start=TIMESTAMP, batch_id=LONG)
WINDOW_AUDIT = build_schema(AUDIT, window_start=TIMESTAMP, message_id=LONG)


def _open_valid_table(
    spark: SparkSession, name: str, create: bool = True
) -> AppendTable | UnpartitionedTable:
    """Open the sink for valid rows: ``name`` if it is a table, else the table backing that view."""
    if "Location" in describe_table(spark, name):
        return open_table(spark, name, WINDOW_VALID)
    revisions = AppendTable(spark, f"{name}_revisions", WINDOW_VALID, create=create)
    latest_rows_sql = f"""
        SELECT last.* FROM (
            SELECT max_by(struct({", ".join(WINDOW_VALID.names)}), batch_id) AS last
            FROM {revisions.name} GROUP BY {", ".join(WINDOW_KEY)})"""
    create_view(spark, name, latest_rows_sql)
    return revisions


def _load_initial_snapshot(
    stream: Stream, lines: DataFrame, run_date: date | None
) -> ReplaceTable:
    """Return the snapshot from the first run: each trade's last line, plus all malformed lines."""
    decoded = decode.keep_malformed_text(
        decode.decode_trades(decode.drop_blank_lines(lines))
    )
    snapshot_table = ReplaceTable(
        stream.spark, stream.table_name("snapshot"), decoded.schema
    )
    if "run_date" not in snapshot_table.notes:
        # Give each malformed line a unique key, so one pass keeps them and deduplicates the rest.
        keyed_lines = decoded.withColumn(
            "fault", when(col("problem").isNotNull(), col("seq"))
        )
        latest_lines = greatest_per_key(keyed_lines, ["trade_id", "fault"], ["seq"])
        snapshot_table.replace(
            latest_lines, {"run_date": resolve_run_date(run_date).isoformat()}
        )
    return snapshot_table


class WindowReconciler(Step):
    """Writes each window's current row per trade, and its rejections, to ``outputs``.

    The snapshot and the run date are fixed on the first run and stored in ``<name>_snapshot``,
    along with any malformed snapshot lines. Windows are independent; to maintain a book across
    windows, use :class:`~bookwright.streaming.book.LiveBook`.

    If a window's messages span several batches, later batches write only the changes. More
    messages can only raise the required version, so a rejection is final and is written once. A
    valid row can be superseded by a later batch, so the valid table is a view of the latest rows
    in ``<table>_revisions``. An output folder or a pre-existing table receives every revision;
    set the stream's ``allowed_delay`` to emit only one.
    """

    def __init__(
        self,
        stream: Stream,
        outputs: Outputs,
        snapshot_lines: DataFrame | None = None,
        run_date: date | None = None,
    ):
        self._spark = stream.spark
        self._name = stream.name
        self._outputs = outputs
        valid_name = outputs.valid_table
        audit_name = outputs.rejected_table
        self._valid_table = (
            _open_valid_table(self._spark, valid_name) if valid_name else None
        )
        self._audit_table = (
            open_table(self._spark, audit_name, WINDOW_AUDIT) if audit_name else None
        )
        if snapshot_lines is None:
            snapshot_lines = create_empty_df(
                self._spark, build_schema(seq=LONG, line_text=STRING)
            )
        snapshot_table = _load_initial_snapshot(stream, snapshot_lines, run_date)
        self._snapshot = decode.filter_well_formed(
            self._spark.table(snapshot_table.name)
        ).select(*TRADE_FIELDS)
        self._run_date = date.fromisoformat(snapshot_table.notes["run_date"])

    def _affected_windows(self, batch: MicroBatch) -> Reconciliation:
        """Reconcile the batch's (window, trade) keys, including events from earlier batches."""
        new_events = batch.events
        batch_size = batch.progress.deliveries
        first_window = floor_to_window(batch.progress.earliest)
        batches = batch.back_to(first_window)
        events = new_events
        if len(batches) > 1:
            prior_events = batch.inbox.events(batches[1:]).filter(
                col("arrived_at") >= first_window
            )
            events = new_events.unionByName(
                prune_to_keys(prior_events, new_events, WINDOW_KEY, batch_size)
            )
        stored_trades = prune_to_keys(
            self._snapshot, new_events, ["trade_id"], batch_size
        )
        return Reconciliation(
            tag_records(
                events,
                replicate_stored_per_run(new_events, stored_trades, "window_start"),
            ),
            self._run_date,
            WINDOW_KEY,
            ORDER_IN_WINDOW,
            event_count=sum(progress.deliveries for progress in batches),
        )

    def _changes(self, batch: MicroBatch) -> DataFrame:
        """Return the routed records that earlier batches have not already written."""
        reconciliation = self._affected_windows(batch)
        is_new = col("batch_id").eqNullSafe(batch.id)
        routed = reconciliation.routed(
            former_version=max_before(
                when(reconciliation.eligible & ~is_new, col("version"))
            ),
            reported_before=max_overall(col("is_event") & ~is_new),
        )
        was_accepted = rejection_reason(
            ~reconciliation.eligible, col("former_version")
        ).isNull()
        is_newly_rejected = col("reason").isNotNull() & was_accepted
        changes = routed.filter(is_new | is_newly_rejected | ~col("reported_before"))
        return changes.withColumn("batch_id", lit(batch.id))

    def _deliver(
        self,
        df: DataFrame,
        table: AppendTable | UnpartitionedTable | None,
        folder: str | None,
        batch_id: int,
    ) -> None:
        # Include the stream name so that a job started from scratch can reuse the same outputs.
        run_id = f"{self._name}-{batch_id}"
        if table:
            table.append(df, run_id)
        if folder:
            OutputFolder(self._spark, folder).replace_part(df, "run_id", run_id)

    def on_batch(self, batch: MicroBatch) -> None:
        with cached(self._changes(batch)) as changes:
            audit_df = audit_records(changes, batch.clock, "window_start", "message_id")
            self._deliver(
                audit_df, self._audit_table, self._outputs.rejected_folder, batch.id
            )
            valid_df = valid_rows(changes, "window_start", "batch_id")
            self._deliver(
                valid_df, self._valid_table, self._outputs.valid_folder, batch.id
            )


def merge_windows(
    spark: SparkSession, staging_table: str, book_table: str
) -> DataFrame:
    """Merge a stream's staged valid rows into the book, breaking version ties by latest window."""
    _open_valid_table(spark, staging_table, create=False)
    staged_df = spark.table(staging_table)
    return merge_into(
        open_book(spark, book_table), staged_df, ("window_start", "batch_id")
    )
