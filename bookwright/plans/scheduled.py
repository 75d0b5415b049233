"""Reconcile scheduled runs independently against a shared snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from bookwright.functions.rules import rejection_counts
from bookwright.functions.times import as_utc, utc_date
from bookwright.operators.reconcile import (
    Reconciliation,
    audit_records,
    replicate_stored_per_run,
    tag_records,
    valid_rows,
)
from bookwright.plans.intake import take_in
from bookwright.schema import AUDIT, TRADE
from bookwright.session import cached
from bookwright.sinks.folders import OutputFolder
from bookwright.sources import lines
from bookwright.sources.lines import RUN_COLUMN


def run_scheduled(
    spark: SparkSession,
    input_folder: str,
    *,
    valid_folder: str,
    rejected_folder: str,
    snapshot_path: str | None = None,
    quarantine_folder: str | None = None,
    runs: list[datetime] | None = None,
    clock: datetime | None = None,
) -> None:
    """Process the given ``runs``, defaulting to all runs with a subfolder in ``input_folder``.

    Each run uses its scheduled date and overwrites only its own output partitions. Regardless of
    the number of runs, the snapshot is read once and all events go through a single shuffle.
    """
    runs = lines.list_scheduled_runs(spark, input_folder) if runs is None else runs
    if not runs:
        return
    labels = [lines.format_run_label(run_at) for run_at in runs]
    event_lines = lines.read_run_lines(spark, input_folder, runs)
    snapshot_lines = lines.read_lines(spark, snapshot_path) if snapshot_path else None
    with take_in(
        event_lines, snapshot_lines, strict=not quarantine_folder
    ) as decoded_input:
        if quarantine_folder:
            quarantine = OutputFolder(spark, quarantine_folder, "parquet")
            # Malformed snapshot lines affect every run; write them to the latest run's partition.
            quarantine.replace_parts(
                decoded_input.malformed.fillna({RUN_COLUMN: max(labels)}),
                RUN_COLUMN,
                labels,
            )
        events_df, stored_df = decoded_input.events, decoded_input.stored()
        if stored_df is not None:
            stored_df = replicate_stored_per_run(events_df, stored_df, RUN_COLUMN)
        reconciliation = Reconciliation(
            tag_records(events_df, stored_df).withColumn(
                "run_date", utc_date(lines.parse_run_label())
            ),
            col("run_date"),
            keys=(RUN_COLUMN, "trade_id"),
            event_count=decoded_input.counts.events,
        )
        with cached(reconciliation.routed().drop("seq")) as routed_df:
            audit_df = audit_records(routed_df, as_utc(clock), RUN_COLUMN)
            OutputFolder(spark, rejected_folder).replace_parts(
                audit_df, RUN_COLUMN, labels
            )
            OutputFolder(spark, valid_folder).replace_parts(
                valid_rows(routed_df, RUN_COLUMN), RUN_COLUMN, labels
            )


def summarize_runs(
    spark: SparkSession, valid_folder: str, rejected_folder: str
) -> DataFrame:
    """Return the final output row, if any, and rejection counts per ``run_at`` and trade."""
    final_state = struct("version", "price", "updated_at", "status").alias("final")
    valid_df = (
        OutputFolder(spark, valid_folder)
        .read_parts(TRADE, RUN_COLUMN)
        .select(RUN_COLUMN, "trade_id", final_state)
    )
    audit_df = OutputFolder(spark, rejected_folder).read_parts(AUDIT, RUN_COLUMN)
    return (
        valid_df.unionByName(
            audit_df.select(RUN_COLUMN, "trade_id", "reason"), allowMissingColumns=True
        )
        .groupBy(lines.parse_run_label().alias("run_at"), "trade_id")
        .agg(F.max("final").alias("final"), *rejection_counts())
        .select("run_at", "trade_id", "final.*", "invalid_maturity", "lower_version")
    )
