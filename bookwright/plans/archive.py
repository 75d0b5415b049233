"""Compact the small files that each run and micro-batch adds to the audit table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, month, year

from bookwright.functions.times import midnight, resolve_run_date, utc_date
from bookwright.schema import LONG
from bookwright.sinks.tables import BY_RUN, AppendTable, find_table

_DAY_PREFIX = "closed-"


def compact_closed_days(
    spark: SparkSession, audit_table: str, cutoff: date | None = None
) -> DataFrame:
    """Compact rejections for each UTC day before ``cutoff`` (default: today) and return all rows.

    Each closed day becomes one partition with as few files as its size allows, identified by a
    ``run_id`` such as ``closed-2026-04-16`` or a streaming ``batch_id`` such as -20260416. Other
    rows stay in their run's partition. Readers see each row exactly once during compaction, appends
    remain idempotent, and a compacted day is rewritten only if it has received new rows.
    """
    table = find_table(spark, audit_table)
    if not isinstance(table, AppendTable):
        raise ValueError(
            f"{audit_table} has no partitions, so it cannot hold days apart."
        )
    partition = col(table.partition.name)
    day = utc_date("rejected_at")
    if table.partition.dataType == BY_RUN.dataType:
        target = concat(lit(_DAY_PREFIX), day)
        is_compacted = partition.startswith(_DAY_PREFIX)
    else:
        date_key = year(day) * 10_000 + month(day) * 100 + F.day(day)
        target = -date_key.cast(LONG)
        is_compacted = partition < 0
    is_closed = col("rejected_at") < midnight(resolve_run_date(cutoff))
    table.regroup(target, is_closed & ~is_compacted)
    return table.read()
