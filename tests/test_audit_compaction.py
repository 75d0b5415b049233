"""Test compaction of closed days in an audit table."""

from collections import Counter

import pytest

from bookwright.functions.times import DAY
from bookwright.plans.archive import compact_closed_days
from bookwright.schema import AUDIT
from bookwright.sinks import tables
from bookwright.sinks.catalog import get_table_dir
from bookwright.sinks.editions import Editions
from bookwright.sinks.tables import BY_BATCH, AppendTable
from tests.builders import NOON, TODAY, frame, trade


def rejections(spark, *days_ago: int | None):
    timestamps = [None if days is None else NOON - days * DAY for days in days_ago]
    rows = [
        {"trade_id": "A", "rejected_at": ts, "payload": trade()} for ts in timestamps
    ]
    return frame(spark, rows, AUDIT)


def count_rows_by_partition(table: AppendTable) -> dict:
    return Counter(row[-1] for row in table.read().collect())


@pytest.fixture
def audit(spark, database) -> AppendTable:
    table = AppendTable(spark, f"{database}.audit", AUDIT)
    for run_id, days_ago in {"a": (2, 1, 1), "b": (2, 1, 0, None), "c": (0,)}.items():
        table.append(rejections(spark, *days_ago), run_id)
    return table


COMPACTED_ROW_COUNTS = {"closed-2026-04-30": 2, "closed-2026-05-01": 3, "b": 2, "c": 1}


def test_compaction_writes_one_file_per_closed_day_and_is_idempotent(spark, audit):
    (unchanged_file,) = [
        file for file in audit.read().inputFiles() if "run_id=c" in file
    ]
    files = compact_closed_days(spark, audit.name, TODAY).inputFiles()
    assert count_rows_by_partition(audit) == COMPACTED_ROW_COUNTS
    assert len(files) == len(COMPACTED_ROW_COUNTS) and unchanged_file in files
    assert sorted(compact_closed_days(spark, audit.name, TODAY).inputFiles()) == sorted(
        files
    )


def test_retries_are_idempotent_and_late_rows_merge_into_closed_day(spark, audit):
    compact_closed_days(spark, audit.name, TODAY)
    for run_id in ("a", "b", "late"):
        audit.append(rejections(spark, 1), run_id)
    assert count_rows_by_partition(audit) == COMPACTED_ROW_COUNTS | {"late": 1}

    files = compact_closed_days(spark, audit.name, TODAY).inputFiles()
    audit.append(rejections(spark, 1), "a")
    assert count_rows_by_partition(audit) == COMPACTED_ROW_COUNTS | {
        "closed-2026-05-01": 4
    }
    superseded = Editions(spark, get_table_dir(spark, audit.name)).superseded()
    assert len(superseded) == 3
    assert not any(
        path.rpartition("/")[2] in file for path in superseded for file in files
    )


def test_readers_see_each_row_exactly_once_after_interrupted_compaction(
    spark, audit, monkeypatch
):
    def inject_failure(*args):
        raise RuntimeError("stop made up for the test")

    counts_before = count_rows_by_partition(audit)
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="stop made up"
    ):
        patched.setattr(tables, "switch_view", inject_failure)
        compact_closed_days(spark, audit.name, TODAY)
    assert count_rows_by_partition(audit) == counts_before
    audit.append(rejections(spark, 0), "meanwhile")
    compact_closed_days(spark, audit.name, TODAY)
    assert count_rows_by_partition(audit) == COMPACTED_ROW_COUNTS | {"meanwhile": 1}


def test_streaming_table_is_recovered_and_compacted_under_negative_batch_ids(
    spark, database
):
    table = AppendTable(spark, f"{database}.live_audit", AUDIT, BY_BATCH)
    for batch_id in range(2):
        table.append(rejections(spark, 1, batch_id), batch_id)
    spark.sql(f"DROP TABLE {table.name}")
    compact_closed_days(spark, table.name, TODAY)
    table.append(rejections(spark, 1), 1)
    assert count_rows_by_partition(table) == {-20260501: 3, 0: 1}
