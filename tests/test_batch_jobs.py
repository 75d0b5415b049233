"""End-to-end tests for batch jobs with folder and table outputs, including reruns and failures."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from bookwright import BatchRun, Outputs, launch, run_and_merge, run_batch
from bookwright.operators.decode import normalize
from bookwright.operators.latest import deduplicate_snapshot
from bookwright.plans import batch
from bookwright.plans.export import export_events, export_snapshot
from bookwright.plans.gate import gate_files
from bookwright.plans.intake import LineCounts, MalformedInputError
from bookwright.plans.scheduled import run_scheduled, summarize_runs
from bookwright.schema import TRADE
from bookwright.sinks.folders import OutputFolder
from bookwright.sources.lines import read_lines
from tests.builders import (
    NOON,
    TODAY,
    YESTERDAY,
    as_json,
    at_minute,
    make_events_df,
    frame,
    trade,
    write_lines,
)
from tests.compare import assert_same_rows, records

# Synthetic test data: a truncated JSON line.
MALFORMED_LINE = '{"trade_id": "A", "port'


def read_jsonl_records(spark, folder: Path) -> list[dict]:
    """Read an output folder's JSONL records in file and line order, bypassing Spark's reader."""
    (current_dir,) = map(Path, OutputFolder(spark, str(folder)).current_paths())
    part_files = sorted(current_dir.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def read_parquet_records(spark, folder: Path) -> list[dict]:
    return records(
        spark.read.parquet(*OutputFolder(spark, str(folder)).current_paths())
    )


def to_json_records(*trades: dict) -> list[dict]:
    return [json.loads(as_json(row)) for row in trades]


def test_launch_requires_input(spark):
    with pytest.raises(ValueError, match="input path or a stream"):
        launch(spark, Outputs())


def test_strict_run_fails_before_writing_output(spark, tmp_path):
    events_path = write_lines(tmp_path / "events.jsonl", [trade(), ""])
    with pytest.raises(MalformedInputError, match=r"events\.jsonl: blank"):
        run_batch(spark, BatchRun(events_path), Outputs(str(tmp_path / "valid")))
    assert not (tmp_path / "valid").exists()


def test_writes_output_folders_and_overwrites_on_rerun(spark, tmp_path):
    valid_dir, rejected_dir, quarantine_dir = (
        tmp_path / name for name in ("valid", "rejected", "quarantine")
    )
    outputs = Outputs(str(valid_dir), str(rejected_dir))
    events_path = write_lines(tmp_path / "first.jsonl", [trade("A", 1), MALFORMED_LINE])
    snapshot_path = write_lines(
        tmp_path / "snapshot.jsonl", [trade("A", 9), " ", trade("A", 2)]
    )

    counts = run_batch(
        spark,
        BatchRun(events_path, snapshot_path, str(quarantine_dir), TODAY, NOON),
        outputs,
    )
    assert counts == LineCounts(events=1, snapshot=2, malformed=1)
    assert read_jsonl_records(spark, valid_dir) == to_json_records(trade("A", 2))
    rejection = {
        "trade_id": "A",
        "version": 1,
        "reason": "LOWER_VERSION",
        "rejected_at": NOON,
    }
    assert read_jsonl_records(spark, rejected_dir) == to_json_records(
        rejection | {"payload": trade("A", 1)}
    )
    assert [
        row["line_text"] for row in read_parquet_records(spark, quarantine_dir)
    ] == [MALFORMED_LINE]

    # The valid folder is both the snapshot and the output of this run.
    events_path = write_lines(tmp_path / "second.jsonl", [trade("A", 2, price=21.0)])
    run_batch(spark, BatchRun(events_path, str(valid_dir), run_date=TODAY), outputs)
    assert read_jsonl_records(spark, valid_dir) == to_json_records(
        trade("A", 2, price=21.0)
    )
    assert read_jsonl_records(spark, rejected_dir) == []


def test_whole_book_run_retains_and_expires_trades_without_events(spark, tmp_path):
    matured_trades = [trade(trade_id, maturity_date=YESTERDAY) for trade_id in "BCDE"]
    events_path = write_lines(tmp_path / "e.jsonl", [trade("A", 2)])
    snapshot_path = write_lines(
        tmp_path / "snapshot.jsonl", [trade("A"), *matured_trades]
    )
    run = BatchRun(events_path, snapshot_path, run_date=TODAY, whole_book=True)
    run_batch(spark, run, Outputs(str(tmp_path / "valid")))
    expired_trades = [row | {"status": "EXPIRED"} for row in matured_trades]
    assert_same_rows(
        read_jsonl_records(spark, tmp_path / "valid"),
        to_json_records(trade("A", 2), *expired_trades),
    )


def test_run_date_defaults_to_today(spark, tmp_path):
    today = datetime.now(UTC).date()
    live_trade = trade("live", maturity_date=today + timedelta(1))
    events_path = write_lines(
        tmp_path / "e.jsonl", [live_trade, trade(maturity_date=today - timedelta(1))]
    )
    empty_snapshot = write_lines(tmp_path / "snapshot.jsonl", [])
    launch(
        spark,
        Outputs(str(tmp_path / "valid")),
        input_path=events_path,
        snapshot_path=empty_snapshot,
    )
    assert read_jsonl_records(spark, tmp_path / "valid") == to_json_records(live_trade)


def test_table_writes_are_idempotent_per_run(spark, tmp_path, database):
    outputs = Outputs(
        valid_table=f"{database}.valid", rejected_table=f"{database}.audit"
    )
    events_path = write_lines(
        tmp_path / "e.jsonl", [trade("A"), trade("B", maturity_date=YESTERDAY)]
    )
    for _ in range(2):
        run_batch(spark, BatchRun(events_path, run_date=TODAY), outputs)
    write_lines(tmp_path / "e.jsonl", [trade("A", 2)])
    run_batch(spark, BatchRun(events_path, run_date=TODAY), outputs)

    assert_same_rows(
        spark.table(outputs.valid_table).drop("run_id"), [trade("A"), trade("A", 2)]
    )
    assert [row["payload"] for row in records(spark.table(outputs.rejected_table))] == [
        trade("B", maturity_date=YESTERDAY)
    ]


def test_run_and_merge_recovers_from_failure_before_merge(
    spark, tmp_path, database, monkeypatch
):
    events_path = write_lines(
        tmp_path / "e.jsonl", [trade("A", 2), trade("A", 1, updated_at=at_minute(1))]
    )
    run = BatchRun(events_path, run_date=TODAY, run_id="hourly 09:00")
    tables = {
        f"{role}_table": f"{database}.{role}" for role in ("staging", "audit", "book")
    }

    def fail_merge(*args):
        raise OSError("stopped before the merge")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(batch, "merge_staging", fail_merge)
        run_and_merge(spark, run, **tables)
    assert_same_rows(run_and_merge(spark, run, **tables), [trade("A", 2)])
    assert [spark.table(name).count() for name in tables.values()] == [1, 1, 1]


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    trades = [trade(f"T{i % 37}", version=-i) for i in range(300)]
    write_lines(tmp_path / "a.jsonl", trades[:40])
    write_lines(tmp_path / "b/deeper.jsonl", trades[40:290])
    write_lines(tmp_path / "c.jsonl", trades[290:])
    deduplicated_df = deduplicate_snapshot(
        normalize(read_lines(session, str(tmp_path)))
    )
    assert_same_rows(deduplicated_df.drop("line_count"), trades[-37:])


def test_retried_scheduled_run_overwrites_only_its_own_output(spark, tmp_path):
    before_midnight = datetime(2026, 5, 1, 23, tzinfo=UTC)
    midnight = datetime(2026, 5, 2, tzinfo=UTC)
    maturing_trade = trade("A", maturity_date=YESTERDAY)
    write_lines(tmp_path / "in/run=20260501T230000Z/e.jsonl", [maturing_trade])
    write_lines(tmp_path / "in/run=20260502T000000Z/e.jsonl", [maturing_trade])
    folders = {f"{name}_folder": str(tmp_path / name) for name in ("valid", "rejected")}

    def run_and_summarize(**kwargs) -> set[tuple]:
        run_scheduled(spark, str(tmp_path / "in"), **folders, **kwargs)
        rows = records(summarize_runs(spark, **folders))
        return {
            (row["run_at"], row["version"], row["invalid_maturity"]) for row in rows
        }

    assert run_and_summarize() == {(before_midnight, 1, 0), (midnight, None, 1)}
    write_lines(tmp_path / "in/run=20260501T230000Z/e.jsonl", [trade("A", 8)])
    write_lines(tmp_path / "in/run=20260502T000000Z/e.jsonl", [trade("A", 5)])
    assert run_and_summarize(runs=[midnight]) == {
        (before_midnight, 1, 0),
        (midnight, 5, 0),
    }


def test_gate_quarantines_entire_file_if_any_line_is_malformed(spark, tmp_path):
    write_lines(tmp_path / "in/a.jsonl", [trade("A", 2), trade("A", 1)])
    write_lines(tmp_path / "in/b.jsonl", [trade("B"), MALFORMED_LINE, ""])
    write_lines(tmp_path / "in/c.jsonl", [trade("C", maturity_date=YESTERDAY)])
    lines_df = read_lines(spark, str(tmp_path / "in"))
    input_df = lines_df.withColumn("file_name", substring_index("seq.file", "/", -1))
    report = records(
        gate_files(input_df, str(tmp_path / "ready"), str(tmp_path / "held"))
    )

    assert sorted(tuple(row.values()) for row in report) == [
        ("a.jsonl", 2, 0, None, True),
        ("b.jsonl", 3, 2, 2, False),
        ("c.jsonl", 1, 0, None, True),
    ]
    assert read_jsonl_records(spark, tmp_path / "ready") == to_json_records(
        trade("A", 2), trade("A", 1), trade("C", maturity_date=YESTERDAY)
    )
    assert [
        row["file_name"] for row in read_parquet_records(spark, tmp_path / "held")
    ] == ["b.jsonl"] * 3


def test_export_overwrites_previous_output_and_orders_by_seq(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = tmp_path / "not/yet/there"
    export_events(make_events_df(session, [trade("old")]), str(output_dir))
    reversed_events = [trade("A", seq, seq=seq) for seq in range(60, 0, -1)]
    export_events(make_events_df(session, reversed_events), str(output_dir))
    assert read_jsonl_records(spark, output_dir) == to_json_records(
        *[trade("A", seq) for seq in range(1, 61)]
    )


def test_snapshot_export_quarantines_rows_that_cannot_be_reloaded(spark, tmp_path):
    book_rows = [
        trade("A", portfolio=None),
        trade("B", None),
        trade("C", price=float("inf")),
    ]
    export_snapshot(
        frame(spark, book_rows, TRADE),
        str(tmp_path / "snapshot"),
        str(tmp_path / "held"),
    )
    assert read_jsonl_records(spark, tmp_path / "snapshot") == to_json_records(
        book_rows[0]
    )
    bad_fields = {
        row["trade_id"]: row["bad_field"]
        for row in read_parquet_records(spark, tmp_path / "held")
    }
    assert bad_fields == {"B": "version", "C": "price"}
