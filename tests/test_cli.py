"""End-to-end tests for the command-line interface."""

import shlex
from datetime import date

import pytest

from bookwright.cli import main
from bookwright.sources.dataset import TABLE_SCHEMAS
from tests.builders import NOON, TODAY, at_minute, trade, write_lines, write_parquet
from tests.compare import assert_same_rows

EVENTS = [
    trade("A", 2),
    trade("A", 1, updated_at=at_minute(1)),
    trade("B", maturity_date=TODAY),
]
BOOK_AND_AUDIT_ARGS = "--book-table {db}.book --audit-table {db}.audit"


@pytest.fixture
def run(spark, tmp_path, database):
    def run_command(*args: str) -> None:
        assert main(shlex.split(" ".join(args).format(dir=tmp_path, db=database))) == 0

    rows = [
        event | {"seq": seq, "received_at": NOON} for seq, event in enumerate(EVENTS)
    ]
    write_parquet(tmp_path / "events.parquet", rows, TABLE_SCHEMAS["trade_events"])
    return run_command


def test_batch_pipeline_from_event_export_to_snapshot_reload(
    spark, run, tmp_path, database
):
    table_args = "--staging-table {db}.staging --book-table {db}.book"
    run("export-events --events {dir}/events.parquet --output {dir}/lines")
    run("gate --input {dir}/lines --ready {dir}/ready --held {dir}/held")
    run(
        "run-and-merge --input {dir}/ready --run-date 2026-05-02 --audit-table {db}.audit",
        table_args,
    )
    run("compact", table_args)
    run("expire --book-table {db}.book --run-date 2026-05-03")
    run("merge", table_args)
    run("compact-audit --audit-table {db}.audit --cutoff 2999-01-01")
    for _ in range(2):
        run(
            "publish-rejections --audit-table {db}.audit --topic {dir}/rejections --run-id once"
        )
    run(
        "export-snapshot --book-table {db}.book --output {dir}/snapshot --quarantine {dir}/unfit"
    )
    run(
        "run --input {dir}/lines --snapshot {dir}/snapshot",
        "--run-date 2026-05-03 --valid-table {db}.valid",
    )

    expected = [EVENTS[0], EVENTS[2] | {"status": "EXPIRED"}]
    assert_same_rows(spark.table(f"{database}.book"), expected)
    assert_same_rows(spark.table(f"{database}.valid").drop("run_id"), expected)
    assert spark.read.parquet(f"{tmp_path}/rejections").count() == 1


def test_live_and_windowed_streams_populate_book_from_topic(
    spark, run, tmp_path, database
):
    long_dated_trade = trade("A", maturity_date=date(2099, 12, 31))
    write_parquet(
        tmp_path / "live.parquet", [long_dated_trade], TABLE_SCHEMAS["trade_events"]
    )

    def build_stream_args(name: str) -> str:
        return f"--topic {{dir}}/topic --name {{db}}.{name} --checkpoint {{dir}}/{name}"

    run("publish-events --events {dir}/live.parquet --topic {dir}/topic")
    run("live --book-table {db}.kept", build_stream_args("live"))
    run("run --valid-table {db}.windows", build_stream_args("windowed"))
    run("merge-windows --valid-table {db}.windows --book-table {db}.merged")
    run("monitor", build_stream_args("watch"))

    assert_same_rows(spark.table(f"{database}.kept"), [long_dated_trade])
    assert_same_rows(spark.table(f"{database}.merged"), [long_dated_trade])
    assert spark.table(f"{database}.watch_counts").first().messages == 1


def test_daily_and_hourly_backfills(spark, run, tmp_path, database, capsys):
    run(
        "catch-up --events {dir}/events.parquet --through 2026-05-02",
        BOOK_AND_AUDIT_ARGS,
    )
    assert_same_rows(spark.table(f"{database}.book"), [EVENTS[0], EVENTS[2]])

    write_lines(tmp_path / "hours/run=20260502T090000Z/events.jsonl", EVENTS)
    folder_args = "--input {dir}/hours --valid-folder {dir}/valid --rejected-folder {dir}/rejected"
    run("scheduled", folder_args)
    run("scheduled --run-at 2026-05-02T09:00", folder_args)
    run("superseded --folder {dir}/valid")
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert "valid/run=20260502T090000Z/edition-00000001" in superseded_path
    run("current --folder {dir}/valid")
    (current_path,) = capsys.readouterr().out.splitlines()
    assert "valid/run=20260502T090000Z/edition-00000002" in current_path


def test_lists_queries_and_saves_query_result(
    spark, run, tmp_path, awkward_dir, capsys
):
    run("queries")
    assert "maturity_ladder: How much of each portfolio" in capsys.readouterr().out
    run("query --query maturity_ladder --output {dir}/ladder --data", awkward_dir)
    assert "band" in spark.read.parquet(f"{tmp_path}/ladder").columns


def test_run_without_input_exits_with_error(spark, capsys):
    assert main(["run", "--valid-folder", "unused"]) == 2
    assert "Nothing to reconcile" in capsys.readouterr().err
