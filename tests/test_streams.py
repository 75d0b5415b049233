"""Tests for streaming behaviour using small, handwritten sets of messages."""

from dataclasses import replace
from datetime import timedelta

import pytest

from bookwright import Outputs, launch
from bookwright.sinks.folders import OutputFolder
from bookwright.sources.lines import read_lines
from bookwright.streaming.landing import TypedEventWriter
from bookwright.streaming.monitors import SurgeMonitor, ThroughputMonitor
from bookwright.streaming.windowed import WINDOW_AUDIT, WINDOW_VALID
from tests.builders import (
    TODAY,
    YESTERDAY,
    at_minute,
    frame,
    message,
    trade,
    write_lines,
)
from tests.compare import assert_same_rows, records
from tests.topic import FailingStep


def test_stream_overrides_file_input_and_keeps_initial_snapshot_and_run_date(
    spark, topic, tmp_path
):
    outputs = Outputs(valid_folder=str(tmp_path / "valid"))

    def launch_with_snapshot(stored_version: int, days_later: int) -> None:
        launch(
            spark,
            outputs,
            input_path=write_lines(tmp_path / "ignored.jsonl", [trade("from a file")]),
            stream=topic.stream(),
            snapshot_path=write_lines(
                tmp_path / "snapshot.jsonl", [trade("A", stored_version)]
            ),
            run_date=TODAY + timedelta(days_later),
        )

    topic.deliver(message(1, at_minute(4.99), trade("A", 5)))
    launch_with_snapshot(stored_version=2, days_later=0)
    topic.deliver(message(2, at_minute(5), trade("A", 3, maturity_date=TODAY)))
    launch_with_snapshot(stored_version=9, days_later=30)
    assert_same_rows(
        OutputFolder(spark, outputs.valid_folder)
        .read_parts(WINDOW_VALID, "run_id")
        .drop("run_id"),
        [
            trade("A", 5, window_start=at_minute(0), batch_id=0),
            trade("A", 3, window_start=at_minute(5), batch_id=1, maturity_date=TODAY),
        ],
    )


def test_relaunched_job_appends_to_existing_table(spark, topic, database):
    outputs = Outputs(valid_table=f"{database}.valid")
    for message_id, name in enumerate(["first", "second"]):
        topic.deliver(message(message_id, at_minute(0), trade(name)))
        launch(spark, outputs, stream=topic.stream(name), run_date=TODAY)
    valid_df = spark.table(outputs.valid_table)
    assert sorted(row["trade_id"] for row in records(valid_df)) == ["first", "second"]


def test_folder_readers_return_rejections_from_all_batches(spark, topic, tmp_path):
    outputs = Outputs(rejected_folder=str(tmp_path / "rejected"))
    for message_id in range(3):
        topic.deliver(
            message(
                message_id, at_minute(10 * message_id), trade(maturity_date=YESTERDAY)
            )
        )
        launch(spark, outputs, stream=topic.stream(), run_date=TODAY)
    folder = OutputFolder(spark, outputs.rejected_folder)
    assert read_lines(spark, outputs.rejected_folder).count() == 3
    assert sorted(row.message_id for row in folder.read(WINDOW_AUDIT).collect()) == [
        0,
        1,
        2,
    ]
    assert spark.read.json(folder.current_paths()).count() == 3


def test_window_split_across_batches_yields_one_valid_row(spark, topic, database):
    frame(spark, [trade("old")]).write.saveAsTable(f"{database}.provisioned")
    outputs = Outputs(valid_table=f"{database}.valid")
    for version in (1, 2, 3):
        topic.deliver(message(version, at_minute(version), trade("A", version)))
        launch(spark, outputs, stream=topic.stream(), run_date=TODAY)
    expected_row = trade("A", 3, window_start=at_minute(0), batch_id=2)
    assert_same_rows(spark.table(outputs.valid_table), [expected_row])

    provisioned_outputs = Outputs(valid_table=f"{database}.provisioned")
    launch(spark, provisioned_outputs, stream=topic.stream("other"), run_date=TODAY)
    assert_same_rows(
        spark.table(provisioned_outputs.valid_table), [trade("old"), trade("A", 3)]
    )


def test_ordered_stream_writes_alert_once_regardless_of_batch_boundaries(spark, topic):
    stream = topic.stream()
    message_ids = iter(range(1000))

    def get_alerts_after(
        minute: int, count: int, matured: bool, **options
    ) -> list[tuple]:
        record = trade(maturity_date=YESTERDAY) if matured else trade()
        topic.deliver(
            *[
                message(next(message_ids), at_minute(minute), record)
                for _ in range(count)
            ]
        )
        stream.run(SurgeMonitor(stream, span=timedelta(minutes=5)), **options)
        rows = records(spark.table(stream.table_name("alerts")))
        return sorted((row["window_start"], row["change"]) for row in rows)

    assert get_alerts_after(1, 10, matured=True) == []
    assert get_alerts_after(2, 40, matured=False) == []
    assert get_alerts_after(3, 10, matured=True) == []
    assert get_alerts_after(5, 9, matured=True) == [(at_minute(0), 1)]
    assert get_alerts_after(6, 1, matured=True, end_of_input=True) == [
        (at_minute(0), 1),
        (at_minute(5), 1),
    ]


def test_allowed_delay_emits_each_window_once_and_quarantines_late_messages(
    spark, topic, database
):
    outputs = Outputs(
        valid_table=f"{database}.valid", rejected_table=f"{database}.audit"
    )
    stream = topic.stream(allowed_delay=timedelta(minutes=10))

    def get_revisions_after(*messages: dict, **options) -> list[tuple]:
        topic.deliver(*messages)
        launch(spark, outputs, stream=stream, run_date=TODAY, **options)
        rows = records(spark.table(f"{outputs.valid_table}_revisions"))
        return sorted((row["window_start"], row["version"]) for row in rows)

    def get_message_ids(table: str) -> list[int]:
        return sorted(row.message_id for row in spark.table(table).collect())

    stale = message(2, at_minute(2), trade("A", 0, updated_at=at_minute(2)))
    first = message(1, at_minute(1), trade("A", 1))
    before_cutoff = message(3, at_minute(14), trade("A", 3))
    assert get_revisions_after(first, stale, before_cutoff) == []
    within_delay = message(4, at_minute(3), trade("A", 2))
    assert get_revisions_after(
        within_delay, stale, message(5, at_minute(15), trade("A", 4))
    ) == [(at_minute(0), 2)]
    late = message(6, at_minute(4), trade("A", 7))
    assert get_revisions_after(
        late, first, message(7, at_minute(25), trade("A", 8))
    ) == [(at_minute(0), 2), (at_minute(10), 3)]
    all_revisions = [
        (at_minute(0), 2),
        (at_minute(10), 3),
        (at_minute(15), 4),
        (at_minute(25), 8),
    ]
    assert get_revisions_after(end_of_input=True) == all_revisions
    assert (
        get_revisions_after(message(8, at_minute(26), trade("A", 9)), end_of_input=True)
        == all_revisions
    )
    assert get_message_ids(outputs.rejected_table) == [2]
    assert get_message_ids(stream.table_name("dropped")) == [6, 8]
    with pytest.raises(ValueError, match="allowed delay"):
        launch(spark, outputs, stream=topic.stream(), run_date=TODAY)


def test_failed_flush_completes_on_restart(topic):
    stream = topic.stream(allowed_delay=timedelta(minutes=10))
    event_writer = TypedEventWriter(stream)
    topic.deliver(message(1, at_minute(0), trade()))
    with pytest.raises(RuntimeError, match="crash made up"):
        stream.run(FailingStep(), event_writer, end_of_input=True)
    topic.deliver(message(2, at_minute(60), trade()))
    stream.run(event_writer)
    assert [row.message_id for row in event_writer.table.read().collect()] == [1]


def test_tables_cannot_be_reused_with_a_different_checkpoint(topic):
    topic.deliver(message(1, at_minute(0), trade()))
    stream = topic.stream()
    stream.run(ThroughputMonitor(stream))
    other_stream = replace(stream, checkpoint=f"{stream.checkpoint}-new")
    with pytest.raises(ValueError, match="another checkpoint"):
        other_stream.run(ThroughputMonitor(other_stream))
