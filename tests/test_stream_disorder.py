"""Streaming results do not depend on batch boundaries, delivery order, failures or restarts.

The edge-case messages are delivered in five batches, roughly in time order, but the earliest
messages and a fifth of the others are delayed by up to several days. The job is rebuilt from
its tables for every batch, and crashes once after all of its steps have written.
"""

import random
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from bookwright.queries import sql_parts as sql
from bookwright.queries import streams
from bookwright.queries.sandbox import Sandbox
from bookwright.schema import MESSAGE
from bookwright.sinks.outputs import Outputs
from bookwright.sources.dataset import read_table
from bookwright.sources.messages import subscribe_folder
from bookwright.streaming import followers, landing, monitors
from bookwright.streaming.book import ARRIVAL_ORDER, LiveBook
from bookwright.streaming.stream import Step, Stream
from bookwright.streaming.windowed import WindowReconciler, merge_windows
from tests.builders import NOON, TODAY, write_parquet
from tests.compare import assert_same_rows, records, run_sql
from tests.topic import FailingStep

NUM_BATCHES = 5
CRASHING_BATCH = 2

Steps = dict[str, Step]


def make_outputs(stream: Stream) -> Outputs:
    valid_table = stream.table_name("valid")
    audit_table = stream.table_name("audit")
    return Outputs(valid_table=valid_table, rejected_table=audit_table)


def windows_job(stream: Stream, book_table: str, data_dir: str) -> Steps:
    snapshot_df = read_table(stream.spark, data_dir, "snapshot_lines")
    return {
        "windows": WindowReconciler(stream, make_outputs(stream), snapshot_df, TODAY)
    }


def audit_job(stream: Stream, book_table: str, data_dir: str) -> Steps:
    book = LiveBook(stream, book_table, fold_every=1)
    return {"audit": followers.AuditLogWriter(stream, book), "book": book}


def expiry_job(stream: Stream, book_table: str, data_dir: str) -> Steps:
    book = LiveBook(stream, book_table)
    notices = followers.ExpiryNotices(stream, book)
    exposure = followers.LiveExposure(stream, book)
    return {"notices": notices, "book": book, "exposure": exposure}


def verdicts_job(stream: Stream, book_table: str, data_dir: str) -> Steps:
    book = LiveBook(stream, book_table, ARRIVAL_ORDER)
    return {"verdicts": followers.OutcomeWriter(stream, book), "book": book}


def landing_job(stream: Stream, book_table: str, data_dir: str) -> Steps:
    return {
        "events": landing.TypedEventWriter(stream),
        "quarantine": landing.QuarantineWriter(stream),
        "lateness": monitors.LateArrivalMonitor(stream),
        "surges": monitors.SurgeMonitor(stream),
    }


def envelope_job(stream: Stream, book_table: str, data_dir: str) -> Steps:
    return {
        "counts": monitors.ThroughputMonitor(stream),
        "sessions": monitors.AmendmentSessions(stream),
    }


def split_into_batches(messages: list[dict]) -> list[list[dict]]:
    rng = random.Random(11)
    batches = [[] for _ in range(NUM_BATCHES)]
    sorted_messages = sorted(messages, key=lambda message: message["arrived_at"])
    for position, message in enumerate(sorted_messages):
        on_time_batch = position * NUM_BATCHES // len(sorted_messages)
        is_earliest = message["arrived_at"] < sorted_messages[0][
            "arrived_at"
        ] + timedelta(hours=2)
        delay = rng.randint(1, 3) if is_earliest or rng.random() < 0.2 else 0
        batches[min(on_time_batch + delay, NUM_BATCHES - 1)].append(message)
    return batches


def run_in_pieces(
    spark: SparkSession, data_dir: str, topic: Path, job: Callable[..., Steps]
) -> tuple[Stream, str, Steps]:
    sandbox = Sandbox(spark, data_dir)
    book_table = sandbox.copy_of_book()
    messages = subscribe_folder(spark, str(topic))
    stream = Stream(
        messages, sandbox.table("job"), sandbox.path("checkpoint"), clock=NOON
    )
    for batch_index, batch in enumerate(
        split_into_batches(run_sql("FROM trade_messages", data_dir))
    ):
        write_parquet(topic / f"{batch_index}.parquet", batch, MESSAGE)
        if batch_index == CRASHING_BATCH:
            with pytest.raises(StreamingQueryException, match="crash made up"):
                stream.run(*job(stream, book_table, data_dir).values(), FailingStep())
        stream.start(*job(stream, book_table, data_dir).values()).awaitTermination()
    steps = job(stream, book_table, data_dir)
    stream.run(*steps.values(), end_of_input=True)
    return stream, book_table, steps


@pytest.fixture(scope="module")
def finished(
    slicing_spark, awkward_dir, tmp_path_factory
) -> Iterator[dict[Callable, Future]]:
    jobs = (windows_job, audit_job, expiry_job, verdicts_job, landing_job, envelope_job)
    with ThreadPoolExecutor(len(jobs)) as pool:
        yield {
            job: pool.submit(
                run_in_pieces,
                slicing_spark,
                awkward_dir,
                tmp_path_factory.mktemp("topic"),
                job,
            )
            for job in jobs
        }


@pytest.mark.parametrize(
    ("job", "step", "statement"),
    [
        (audit_job, "book", streams.STREAM_CONTINUOUS_RECONCILE_SQL),
        (expiry_job, "book", streams.STREAM_CONTINUOUS_RECONCILE_SQL),
        (expiry_job, "notices", streams.STREAM_EXPIRY_NOTICES_SQL),
        (expiry_job, "exposure", streams.STREAM_LIVE_EXPOSURE_SQL),
        (verdicts_job, "verdicts", streams.STREAM_INSTANT_VERDICTS_SQL),
        (landing_job, "lateness", streams.STREAM_LATE_ARRIVALS_SQL),
        (landing_job, "surges", streams.STREAM_REJECTION_ALERTS_SQL),
        (envelope_job, "counts", streams.STREAM_WINDOW_COUNTS_SQL),
        (envelope_job, "sessions", streams.STREAM_AMENDMENT_SESSIONS_SQL),
    ],
    ids=lambda value: "sql" if "SELECT" in str(value) else None,
)
def test_step_output_matches_uninterrupted_run(
    finished, awkward_dir, job, step, statement
):
    _, _, steps = finished[job].result()
    expected = run_sql(statement, awkward_dir)
    assert expected
    assert_same_rows(steps[step].read(), expected)


def test_window_outputs_and_merge_match_reference_sql(finished, awkward_dir):
    stream, book_table, _ = finished[windows_job].result()
    outputs = make_outputs(stream)
    assert_same_rows(
        streams.flatten_window_outputs(stream.spark, outputs),
        run_sql(streams.STREAM_WINDOW_RECONCILE_SQL, awkward_dir),
    )
    assert_same_rows(
        merge_windows(stream.spark, outputs.valid_table, book_table),
        run_sql(streams.STREAM_STAGE_MERGE_SQL, awkward_dir),
    )


def test_audit_table_records_each_rejection_once(finished, awkward_dir):
    audit = finished[audit_job].result()[2]["audit"]
    rejections_sql = f"""{streams.LIVE_BOOK_RUN}
        SELECT message_id, window_start, reason, current_version, {sql.FIELDS}
        FROM classified WHERE reason IS NOT NULL"""
    expected = run_sql(rejections_sql, awkward_dir)
    columns = ("message_id", "window_start", "reason", "current_version", "payload.*")
    assert_same_rows(audit.read().select(*columns), expected)
    assert audit.log.entries.read().count() == len(expected)
    assert not audit.log.corrections.read().isEmpty()


def test_ingests_each_message_once_and_quarantines_malformed_bytes_unchanged(
    finished, awkward_dir
):
    _, _, steps = finished[landing_job].result()
    assert_same_rows(
        landing.landing_report(steps["events"], steps["quarantine"]),
        run_sql(streams.STREAM_MESSAGE_INGEST_SQL, awkward_dir),
    )
    malformed_sql = f"""
        SELECT message_id, body
        FROM {sql.MESSAGES} ANTI JOIN {sql.MESSAGE_EVENTS} USING (message_id)"""
    quarantined_df = steps["quarantine"].table.read().select("message_id", "body")
    assert_same_rows(quarantined_df, run_sql(malformed_sql, awkward_dir))


def test_direct_table_reads_return_corrected_results(finished, awkward_dir):
    stream, book_table, _ = finished[expiry_job].result()
    for table_name, statement in [
        (book_table, streams.STREAM_CONTINUOUS_RECONCILE_SQL),
        (stream.table_name("notices_current"), streams.STREAM_EXPIRY_NOTICES_SQL),
    ]:
        assert_same_rows(
            stream.spark.table(table_name), run_sql(statement, awkward_dir)
        )


def test_catch_up_and_alert_tables_match_monitor_results(finished):
    stream, _, steps = finished[landing_job].result()
    late_ids = [row["message_id"] for row in records(steps["lateness"].catch_up.read())]
    late_total = sum(row["late"] for row in records(steps["lateness"].read()))
    assert len(late_ids) == len(set(late_ids)) == late_total
    alert_windows = records(
        steps["surges"].read().filter("alert").select("window_start")
    )
    assert alert_windows
    assert_same_rows(
        stream.spark.table(stream.table_name("alerts_current")), alert_windows
    )
