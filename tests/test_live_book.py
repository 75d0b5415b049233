"""Tests for streaming book updates, alone and interleaved with other jobs that write the book."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from bookwright.functions.times import DAY
from bookwright.plans import curate
from bookwright.schema import BOOK
from bookwright.sinks.catalog import get_table_dir
from bookwright.sinks.editions import Editions
from bookwright.sinks.replaceable import ReplaceTable
from bookwright.streaming.book import LiveBook
from bookwright.streaming.followers import AuditLogWriter, ExpiryNotices, LiveExposure
from tests.builders import TODAY, at_minute, frame, message, trade
from tests.compare import assert_same_rows
from tests.topic import FailingStep

MINUTES_PER_DAY = 24 * 60


class LiveBookHarness:
    """Run a streaming job, resumed for each delivery, and batch merges against the same book."""

    def __init__(self, spark, topic, database):
        self._spark = spark
        self._topic = topic
        self._staging = f"{database}.staging"
        self.stream = topic.stream()
        self.book_table = f"{database}.book"
        self.book = LiveBook(self.stream, self.book_table)
        self.audit = AuditLogWriter(self.stream, self.book)
        self.steps = [self.audit, self.book]

    def follow(self, *messages: dict) -> None:
        self._topic.deliver(*messages)
        self.stream.run(*self.steps)

    def merge(self, *trades: dict) -> None:
        curate.stage(frame(self._spark, list(trades)), self._staging, "only")
        curate.merge_staging(self._spark, self._staging, self.book_table)

    def assert_book(self, *expected_trades: dict) -> None:
        assert_same_rows(self._spark.table(self.book_table), expected_trades)

    def rejections(self) -> dict[int, int]:
        return {
            row.message_id: row.current_version for row in self.audit.read().collect()
        }


@pytest.fixture
def desk(spark, topic, database) -> LiveBookHarness:
    return LiveBookHarness(spark, topic, database)


def test_micro_batches_are_immediately_visible_without_full_book_rewrite(
    spark, topic, database
):
    book_table = f"{database}.book"
    ReplaceTable(spark, book_table, BOOK).replace(
        frame(spark, [trade("A", 3), trade("B")])
    )
    stream = topic.stream(trigger_every=timedelta(milliseconds=100))
    book = LiveBook(stream, book_table, fold_every=3)
    audit = AuditLogWriter(stream, book)
    exposure = LiveExposure(stream, book)
    query = stream.start(audit, book, exposure)
    rewrite_history = []

    def process_and_read_exposure(*messages: dict) -> dict:
        topic.deliver(*messages)
        query.processAllAvailable()
        rewrite_history.append(book.last_rewrite)
        return {
            row.portfolio: (row.trades, row.notional)
            for row in exposure.read().collect()
        }

    corrected_trade = trade("A", 3, price=40.0)
    reassigned_trade = trade("B", 2, portfolio=None)
    expected_exposure = {"NORTH": (1, 200.0), None: (1, 100.0)}
    stale_messages = (
        message(3, at_minute(20), trade("A", 2)),
        message(4, at_minute(20), trade("B", 1)),
    )
    try:
        assert process_and_read_exposure(message(1, at_minute(0), corrected_trade)) == {
            "NORTH": (2, 300.0)
        }
        for messages in (
            [message(2, at_minute(10), reassigned_trade)],
            stale_messages,
            stale_messages,
        ):
            assert process_and_read_exposure(*messages) == expected_exposure
            assert_same_rows(
                spark.table(book_table), [corrected_trade, reassigned_trade]
            )
    finally:
        query.stop()
    assert (
        rewrite_history[0]
        == rewrite_history[1]
        == rewrite_history[2]
        != rewrite_history[3]
    )
    assert {row.message_id: row.current_version for row in audit.read().collect()} == {
        3: 3,
        4: 2,
    }


def test_message_below_merged_version_is_rejected_without_affecting_earlier_messages(
    desk,
):
    desk.follow(message(1, at_minute(0), trade("A", 1)))
    desk.merge(trade("A", 5))
    desk.follow(message(2, at_minute(1), trade("A", 3)))
    desk.assert_book(trade("A", 5))
    assert desk.rejections() == {2: 5}

    desk.follow(message(3, at_minute(-30), trade("A", 6)))
    desk.assert_book(trade("A", 6))
    assert desk.rejections() == {2: 6}


def test_correction_is_preserved_after_expiry_sweep_merge_and_late_message(spark, desk):
    correction = trade("A", price=30.0)
    desk.follow(message(1, at_minute(5), trade("A")))
    desk.follow(message(2, at_minute(10), correction))
    curate.sweep_expired(spark, desk.book_table, TODAY)
    desk.merge(trade("B"))
    desk.follow(message(3, at_minute(0), trade("A", price=10.0)))
    desk.assert_book(correction, trade("B"))
    assert desk.rejections() == {}


def test_batch_replayed_after_merge_does_not_downgrade_version(desk):
    desk.steps = [desk.audit, FailingStep()]
    with pytest.raises(StreamingQueryException, match="crash made up"):
        desk.follow(message(1, at_minute(0), trade("A", 3)))
    desk.merge(trade("A", 5))
    desk.stream.run(desk.audit, desk.book)
    desk.assert_book(trade("A", 5))


def test_late_message_is_processed_without_reading_superseded_edition(spark, desk):
    desk.follow(message(1, at_minute(10), trade("A", 2)))
    desk.follow(message(2, at_minute(MINUTES_PER_DAY), trade("A", 4)))
    (superseded_path,) = Editions(
        spark, get_table_dir(spark, desk.book_table)
    ).superseded()
    for file in Path(superseded_path.removeprefix("file:")).glob("*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"gone")
    desk.follow(message(3, at_minute(0), trade("A", 3)))
    desk.assert_book(trade("A", 4))
    assert desk.rejections() == {1: 3}


def test_late_message_recomputes_expiry_notice_only_for_affected_trade(desk):
    notices = ExpiryNotices(desk.stream, desk.book)
    desk.steps = [notices, desk.book]
    maturing_trade_messages = [
        message(i, at_minute(0), trade(trade_id, maturity_date=TODAY))
        for i, trade_id in enumerate("AB")
    ]
    desk.follow(
        *maturing_trade_messages, message(2, at_minute(MINUTES_PER_DAY), trade("C"))
    )
    desk.merge(trade("A", 2))
    desk.follow(message(3, at_minute(10), trade("B", 2)))
    active_notices = [
        (row.trade_id, row.expired_on) for row in notices.read().collect()
    ]
    assert active_notices == [("A", TODAY + DAY)]
