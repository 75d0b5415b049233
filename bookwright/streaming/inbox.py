"""A stream's deduplicated landing table, and the micro-batches read from it."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import date, datetime
from enum import Enum, auto
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, unix_micros

from bookwright.functions.times import WINDOW, floor_time, from_micros
from bookwright.operators.decode import (
    decode_trades,
    keep_malformed_text,
    filter_well_formed,
)
from bookwright.schema import PARSE_ERROR, LONG, MESSAGE, TRADE, build_schema
from bookwright.sinks.tables import BY_BATCH, AppendTable

# Deduplication key: a redelivered message has the same values for both columns.
MESSAGE_KEY = ["message_id", "arrived_at"]

LANDED = build_schema(MESSAGE, TRADE, PARSE_ERROR, body_bytes=LONG)


class BodyMode(Enum):
    """How an inbox handles message bodies."""

    DECODED = auto()
    KEPT = auto()
    DROPPED = auto()


@dataclass(frozen=True)
class BatchProgress:
    """A micro-batch's row count and earliest arrival time, and the stream's high-water mark."""

    batch_id: int
    deliveries: int
    earliest_micros: int
    reached_micros: int

    @property
    def earliest(self) -> datetime:
        """The earliest arrival time in the batch."""
        return from_micros(self.earliest_micros)

    @property
    def reached(self) -> datetime:
        """The high-water mark: the latest arrival time in this or any earlier batch."""
        return from_micros(self.reached_micros)


class Inbox:
    """A stream's decoded messages, partitioned by the micro-batch that first delivered them.

    The inbox replaces streaming deduplication state, which would grow without bound if late data
    can never be dropped. A redelivery keeps its original arrival time, so a batch is deduplicated
    only against the few batches whose high-water mark is at or after its earliest arrival time.
    """

    def __init__(self, spark: SparkSession, table: str, body_mode: BodyMode):
        self._table = AppendTable(spark, table, LANDED, BY_BATCH)
        self._bodies = body_mode

    def last(self) -> BatchProgress | None:
        """Return the latest landed batch. This lists all batches, so do not call it per batch."""
        return next(
            self.before(max(map(int, self._table.runs()), default=-1) + 1), None
        )

    def before(self, batch_id: int) -> Iterator[BatchProgress]:
        """Lazily iterate over the batches before ``batch_id``, newest first."""
        batch_metadata = map(self._table.notes_of, reversed(range(batch_id)))
        return (BatchProgress(**metadata) for metadata in batch_metadata if metadata)

    def reaching(self, since: datetime, batch_id: int) -> list[BatchProgress]:
        """Return the batches before ``batch_id`` that may have arrivals at or after ``since``."""
        return list(
            takewhile(lambda batch: batch.reached >= since, self.before(batch_id))
        )

    def messages(self, batches: list[BatchProgress]) -> DataFrame:
        """Return the messages in ``batches``, with their ``batch_id`` and ``window_start``."""
        batch_filter = col("batch_id").isin([batch.batch_id for batch in batches])
        landed_df = self._table.read().filter(batch_filter)
        return landed_df.withColumn("window_start", floor_time("arrived_at", WINDOW))

    def events(self, batches: list[BatchProgress]) -> DataFrame:
        """Return the well-formed :meth:`messages` as typed events."""
        return filter_well_formed(self.messages(batches)).drop(
            "trade_key", "body", "body_bytes"
        )

    def land(self, batch_df: DataFrame, batch_id: int) -> BatchProgress | None:
        """Deduplicate and append new messages. An empty batch writes nothing and returns None."""
        arrival_micros = unix_micros("arrived_at")
        stats_df = batch_df.agg(
            F.count("*"), F.min(arrival_micros), F.max(arrival_micros)
        )
        count, earliest, latest = stats_df.first()
        if not count:
            return None
        previous = next(self.before(batch_id), None)
        high_water_mark = max(latest, previous.reached_micros) if previous else latest
        progress = BatchProgress(batch_id, count, earliest, high_water_mark)

        new_df = batch_df.withColumn("body_bytes", length("body"))
        if self._bodies is BodyMode.DROPPED:
            new_df = new_df.drop("body")
        new_df = new_df.dropDuplicates(MESSAGE_KEY)
        if overlapping := self.reaching(progress.earliest, batch_id):
            seen_df = self.messages(overlapping).filter(
                col("arrived_at") >= progress.earliest
            )
            new_df = new_df.join(seen_df.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        self._table.append(self._decoded(new_df), batch_id, asdict(progress))
        return progress

    def _decoded(self, messages: DataFrame) -> DataFrame:
        """Convert messages to the inbox schema. When decoding, keep only malformed raw bodies."""
        if self._bodies is not BodyMode.DECODED:
            return messages.to(LANDED)
        return keep_malformed_text(decode_trades(messages, "body"), "body")


@dataclass(frozen=True)
class MicroBatch:
    """The input to a step: one landed micro-batch, with access to earlier ones via ``inbox``.

    ``deliveries`` holds the raw rows, including duplicates, and is only set during processing.
    """

    inbox: Inbox
    progress: BatchProgress
    clock: datetime
    deliveries: DataFrame | None = None

    @property
    def id(self) -> int:
        """Spark's batch ID, which is reused when the batch is replayed after a failure."""
        return self.progress.batch_id

    @property
    def stream_date(self) -> date:
        """The UTC date of the stream's high-water mark."""
        return self.progress.reached.date()

    @cached_property
    def previous(self) -> BatchProgress | None:
        """The previous landed batch, if any."""
        return next(self.inbox.before(self.id), None)

    @property
    def affects_from(self) -> datetime:
        """The start of the time range that this batch adds messages to or advances past."""
        previous = self.previous
        earliest = self.progress.earliest
        return min(earliest, previous.reached) if previous else earliest

    @property
    def messages(self) -> DataFrame:
        """The messages first delivered in this batch."""
        return self.inbox.messages([self.progress])

    @property
    def events(self) -> DataFrame:
        """The well-formed subset of :attr:`messages`."""
        return self.inbox.events([self.progress])

    def back_to(self, since: datetime) -> list[BatchProgress]:
        """Return this batch and any earlier ones that may have arrivals at or after ``since``."""
        return [self.progress, *self.inbox.reaching(since, self.id)]
