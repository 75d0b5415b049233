"""Run steps over a message stream with exactly-once semantics, regardless of delivery order."""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from bookwright.files import Location
from bookwright.functions.times import as_utc, interval
from bookwright.schema import MESSAGE
from bookwright.session import cached
from bookwright.sinks.catalog import get_table_dir
from bookwright.sinks.tables import BY_BATCH, AppendTable
from bookwright.streaming.inbox import BodyMode, Inbox, MicroBatch
from bookwright.streaming.watermarked import WindowBuffer

_log = logging.getLogger(__name__)


class Step(ABC):
    """A processing step applied to each micro-batch.

    Spark replays the last batch after a failure, so steps must be idempotent. Keying appends by
    batch id achieves that.
    """

    # Whether the step needs message bodies decoded.
    reads_trades = True

    @abstractmethod
    def on_batch(self, batch: MicroBatch) -> None:
        """Process one micro-batch."""

    def on_end(self, last_batch: MicroBatch) -> None:
        """Handle an explicit end of input, but not a normal stop. May be called more than once."""


@dataclass(frozen=True, eq=False)
class Stream:
    """A message subscription with the checkpoint and state settings of the job that consumes it.

    Attributes:
        messages: A streaming DataFrame from :mod:`bookwright.sources.messages`.
        name: The prefix of the job's tables, such as ``trading.live``.
        checkpoint: The shared directory for Spark's offsets. It is tied to the job's tables.
        allowed_delay: If unset, results are emitted after each batch, no delivery is dropped, and
            out-of-order deliveries produce corrections. If set, each five-minute window is
            processed once, this long after its end, and later deliveries for it go to the table
            ``<name>_dropped``. The delay cannot be added or removed once the job has started.
        trigger_every: The processing-time trigger interval. If unset, the job stops once it has
            processed the messages that were available at startup.
        clock: The timestamp for audit records; defaults to the time of each batch.
    """

    messages: DataFrame
    name: str
    checkpoint: str
    allowed_delay: timedelta | None = None
    trigger_every: timedelta | None = None
    clock: datetime | None = None

    @property
    def spark(self) -> SparkSession:
        """The session that the stream belongs to."""
        return self.messages.sparkSession

    def table_name(self, suffix: str) -> str:
        """Return the full name of the job's table with the given suffix."""
        return f"{self.name}_{suffix}"

    def table(
        self, suffix: str, schema: StructType, partition: StructField = BY_BATCH
    ) -> AppendTable:
        """Return one of the job's tables, to which each micro-batch appends once."""
        return AppendTable(self.spark, self.table_name(suffix), schema, partition)

    def _inbox(self, steps: tuple[Step, ...]) -> Inbox:
        body_mode = (
            BodyMode.DECODED
            if any(step.reads_trades for step in steps)
            else BodyMode.DROPPED
        )
        return Inbox(self.spark, self.table_name("inbox"), body_mode)

    def _waiting_room(self, inbox: Inbox) -> WindowBuffer | None:
        name = self.table_name("waiting")
        has_delay = self.allowed_delay is not None
        buffer_exists = Location(self.spark, get_table_dir(self.spark, name)).exists()
        if has_delay != buffer_exists and (buffer_exists or inbox.last()):
            raise ValueError(f"{self.name} cannot gain or lose its allowed delay.")
        if not has_delay:
            return None
        buffer_inbox = Inbox(self.spark, name, BodyMode.KEPT)
        return WindowBuffer(
            buffer_inbox, inbox, self.table("dropped", MESSAGE), self.allowed_delay
        )

    def _process(
        self,
        inbox: Inbox,
        steps: tuple[Step, ...],
        deliveries: DataFrame,
        batch_id: int,
    ) -> None:
        if progress := inbox.land(deliveries, batch_id):
            _log.info("%s: batch %d reaches %s", self.name, batch_id, progress.reached)
            batch = MicroBatch(inbox, progress, as_utc(self.clock), deliveries)
            for step in steps:
                step.on_batch(batch)

    def _writer(self) -> DataStreamWriter:
        writer = self.messages.writeStream.option("checkpointLocation", self.checkpoint)
        if self.trigger_every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=interval(self.trigger_every))

    def start(self, *steps: Step) -> StreamingQuery:
        """Start or resume the job. Each batch is landed and then passed to ``steps`` in order."""
        inbox = self._inbox(steps)
        buffer = self._waiting_room(inbox)
        is_new_checkpoint = not Location(self.spark, self.checkpoint).exists()
        if is_new_checkpoint and (buffer.waiting if buffer else inbox).last():
            raise ValueError(
                f"The tables of {self.name} were written under another checkpoint."
            )
        if buffer and (flushed_batch := buffer.last_flush()):
            self._process(inbox, steps, *flushed_batch)

        def process_batch(deliveries: DataFrame, batch_id: int) -> None:
            with cached(deliveries):
                ready_batch = (
                    buffer.admit(deliveries, batch_id)
                    if buffer
                    else (deliveries, batch_id)
                )
                if ready_batch:
                    self._process(inbox, steps, *ready_batch)

        return self._writer().foreachBatch(process_batch).start()

    def run(self, *steps: Step, end_of_input: bool = False) -> None:
        """:meth:`start` the job and wait for it to stop.

        Stopping leaves windows open, as the job may be resumed. With ``end_of_input``, no further
        messages are expected, and open windows are closed with the data received so far.
        """
        self.start(*steps).awaitTermination()
        if not end_of_input:
            return
        inbox = self._inbox(steps)
        buffer = self._waiting_room(inbox)
        if buffer and (flushed_batch := buffer.flush()):
            self._process(inbox, steps, *flushed_batch)
        if last_progress := inbox.last():
            for step in steps:
                step.on_end(MicroBatch(inbox, last_progress, as_utc(self.clock)))
