"""Five-minute tumbling windows, buffered until the watermark closes them."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from bookwright.functions.times import WINDOW, interval, floor_to_window
from bookwright.schema import MESSAGE
from bookwright.sinks.tables import AppendTable
from bookwright.streaming.inbox import Inbox, BatchProgress


def with_window(messages: DataFrame) -> DataFrame:
    """Add ``window``: the clock-aligned, end-exclusive five-minute window of the arrival time."""
    return messages.withColumn("window", window("arrived_at", interval(WINDOW)))


@dataclass(frozen=True)
class WindowBuffer:
    """Buffers messages in ``waiting`` until their window closes, then releases each exactly once.

    A window closes when the stream has passed its end by ``allowed_delay``. Messages that are first
    delivered after that are appended to ``dropped``. Spark's built-in watermark is not used because
    it can neither expose dropped rows nor close the final windows when the input ends.

    In the ``released`` inbox, the output of batch n has batch id 2n, and a flush after it 2n + 1.
    """

    waiting: Inbox
    released: Inbox
    dropped: AppendTable
    allowed_delay: timedelta

    def _watermark(self, progress: BatchProgress) -> datetime:
        return floor_to_window(progress.reached - self.allowed_delay)

    def _closed_before(self, prev_progress: BatchProgress, release_id: int) -> datetime:
        """Return the start of the first window not yet closed by the watermark or a flush."""
        last_release = next(self.released.before(release_id), None)
        watermark = self._watermark(prev_progress)
        return (
            max(watermark, floor_to_window(last_release.reached) + WINDOW)
            if last_release
            else watermark
        )

    def _held_since(self, start_time: datetime, progress: BatchProgress) -> DataFrame:
        batches = [progress, *self.waiting.reaching(start_time, progress.batch_id)]
        buffered = self.waiting.messages(batches).filter(
            col("arrived_at") >= start_time
        )
        return buffered.select(*MESSAGE.names)

    def admit(
        self, deliveries: DataFrame, batch_id: int
    ) -> tuple[DataFrame, int] | None:
        """Buffer a batch and return the messages of the windows it closes, with their batch id."""
        progress = self.waiting.land(deliveries, batch_id)
        if progress is None:
            return None
        late_cutoff = progress.earliest
        if prev_progress := next(self.waiting.before(batch_id), None):
            late_cutoff = self._closed_before(prev_progress, 2 * batch_id)
        if progress.earliest < late_cutoff:
            late_messages = self.waiting.messages([progress]).filter(
                col("arrived_at") < late_cutoff
            )
            self.dropped.append(late_messages, batch_id)
        in_closed_window = col("arrived_at") < self._watermark(progress)
        return (
            self._held_since(late_cutoff, progress).filter(in_closed_window),
            2 * batch_id,
        )

    def _flush_after(self, last_progress: BatchProgress) -> tuple[DataFrame, int]:
        release_id = 2 * last_progress.batch_id + 1
        return (
            self._held_since(
                self._closed_before(last_progress, release_id), last_progress
            ),
            release_id,
        )

    def flush(self) -> tuple[DataFrame, int] | None:
        """Close all windows at the end of input and return their messages, like :meth:`admit`."""
        last_progress = self.waiting.last()
        return self._flush_after(last_progress) if last_progress else None

    def last_flush(self) -> tuple[DataFrame, int] | None:
        """Return the last release if it was a flush, which Spark won't replay after a failure."""
        last_release = self.released.last()
        if last_release is None or last_release.batch_id % 2 == 0:
            return None
        return self._flush_after(
            next(self.waiting.before(last_release.batch_id // 2 + 1))
        )
