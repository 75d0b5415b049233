"""Decode a run's event and snapshot lines once and cache them for all of its outputs."""

import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from bookwright.operators import decode
from bookwright.operators.latest import deduplicate_snapshot
from bookwright.operators.skew import prune_to_keys
from bookwright.session import cached

_log = logging.getLogger(__name__)

# Minimum snapshot-to-event row ratio at which pruning to the batch's trade IDs is worthwhile.
MIN_PRUNE_RATIO = 4


class MalformedInputError(ValueError):
    """Raised when a run without a quarantine encounters a malformed line."""


@dataclass(frozen=True)
class LineCounts:
    """Counts of event, snapshot and malformed lines in a run's input."""

    events: int
    snapshot: int
    malformed: int


@dataclass(frozen=True)
class DecodedInput:
    """The decoded input of a run."""

    decoded: DataFrame
    counts: LineCounts

    def _trades(self, origin: str) -> DataFrame:
        trades_df = decode.filter_well_formed(self.decoded).filter(
            col("origin") == origin
        )
        return trades_df.drop("origin", "line_text")

    @property
    def events(self) -> DataFrame:
        """The typed events, including their ``seq`` column."""
        return self._trades(decode.EVENTS)

    def stored(self, include_all: bool = False) -> DataFrame | None:
        """Return the snapshot deduplicated by trade_id, or None if it is empty.

        Trades without a matching event may be pruned unless ``include_all`` is set.
        """
        if not self.counts.snapshot:
            return None
        snapshot_df = self._trades(decode.SNAPSHOT)
        if (
            not include_all
            and self.counts.snapshot >= MIN_PRUNE_RATIO * self.counts.events
        ):
            snapshot_df = prune_to_keys(
                snapshot_df, self.events, ["trade_id"], self.counts.events
            )
        return deduplicate_snapshot(snapshot_df).drop("line_count")

    @property
    def malformed(self) -> DataFrame:
        """The malformed lines with their origin, position, raw text and parse error."""
        return decode.malformed(self.decoded)


def _keep_path_if_malformed(decoded_df: DataFrame) -> DataFrame:
    """Set ``seq.file`` to null for well-formed lines to reduce the cost of downstream sorts."""
    if not isinstance(decoded_df.schema["seq"].dataType, StructType):
        return decoded_df
    file_path = when(col("problem").isNotNull(), col("seq.file"))
    return decoded_df.withColumn("seq", col("seq").withField("file", file_path))


@contextmanager
def take_in(
    event_lines: DataFrame, snapshot_lines: DataFrame | None, *, strict: bool
) -> Iterator[DecodedInput]:
    """Decode and cache the input. If ``strict``, fail on malformed lines before any write."""
    decoded_df = decode.decode_trades(
        decode.union_with_origin(event_lines, snapshot_lines)
    )
    with cached(
        _keep_path_if_malformed(decode.keep_malformed_text(decoded_df))
    ) as cached_df:
        category = when(col("problem").isNotNull(), "malformed").otherwise(
            col("origin")
        )
        totals = Counter(dict(cached_df.groupBy(category).count().collect()))
        counts = LineCounts(
            totals[decode.EVENTS], totals[decode.SNAPSHOT], totals["malformed"]
        )
        _log.info("Read %s", counts)
        decoded_input = DecodedInput(cached_df, counts)
        if strict and counts.malformed:
            example = decoded_input.malformed.select("seq.file", "problem").first()
            raise MalformedInputError(
                f"{counts.malformed} malformed line(s), as in {example.file}: {example.problem}"
            )
        yield decoded_input
