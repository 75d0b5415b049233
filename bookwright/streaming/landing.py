"""Steps that store messages without applying business rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from bookwright.operators.decode import malformed, filter_well_formed
from bookwright.schema import (
    PARSE_ERROR,
    LONG,
    MESSAGE,
    STRING,
    TIMESTAMP,
    TRADE,
    TRADE_FIELDS,
    build_schema,
)
from bookwright.streaming.inbox import MicroBatch
from bookwright.streaming.stream import Step, Stream

ENVELOPE = build_schema(message_id=LONG, arrived_at=TIMESTAMP, trade_key=STRING)


class QuarantineWriter(Step):
    """Appends malformed messages, with their raw bytes, to the table ``<name>_quarantine``."""

    def __init__(self, stream: Stream):
        self.table = stream.table("quarantine", build_schema(MESSAGE, PARSE_ERROR))

    def on_batch(self, batch: MicroBatch) -> None:
        self.table.append(malformed(batch.messages), batch.id)


class TypedEventWriter(Step):
    """Appends well-formed messages as typed events to the table ``<name>_events``."""

    def __init__(self, stream: Stream):
        self.table = stream.table("events", build_schema(ENVELOPE, TRADE))

    def on_batch(self, batch: MicroBatch) -> None:
        self.table.append(filter_well_formed(batch.messages), batch.id)


def landing_report(events: TypedEventWriter, quarantine: QuarantineWriter) -> DataFrame:
    """Report whether each stored message is well-formed and its key matches its trade_id."""
    landed_df = events.table.read().unionByName(
        quarantine.table.read().select(*ENVELOPE.names), allowMissingColumns=True
    )
    return landed_df.select(
        *ENVELOPE.names,
        col("trade_id").isNotNull().alias("well_formed"),
        coalesce(col("trade_key") == col("trade_id"), lit(False)).alias("key_matches"),
        *TRADE_FIELDS,
    )


def archive_stream(stream_df: DataFrame, output_dir: str, checkpoint: str) -> DataFrame:
    """Append a stream's available rows to a Parquet archive exactly once; return the archive."""
    writer = stream_df.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start(output_dir).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(output_dir)
