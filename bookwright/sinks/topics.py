"""Publish records as JSON messages keyed by trade_id."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from bookwright.functions import json_text
from bookwright.functions.times import as_utc
from bookwright.schema import AUDIT, MESSAGE, TRADE_FIELDS
from bookwright.sinks.editions import Editions
from bookwright.sinks.folders import AppendFolder


class DeliveryError(RuntimeError):
    """Raised when the delivered message count does not match the number sent."""


def _to_keyed_messages(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    return records.filter(col("trade_id").isNotNull()).select(
        col("trade_id").alias("trade_key"),
        json_text.encode(fields).cast("binary").alias("body"),
    )


def trade_messages(events: DataFrame) -> DataFrame:
    """Serialize events with a non-null trade_id to ``trade_key`` and a UTF-8 JSON ``body``."""
    return _to_keyed_messages(events, TRADE_FIELDS)


def to_rejection_messages(audit_df: DataFrame) -> DataFrame:
    """Serialize audit records to ``trade_key`` and a UTF-8 JSON ``body`` with a nested payload."""
    return _to_keyed_messages(audit_df, AUDIT.names)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory instead of a broker. Streams can subscribe to it."""

    path: str

    def publish(self, messages: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append the messages, verify the row count, and return the delivered messages.

        Message IDs are higher than those of any earlier publish. Retries with the same ``run_id``
        are idempotent. Assumes a single publisher at a time.
        """
        spark = messages.sparkSession
        run_id = run_id or uuid.uuid4().hex
        topic = AppendFolder(spark, self.path)
        id_store = Editions(spark, f"{self.path}/_ids")

        def write_messages(path: str) -> dict:
            message_id = monotonically_increasing_id() + id_store.notes.get(
                "next_id", 0
            )
            metadata = {"message_id": message_id, "arrived_at": lit(as_utc())}
            metrics = Observation()
            observed_df = messages.withColumns(metadata).observe(
                metrics,
                count("*").alias("sent"),
                (F.max("message_id") + 1).alias("next_id"),
            )
            observed_df.select(*MESSAGE.names).write.parquet(path)
            if metrics.get["sent"]:
                id_store.note(metrics.get)
            return metrics.get

        expected = topic.add(run_id, write_messages)["sent"]
        delivered_df = spark.read.schema(MESSAGE).parquet(topic.files_of(run_id))
        if (actual := delivered_df.count()) != expected:
            raise DeliveryError(f"{self.path} holds {actual} of {expected} messages")
        return delivered_df


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath."""

    servers: str
    topic: str

    def publish(self, messages: DataFrame) -> None:
        """Send the messages; the write fails unless all in-sync replicas acknowledge each one."""
        options = {"kafka.bootstrap.servers": self.servers, "kafka.acks": "all"}
        records = messages.select(
            col("trade_key").alias("key"), col("body").alias("value")
        )
        records.write.format("kafka").options(topic=self.topic, **options).save()
