"""Read trade messages as streaming DataFrames conforming to ``schema.MESSAGE``.

A message is uniquely identified by its ID and arrival time; a redelivery preserves both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftleft

from bookwright.schema import MESSAGE

# Low bits of a Kafka message ID reserved for the partition number.
_PARTITION_BITS = 16


def subscribe_folder(
    spark: SparkSession, path: str, max_bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Stream messages from a Parquet directory as files arrive, or from a single Parquet file."""
    reader = spark.readStream.schema(MESSAGE).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # The file source rejects a single-file path, but accepts a glob matching only that file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent}{slash}{{{name}}}" if name.endswith(".parquet") else path
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs increase with the offset, preserving per-key order."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("trade_key"),
        coalesce("value", lit(b"")).alias("body"),
    )


def subscribe_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream messages from a Kafka topic. Requires the Spark Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return from_kafka(
        reader.options(subscribe=topic, startingOffsets="earliest").load()
    )
