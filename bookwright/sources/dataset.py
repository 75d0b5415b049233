"""Read a dataset directory containing input feeds and stored tables as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.schema import (
    AUDIT,
    BOOK,
    LONG,
    MESSAGE,
    STAGING,
    STRING,
    TIMESTAMP,
    TRADE,
    build_schema,
)
from bookwright.session import repartition_if_needed

TABLE_SCHEMAS = {
    "trade_events": build_schema(build_schema(seq=LONG), TRADE, received_at=TIMESTAMP),
    "trade_lines": build_schema(
        seq=LONG, file_name=STRING, run_at=TIMESTAMP, line_text=STRING
    ),
    "trade_messages": MESSAGE,
    "snapshot_lines": build_schema(seq=LONG, line_text=STRING),
    "trade_book": BOOK,
    "trade_staging": STAGING,
    "rejection_log": AUDIT,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning by ``seq`` if needed to parallelize JSON processing."""
    return repartition_if_needed(read_table(spark, data_dir, name), "seq")
