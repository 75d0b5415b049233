"""Test data builders for trades, JSON lines and messages."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from bookwright.schema import TRADE, TRADE_FIELDS
from bookwright.sources.dataset import TABLE_SCHEMAS

TODAY = date(2026, 5, 2)
YESTERDAY = date(2026, 5, 1)
NOON = datetime(2026, 5, 2, 12, tzinfo=UTC)


def at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 09:00 UTC on ``TODAY``."""
    return datetime(2026, 5, 2, 9, tzinfo=UTC) + timedelta(minutes=minutes)


def trade(trade_id: str | None = "A", version: int | None = 1, **changes) -> dict:
    """Build a valid, unmatured trade, with ``changes`` overriding the defaults."""
    return {
        "trade_id": trade_id,
        "portfolio": "NORTH",
        "counterparty": "ACME",
        "instrument": "NOTE",
        "quantity": 5,
        "price": 20.0,
        "version": version,
        "trade_date": date(2026, 4, 1),
        "maturity_date": date(2027, 1, 15),
        "updated_at": at_minute(0),
        "status": "VALID",
    } | changes


def select_trade_fields(row: dict) -> dict:
    """Return only the eleven trade fields of ``row``."""
    return {name: row[name] for name in TRADE_FIELDS}


def as_json(record: dict, **options) -> str:
    """Serialize ``record`` to JSON in the producer's format."""

    def to_iso_string(value: date) -> str:
        return (
            f"{value:%Y-%m-%dT%H:%M:%SZ}"
            if isinstance(value, datetime)
            else value.isoformat()
        )

    return json.dumps(record, default=to_iso_string, **options)


def message(message_id: int, arrived_at: datetime, record: dict) -> dict:
    """Build a message with ``record`` as its JSON body."""
    return {
        "message_id": message_id,
        "arrived_at": arrived_at,
        "trade_key": record["trade_id"],
        "body": as_json(record).encode(),
    }


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(nullable_schema))


def frame(
    spark: SparkSession, rows: list[dict], schema: StructType = TRADE
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_events_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Create an events DataFrame; ``seq`` defaults to list position and ``received_at`` to noon."""
    rows = [
        {"seq": seq, "received_at": NOON} | event for seq, event in enumerate(events)
    ]
    return frame(spark, rows, TABLE_SCHEMAS["trade_events"])


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> str:
    """Write ``rows`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_lines(path: Path, lines: list[dict | str]) -> str:
    """Write a JSON Lines file; strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = [line if isinstance(line, str) else as_json(line) for line in lines]
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")
    return str(path)
