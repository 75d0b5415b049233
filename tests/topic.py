"""Streaming test helpers: a file-backed topic and a fault-injection step."""

from itertools import count
from pathlib import Path

from pyspark.sql import SparkSession

from bookwright.schema import MESSAGE
from bookwright.sources.messages import subscribe_folder
from bookwright.streaming.inbox import MicroBatch
from bookwright.streaming.stream import Step, Stream
from tests.builders import write_parquet


class Topic:
    """A topic backed by a folder of Parquet files, with job checkpoints in sibling folders."""

    def __init__(self, spark: SparkSession, folder: Path, database: str):
        self._spark = spark
        self._folder = folder
        self._database = database
        self._numbers = count()
        (folder / "topic").mkdir()

    def deliver(self, *messages: dict) -> None:
        staging_path = self._folder / "draft.parquet"
        write_parquet(staging_path, list(messages), MESSAGE)
        staging_path.rename(self._folder / "topic" / f"{next(self._numbers)}.parquet")

    def stream(self, name: str = "job", **options) -> Stream:
        messages = subscribe_folder(self._spark, str(self._folder / "topic"))
        return Stream(
            messages, f"{self._database}.{name}", str(self._folder / name), **options
        )


class FailingStep(Step):
    """Fails a batch after the preceding steps have written their output."""

    def on_batch(self, batch: MicroBatch) -> None:
        raise RuntimeError("crash made up for the test")
