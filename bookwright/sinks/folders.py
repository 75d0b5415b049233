"""Directory sinks for full overwrites, partition overwrites and idempotent appends."""

import hashlib
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, split_part, substring_index, url_decode
from pyspark.sql.types import StructType

from bookwright.files import Location, escape_glob
from bookwright.functions.json_text import STRICT_READ_OPTIONS, WIRE_FORMAT
from bookwright.schema import STRING, build_schema
from bookwright.session import create_empty_df
from bookwright.sinks.editions import Editions, cluster_by_partition


class OutputFolder:
    """An output directory in JSON Lines or another Spark file format."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "json"):
        self._spark, self._format = spark, file_format
        self._editions = Editions(spark, path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = WIRE_FORMAT if self._format == "json" else {}
        return df.write.format(self._format).options(**options)

    def _reader(self, schema: StructType) -> DataFrameReader:
        options = STRICT_READ_OPTIONS if self._format == "json" else {}
        return self._spark.read.format(self._format).options(**options).schema(schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the output with ``df`` and return a DataFrame over the committed files."""
        commit = self._editions.publish_whole(self._writer(df).save)
        return self._reader(df.schema).load(commit.path)

    def current_paths(self) -> list[str]:
        """Return the current data directories, for use by external readers."""
        return self._editions.current_paths()

    def read(self, schema: StructType) -> DataFrame:
        """Read all current rows, from both full and per-partition writes."""
        return self._reader(schema).load(self.current_paths())

    def replace_part(self, df: DataFrame, column: str, value: str) -> None:
        """Overwrite the partition ``column=value``. ``df`` should not include ``column``."""
        self._editions.part(column, value).publish(self._writer(df).save)

    def replace_parts(
        self, df: DataFrame, column: str, values: Collection[str]
    ) -> None:
        """Overwrite only the partitions for the given ``values`` of ``column``."""
        self._editions.publish_parts(
            self._writer(cluster_by_partition(df, column, values)), column, values
        )

    def read_parts(self, schema: StructType, column: str) -> DataFrame:
        """Read the latest commit of each partition, adding ``column`` as a string."""
        partitions = self._editions.latest_parts()
        if not partitions:
            return create_empty_df(
                self._spark, build_schema(schema, **{column: STRING})
            )
        partition_dir = split_part("_metadata.file_path", lit("/"), lit(-3))
        # Decode twice: the value is URL-encoded in the directory name and again in the file URI.
        value = url_decode(url_decode(substring_index(partition_dir, "=", -1)))
        return (
            self._reader(schema)
            .load(list(partitions.values()))
            .withColumn(column, value)
        )


class AppendFolder:
    """A plain directory, shared with external readers and writers, with idempotent appends per run.

    Each run's files are committed under ``_runs``, which Spark readers ignore, and then moved to
    the top level. If the move is interrupted, retrying the run moves the remaining files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._runs = Editions(spark, f"{self._folder.path}/_runs")

    def _prefix(self, run_id: object) -> str:
        return f"run-{hashlib.sha256(str(run_id).encode()).hexdigest()[:16]}-"

    def files_of(self, run_id: object) -> str:
        """Return a glob matching the files appended by ``run_id``."""
        return f"{escape_glob(self._folder.path)}/{self._prefix(run_id)}*"

    def add(self, run_id: object, write_fn: Callable[[str], dict | None]) -> dict:
        """Append the output of ``write_fn``, skipping the write if ``run_id`` already committed.

        The result of ``write_fn`` is stored as commit metadata and returned, including on retries.
        """
        run_commits = self._runs.part("run_id", run_id)
        metadata = {}
        commit = run_commits.latest() or run_commits.publish(
            lambda path: metadata.update(write_fn(path) or {}), metadata
        )
        staging_dir = Location(self._folder.spark, commit.path)
        for name in staging_dir.matching("part-*"):
            (staging_dir / name).move_to(self._folder / f"{self._prefix(run_id)}{name}")
        return commit.notes
