"""Read text files with one JSON record per line."""

import re
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_timestamp,
    xxhash64,
)

from bookwright.files import Location
from bookwright.functions.times import as_utc
from bookwright.session import repartition_if_needed
from bookwright.sinks.editions import Editions, partition_dir_name

# Each scheduled run has its own partition directory, such as run=20260502T090000Z.
RUN_COLUMN = "run"
_RUN_LABEL_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"

_MAX_BROADCAST_FILES = 2_000_000


def _natural_sort_key(path: str) -> tuple:
    """Return a key that compares digits numerically, so part-99999 sorts before part-100000."""
    tokens = re.split(r"([0-9]+)", path)
    return [
        int(token) if index % 2 else token for index, token in enumerate(tokens)
    ], path


def _with_line_position(text_df: DataFrame) -> DataFrame:
    """Add a ``seq`` struct that orders lines by file and position, and includes the ``file`` path.

    A text scan has no line numbers, and computing them would take an extra pass. The split offset
    and a monotonically increasing ID within each split give the same ordering.
    """
    # The scan reports local file URIs with a single slash.
    input_files = {path.replace(":///", ":/") for path in text_df.inputFiles()}
    paths = sorted(input_files, key=_natural_sort_key)
    ranks = pa.table(
        {"file": pa.array(paths, pa.string()), "rank": np.arange(len(paths))}
    )
    ranks_df = text_df.sparkSession.createDataFrame(ranks)
    lines = text_df.select(
        "*",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
    ).join(
        broadcast(ranks_df) if len(paths) <= _MAX_BROADCAST_FILES else ranks_df,
        "file",
        "left",
    )
    rank = coalesce("rank", raise_error(concat(lit("Unlisted file: "), "file")))
    position = struct(rank.alias("rank"), "split", "line", "file").alias("seq")
    sequenced_df = lines.select(position, *text_df.columns)
    return repartition_if_needed(sequenced_df, "seq", like=text_df)


def _load_files_recursively(
    reader: DataFrameReader, spark: SparkSession, *paths: str
) -> DataFrame:
    current_paths = [p for path in paths for p in Editions(spark, path).current_paths()]
    return reader.option("recursiveFileLookup", True).load(current_paths)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory tree, glob or another job's output as ``seq`` and ``line_text``."""
    reader = (
        spark.read.format("text").schema("line_text string").option("lineSep", "\n")
    )
    return _with_line_position(_load_files_recursively(reader, spark, path))


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Hash the paths, sizes and modification times of the files :func:`read_lines` would read."""
    files_df = _load_files_recursively(spark.read.format("binaryFile"), spark, *paths)
    digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return files_df.agg(digest).first()[0] or "empty"


def format_run_label(run_at: datetime) -> str:
    """Format the scheduled time ``run_at`` as the run's partition value."""
    utc_time = as_utc(run_at).replace(tzinfo=None)
    return utc_time.isoformat().replace("-", "").replace(":", "") + "Z"


def parse_run_label(label: Column | str = RUN_COLUMN) -> Column:
    """Parse a run label into a timestamp."""
    return to_timestamp(label, _RUN_LABEL_FORMAT)


def list_scheduled_runs(spark: SparkSession, base_dir: str) -> list[datetime]:
    """Return the scheduled times of the run partitions in ``base_dir``."""
    names = [
        name
        for name in Location(spark, base_dir).names()
        if name.startswith(f"{RUN_COLUMN}=")
    ]
    return [
        datetime.fromisoformat(name.partition("=")[2]).astimezone(UTC) for name in names
    ]


def read_run_lines(
    spark: SparkSession, base_dir: str, runs: list[datetime]
) -> DataFrame:
    """Read the partitions for ``runs`` as ``seq``, ``line_text`` and the ``run`` label."""
    paths = [
        f"{base_dir}/{partition_dir_name(RUN_COLUMN, format_run_label(run_at))}"
        for run_at in runs
    ]
    reader = spark.read.schema(f"line_text string, {RUN_COLUMN} string").option(
        "basePath", base_dir
    )
    return _with_line_position(reader.text(paths, lineSep="\n"))
