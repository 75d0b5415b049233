"""Spark session helpers and shared scratch storage for intermediate results."""

import itertools
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Results never depend on these settings, so any existing session can be used instead.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``overrides`` applied on top of the library defaults."""
    options = _DEFAULTS | (overrides or {})
    return SparkSession.builder.appName("bookwright").config(map=options).getOrCreate()


@contextmanager
def setting(
    spark: SparkSession, key: str, value: object, override: bool = False
) -> Iterator[None]:
    """Temporarily set the Spark config ``key`` to ``value``.

    This is a no-op if ``value`` is None, or if ``key`` is already set and ``override`` is false.
    """
    original_value = spark.conf.get(key, None)
    if value is None or (original_value is not None and not override):
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting: it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"Set {CHECKPOINT_DIR} to a folder that all executors share.")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bookwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/bookwright/{purpose}-{uuid.uuid4().hex[:16]}"


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared directory and reading them back.

    The copy survives executor loss and gives Spark size statistics for choosing a join strategy.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose files are deleted on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    counter = itertools.count()
    try:
        yield lambda rows: _stored(rows, f"{scratch_dir}/{next(counter)}")
    finally:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes, and unpersist on exit.

    Cached blocks are recomputed if an executor is lost.
    """
    # Let AQE coalesce the cached plan; otherwise each output gets one file per shuffle partition.
    with setting(rows.sparkSession, _COALESCE_CACHED, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from one SQL literal, with a DDL schema like ``a int, b string``."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema_ddl}>>")
    return spark.range(0, 1, 1, 1).select(inline(records))


def repartition_if_needed(
    df: DataFrame, *cols: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a file scan across all cores if it would leave at least half of them idle.

    This happens with a few unsplittable files, and the shuffle pays off before costly per-row work.
    Passing a unique column in ``cols`` avoids the sort that Spark adds to make round-robin
    repartitioning deterministic. If ``df`` is not a plain scan, pass a scan with the same
    partitioning as ``like``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return (
        df.repartition(parallelism, *cols) if 2 * num_partitions <= parallelism else df
    )
