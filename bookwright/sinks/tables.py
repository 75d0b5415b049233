"""Spark catalog tables with idempotent appends per run.

Failed jobs are safe to retry. Each table supports only one writer at a time.
"""

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.types import StructField, StructType

from bookwright.files import Location
from bookwright.schema import LONG, STRING
from bookwright.session import cached
from bookwright.sinks.catalog import (
    enforce_schema,
    describe_table,
    get_table_dir,
    is_unpartitioned_table,
    to_sql_literal,
    switch_view,
)
from bookwright.sinks.editions import Editions, cluster_by_partition
from bookwright.sinks.folders import AppendFolder

_log = logging.getLogger(__name__)

# Partition columns for appends: the run ID for batch jobs, or the micro-batch ID for streams.
BY_RUN = StructField("run_id", STRING)
BY_BATCH = StructField("batch_id", LONG)


class AppendTable:
    """A Parquet table with one partition per appended run.

    Each run is committed before it is added to the catalog, so SQL readers never see partial
    writes, and append cost is independent of the number of earlier runs. A missing table is created
    unless ``create`` is false, as for read-only callers. If commits exist but the catalog entry
    does not, such as after a restart without a metastore, the table is re-registered with its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition: StructField = BY_RUN,
        create: bool = True,
    ):
        self.name = name
        self.schema = schema
        self.partition = partition
        self._spark = spark
        self._column = partition.name
        self._home = get_table_dir(spark, name)
        self._editions = Editions(spark, self._home)
        if not (
            create
            or spark.catalog.tableExists(name)
            or Location(spark, self._home).exists()
        ):
            raise ValueError(f"There is no table {name}")
        self._attach()

    def _attach(self) -> None:
        """Find or register the backing catalog table that holds the partitions.

        The catalog cannot swap multiple partitions atomically, so after :meth:`regroup` they are
        registered in a new backing table and ``name`` becomes a view over it.
        """
        compaction_commit = self._editions.latest()
        metadata = describe_table(self._spark, self.name)
        self._stored = (
            f"{self.name}_{compaction_commit.name}".replace("-", "_")
            if compaction_commit
            else self.name
        )
        self._regrouped_runs = (
            self._editions.replaced_parts() if compaction_commit else set()
        )
        if metadata and not compaction_commit:
            if (
                "# Partition Information" not in metadata
                or self._column not in metadata
            ):
                raise ValueError(f"{self.name} is not partitioned by {self._column}")
        elif self._stored not in metadata.get("View Text", ""):
            Location(self._spark, self._home).make_folder()
            schema_ddl = StructType([*self.schema, self.partition]).toDDL()
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._stored} ({schema_ddl}) USING parquet "
                f"PARTITIONED BY ({self._column}) LOCATION {to_sql_literal(self._home)}"
            )
            self._add_partitions(self._editions.latest_parts())
            if compaction_commit:
                switch_view(self._spark, self.name, f"SELECT * FROM {self._stored}")

    def _partition(self, run: object) -> str:
        return f"PARTITION ({self._column} = {to_sql_literal(run)})"

    def _add_partitions(self, paths_by_run: dict) -> None:
        clauses = [
            f"{self._partition(run)} LOCATION {to_sql_literal(paths_by_run[run])}"
            for run in paths_by_run
        ]
        if clauses:
            self._spark.sql(
                f"ALTER TABLE {self._stored} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _move_partitions(self, paths_by_run: dict) -> None:
        for run, path in paths_by_run.items():
            clause = f"{self._partition(run)} SET LOCATION {to_sql_literal(path)}"
            self._spark.sql(f"ALTER TABLE {self._stored} {clause}")
        self._spark.catalog.refreshTable(self._stored)

    def _publish(self, df: DataFrame, run: object, notes: dict | None = None) -> dict:
        write_fn = enforce_schema(df, self.schema, self.name).write.parquet
        return {
            run: self._editions.part(self._column, run).publish(write_fn, notes).path
        }

    def _writer(self, df: DataFrame, runs: Sequence[object]) -> DataFrameWriter:
        schema = StructType([*self.schema, self.partition])
        conformed_df = enforce_schema(
            df.filter(col(self._column).isin(*runs)), schema, self.name
        )
        return cluster_by_partition(conformed_df, self._column, runs).write.format(
            "parquet"
        )

    def holds(self, run: object) -> bool:
        """Return whether ``run`` was appended, even if since compacted into another partition."""

        def find_partitions() -> list:
            statement = f"SHOW PARTITIONS {self._stored} {self._partition(run)}"
            return self._spark.sql(statement).collect()

        try:
            partitions = find_partitions()
        except AnalysisException:
            # Another job has compacted the table since it was opened, replacing the backing table.
            self._attach()
            partitions = find_partitions()
        return bool(partitions) or str(run) in self._regrouped_runs

    def runs(self) -> set[str]:
        """Return all partition values."""
        partitions = self._spark.sql(f"SHOW PARTITIONS {self._stored}").collect()
        return {unquote(spec.partition("=")[2]) for (spec,) in partitions}

    def notes_of(self, run: object) -> dict:
        """Return the commit metadata for ``run``, or an empty dict if it was never appended."""
        return self._editions.part(self._column, run).notes

    def read(self) -> DataFrame:
        """Read all rows, with the partition column last."""
        return self._spark.table(self.name)

    def append(self, df: DataFrame, run: object, notes: dict | None = None) -> None:
        """Append ``df`` as the partition for ``run``, unless that run was already appended."""
        if self.holds(run):
            _log.info(
                "%s already holds %s %s; nothing is appended",
                self.name,
                self._column,
                run,
            )
        else:
            self._add_partitions(self._publish(df, run, notes))

    def put(self, df: DataFrame, run: object) -> None:
        """Create or overwrite the partition for ``run`` with ``df``."""
        update_catalog = (
            self._move_partitions if self.holds(run) else self._add_partitions
        )
        update_catalog(self._publish(df, run))

    def append_runs(self, df: DataFrame, runs: Sequence[str]) -> None:
        """Like :meth:`append` for several runs in one write; ``df`` needs the partition column."""
        if new_runs := [run for run in runs if not self.holds(run)]:
            writer = self._writer(df, new_runs)
            self._add_partitions(
                self._editions.publish_parts(writer, self._column, new_runs)
            )

    def rewrite_runs(self, df: DataFrame, runs: Sequence[str]) -> None:
        """Overwrite the partitions for ``runs``, swapping them one at a time in the given order."""
        writer = self._writer(df, runs)
        self._move_partitions(self._editions.publish_parts(writer, self._column, runs))

    def regroup(self, target: Column, condition: Column) -> None:
        """Atomically compact the rows matching ``condition`` into the ``target`` partition.

        Only source and target partitions are rewritten, each into as few files as its size allows.
        A run whose rows have moved still counts as appended.
        """
        partition_col = col(self._column)
        partitions_df = (
            self.read().filter(condition).select(explode(array(partition_col, target)))
        )
        affected_partitions = [value for (value,) in partitions_df.distinct().collect()]
        if not affected_partitions:
            return
        affected_df = self.read().filter(partition_col.isin(affected_partitions))
        reassigned_df = affected_df.withColumn(
            self._column, when(condition, target).otherwise(partition_col)
        )
        self._editions.regroup(
            self._writer(reassigned_df, affected_partitions),
            self._column,
            set(map(str, affected_partitions)),
        )
        previous_table = self._stored
        self._attach()
        if previous_table != self.name:
            self._spark.sql(f"DROP TABLE IF EXISTS {previous_table}")


class UnpartitionedTable:
    """An unpartitioned table created outside this library, whose schema and rows are preserved.

    Each run appends files to the table's directory. Columns not in the table schema are dropped.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        self.name = name
        self.schema = schema
        self._spark = spark
        metadata = describe_table(spark, name)
        self._format = metadata["Provider"].lower()
        self._folder = AppendFolder(spark, metadata["Location"])

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._spark.table(self.name)

    def append(self, df: DataFrame, run: object) -> None:
        """Append ``df`` for ``run``, unless that run was already appended."""
        if self._format not in ("parquet", "orc"):
            raise ValueError(f"{self.name} is neither a Parquet nor an ORC table")
        conformed_df = enforce_schema(df, self.schema, self.name).to(self.read().schema)
        self._folder.add(run, conformed_df.write.format(self._format).save)
        self._spark.catalog.refreshTable(self.name)

    def append_runs(self, df: DataFrame, runs: Sequence[str]) -> None:
        """Like :meth:`append` for several runs; ``df`` needs a ``run_id`` column."""
        with cached(df):
            for run in runs:
                self.append(df.filter(col(BY_RUN.name) == run), run)


def open_table(
    spark: SparkSession, name: str, schema: StructType, create: bool = True
) -> AppendTable | UnpartitionedTable:
    """Open a table for appends. It is partitioned by run unless it already exists unpartitioned."""
    if is_unpartitioned_table(describe_table(spark, name)):
        return UnpartitionedTable(spark, name, schema)
    return AppendTable(spark, name, schema, create=create)


def find_table(spark: SparkSession, name: str) -> AppendTable | UnpartitionedTable:
    """Open an existing run or micro-batch table, inferring its schema and partition column."""
    if metadata := describe_table(spark, name):
        schema = spark.table(name).schema
        if is_unpartitioned_table(metadata):
            return UnpartitionedTable(spark, name, schema)
        return AppendTable(spark, name, schema[:-1], schema[-1])
    partition_paths = list(
        Editions(spark, get_table_dir(spark, name)).latest_parts().values()
    )
    if not partition_paths:
        raise ValueError(f"There is no table {name}")
    partition = BY_BATCH if f"/{BY_BATCH.name}=" in partition_paths[0] else BY_RUN
    df = spark.read.parquet(*partition_paths, recursiveFileLookup=True)
    return AppendTable(spark, name, df.schema, partition)
