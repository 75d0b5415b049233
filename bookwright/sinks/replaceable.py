"""Spark catalog tables that support atomic overwrites and upserts.

Each write creates a new commit and then points the catalog at it in a single metadata operation.
SQL readers therefore never see partial writes, and failed jobs are safe to retry.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from bookwright.files import Location, escape_glob
from bookwright.schema import BOOK, LONG, PROVENANCE, build_schema
from bookwright.sinks.catalog import (
    enforce_schema,
    describe_table,
    get_table_dir,
    is_unpartitioned_table,
    register_table,
    to_sql_literal,
    switch_view,
)
from bookwright.sinks.editions import COMMIT_NAME_PATTERN, Commit, Editions, read_commit

# Subdirectory of a base snapshot that holds its upsert commits. Also the metadata key under which
# each upsert commit lists its predecessors.
_CHANGES = "_changes"

_MERGE_CHANGES_SQL = """
SELECT {columns} FROM {base} AS base LEFT ANTI JOIN {changes} AS changes USING ({key})
UNION ALL
SELECT last.* FROM (SELECT max_by(struct({columns}), change) AS last FROM {changes} GROUP BY {key})
"""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has modified the table since this job read it."""


def _get_upsert_commits(commit: Commit) -> list[str]:
    return [*commit.notes[_CHANGES], commit.name] if _CHANGES in commit.notes else []


class ReplaceTable:
    """An unpartitioned Parquet table with atomic overwrites and upserts.

    A missing table is created empty unless ``create`` is false, as for read-only callers. If only
    the catalog entry is missing, the table is re-registered with its data. ``working`` defines
    internal columns that are stored in the data files but not exposed in the catalog.

    Parquet has no in-place updates. To avoid rewriting the table, :meth:`upsert` stores only the
    changed rows and replaces the catalog table with a merge-on-read view.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        working: StructType | None = None,
        create: bool = True,
    ):
        self.name = name
        self._spark = spark
        self._shown = schema
        self.schema = StructType([*schema, *(working or [])])
        self._home = get_table_dir(spark, name)
        self._editions = Editions(spark, self._home)
        self._last_written: Commit | None = None
        if current_commit := self._in_catalog():
            if extra_columns := set(spark.table(name).columns) - set(self.schema.names):
                raise ValueError(
                    f"Rewriting {name} would lose its columns {sorted(extra_columns)}"
                )
            self.edition = current_commit
        else:
            self._register(create)

    def _register(self, create: bool) -> None:
        base_commit = self._editions.latest()
        if base_commit is None and not create:
            raise ValueError(f"There is no table {self.name}")
        self.edition = base_commit or Commit(f"{self._home}/empty", {})
        if latest_upsert := self._changes.latest():
            self._show_as_view(latest_upsert)
        else:
            Location(self._spark, self.base_path).make_folder()
            register_table(self._spark, self.name, self._shown, self.base_path)

    def _in_catalog(self) -> Commit | None:
        metadata = describe_table(self._spark, self.name)
        if not metadata:
            return None
        if commit_names := list(
            dict.fromkeys(COMMIT_NAME_PATTERN.findall(metadata.get("View Text", "")))
        ):
            path = f"{self._home}/{commit_names[0]}" + (
                f"/{_CHANGES}/{commit_names[-1]}" if commit_names[1:] else ""
            )
        elif (
            is_unpartitioned_table(metadata)
            and metadata["Provider"].lower() == "parquet"
        ):
            path = metadata["Location"]
        else:
            raise ValueError(
                f"{self.name} is not a Parquet table without partitions or buckets"
            )
        location = Location(self._spark, Location(self._spark, path).qualified())
        return read_commit(location) or Commit(location.path, {})

    def refresh(self) -> None:
        """Reload the current commit from the catalog to pick up writes by other jobs."""
        self.edition = self._in_catalog() or self.edition

    @property
    def notes(self) -> dict:
        """The metadata of the current commit; ``previous`` names the commit it replaced."""
        return self.edition.notes

    @property
    def base_path(self) -> str:
        """The directory of the base snapshot, written by the last full overwrite."""
        return self.edition.path.partition(f"/{_CHANGES}/")[0]

    @property
    def upserts(self) -> list[str]:
        """The names of the upsert commits since the last full overwrite."""
        return _get_upsert_commits(self.edition)

    @property
    def _changes(self) -> Editions:
        return Editions(self._spark, f"{self.base_path}/{_CHANGES}")

    def _changed_files(self, commit_names: list[str]) -> str:
        return f"{escape_glob(self.base_path)}/{_CHANGES}/{{{','.join(commit_names)}}}"

    def _with_changes(self, schema: StructType, base: str, changes: str) -> str:
        columns = ", ".join(schema.names)
        return _MERGE_CHANGES_SQL.format(
            columns=columns, key=schema.names[0], base=base, changes=changes
        )

    def _show_as_view(self, commit: Commit) -> None:
        if commit_names := _get_upsert_commits(commit):
            paths = escape_glob(self.base_path), self._changed_files(commit_names)
            query = self._with_changes(
                self._shown, *[f"parquet.`{path}`" for path in paths]
            )
        else:
            columns = ", ".join(self._shown.names)
            query = f"SELECT {columns} FROM parquet.`{escape_glob(commit.path)}`"
        switch_view(self._spark, self.name, query)
        self.edition = commit

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot, including internal columns. Later writes are not reflected.

        ``key_filter`` can filter rows by key before any shuffle.
        """
        base_df = key_filter(
            self._spark.read.schema(self.schema).parquet(self.base_path)
        )
        if not self.upserts:
            return base_df
        reader = self._spark.read.schema(build_schema(self.schema, change=LONG))
        changes_df = key_filter(reader.parquet(self._changed_files(self.upserts)))
        query = self._with_changes(self.schema, "{base}", "{changes}")
        return self._spark.sql(query, base=base_df, changes=changes_df)

    def _publish(
        self,
        history: Editions,
        df: DataFrame,
        metadata: dict,
        previous: Commit | None = None,
    ) -> Commit:
        def write_and_check_conflict(path: str) -> None:
            df.write.parquet(path)
            current_commit = self._in_catalog()
            if current_commit is None or current_commit.name != self.edition.name:
                raise ConcurrentWriteError(
                    f"Another job replaced {self.name} in the meantime"
                )

        inherited_metadata = {
            key: value for key, value in self.notes.items() if key != _CHANGES
        }
        return history.publish(
            write_and_check_conflict,
            inherited_metadata | metadata | {"previous": self.edition.name},
            previous,
        )

    def replace(self, df: DataFrame, metadata: dict | None = None) -> DataFrame:
        """Atomically overwrite the table and update commit metadata; return the new snapshot."""
        last_written = self._last_written
        previous = (
            last_written
            if last_written and last_written.name == self.edition.name
            else None
        )
        conformed_df = enforce_schema(df, self.schema, self.name)
        commit = self._last_written = self._publish(
            self._editions, conformed_df, metadata or {}, previous
        )
        if self._spark.catalog.getTable(self.name).tableType == "VIEW":
            self._show_as_view(commit)
        else:
            self._spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(commit.path)}"
            )
            self._spark.catalog.refreshTable(self.name)
            self.edition = commit
        return self.read()

    def upsert(self, df: DataFrame, metadata: dict | None = None) -> None:
        """Atomically upsert ``df`` and update commit metadata. The key is the table's first column."""
        if "previous" not in self.notes:
            raise ValueError(
                f"{self.name} must be written as a whole before rows can be changed"
            )
        changes_df = enforce_schema(df, self.schema, self.name).withColumn(
            "change", lit(len(self.upserts)).cast(LONG)
        )
        metadata = (metadata or {}) | {_CHANGES: self.upserts}
        self._show_as_view(self._publish(self._changes, changes_df, metadata))


def open_book(spark: SparkSession, name: str, create: bool = True) -> ReplaceTable:
    """Open the curated book. All jobs use this so that none drops another's internal columns."""
    return ReplaceTable(spark, name, BOOK, PROVENANCE, create)
