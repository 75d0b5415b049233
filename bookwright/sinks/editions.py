"""Commit protocol for replacing outputs atomically.

Spark's overwrite mode deletes before it writes, so a failed job loses the output, and a job cannot
overwrite its own input. Instead, each write goes to a new numbered ``edition-*`` subdirectory and
is committed by adding a marker file. Readers use the latest directory that has the marker.
Older commits are retained until their owner deletes them.

An incremental output has one partition per run, such as ``run_id=7``, each with its own commit
history. Writing one partition therefore never reads or lists the others.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from bookwright.files import Location

_log = logging.getLogger(__name__)

COMMIT_MARKER = "_PUBLISHED"

COMMIT_NAME_PATTERN = re.compile(r"edition-\d{8}-\w+")
_COMMIT_GLOB = f"edition-{'[0-9]' * 8}-*"
_PARTITION_COMMIT_GLOB = f"*=*/{_COMMIT_GLOB}"

# Multi-partition writes are staged here before each partition is moved to its final location.
_STAGING_DIR = "_drafts"

# Metadata keys of a top-level commit: the partition commits it supersedes, and the partitions of
# earlier top-level commits that remain active. Both list paths relative to the output directory.
_REPLACES, _KEEPS = "replaces", "keeps"


@dataclass(frozen=True)
class Commit:
    """A completed write and the job progress metadata (``notes``) committed atomically with it."""

    path: str
    notes: dict

    @property
    def name(self) -> str:
        """The name of the commit directory."""
        return self.path.rpartition("/")[2]


def read_commit(location: Location) -> Commit | None:
    """Return the commit at ``location``, or None if it is missing or incomplete."""
    marker = location / COMMIT_MARKER
    if location.is_folder() and marker.exists():
        return Commit(location.path, json.loads(marker.read_text()))
    return None


def partition_dir_name(column: str, value: object) -> str:
    """Return the ``column=value`` directory name for a partition, URL-encoding the value."""
    return f"{column}={quote(str(value), safe='')}"


def _parse_partition_value(path: str) -> str:
    """Extract and decode the partition value from a relative path."""
    return unquote(path.partition("=")[2].partition("/")[0])


def cluster_by_partition(
    df: DataFrame, column: str, values: Collection[str]
) -> DataFrame:
    """Rebalance by the partition column to avoid writing one file per task per partition.

    Spark splits skewed partitions across tasks. A single partition value needs no shuffle.
    """
    return df.hint("rebalance", column) if len(values) > 1 else df


class Editions:
    """The commit history of an output directory and its partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)

    def part(self, column: str, value: object) -> "Editions":
        """Return the commit history of one partition."""
        return Editions(self._spark, self._absolute(partition_dir_name(column, value)))

    def _absolute(self, path: str) -> str:
        return f"{self._folder.path}/{path}"

    def _names(self) -> list[str]:
        return [
            name for name in self._folder.names() if COMMIT_NAME_PATTERN.fullmatch(name)
        ]

    def latest(self) -> Commit | None:
        """Return the latest commit, if any, skipping failed and in-progress writes."""
        commits = (read_commit(self._folder / name) for name in reversed(self._names()))
        return next(filter(None, commits), None)

    @property
    def notes(self) -> dict:
        """The metadata of the latest commit."""
        commit = self.latest()
        return commit.notes if commit else {}

    def _published(self, pattern: str) -> list[str]:
        markers = self._folder.matching(f"{pattern}/{COMMIT_MARKER}")
        return [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]

    def _current_parts(self) -> dict[str, str]:
        partition_commits = {
            _parse_partition_value(path): path
            for path in self._published(_PARTITION_COMMIT_GLOB)
        }
        root_commit = self.latest()
        if root_commit is None:
            return partition_commits
        compacted_paths = [
            *root_commit.notes.get(_KEEPS, []),
            *self._folder.matching(f"{root_commit.name}/*=*"),
        ]
        replaced_paths = set(root_commit.notes.get(_REPLACES, []))
        active_paths = [
            *compacted_paths,
            *[
                path
                for path in partition_commits.values()
                if path not in replaced_paths
            ],
        ]
        return {_parse_partition_value(path): path for path in active_paths}

    def latest_parts(self) -> dict[str, str]:
        """Map each partition value to its current data directory."""
        return {
            value: self._absolute(path) for value, path in self._current_parts().items()
        }

    def replaced_parts(self) -> set[str]:
        """Return the partition values whose commits were superseded by a top-level commit."""
        return set(map(_parse_partition_value, self.notes.get(_REPLACES, [])))

    def current_paths(self) -> list[str]:
        """Return the current data paths, or the directory itself if it is unversioned."""
        root_commit = self.latest()
        partition_paths = list(self.latest_parts().values())
        if root_commit and _KEEPS not in root_commit.notes:
            return [root_commit.path, *partition_paths]
        write_attempt_globs = (
            _COMMIT_GLOB,
            _PARTITION_COMMIT_GLOB,
            f"{_STAGING_DIR}/*",
        )
        if not partition_paths and any(map(self._folder.matching, write_attempt_globs)):
            raise FileNotFoundError(
                f"No write to {self._folder.path} has been completed"
            )
        return partition_paths or [self._folder.path]

    def superseded(self) -> list[str]:
        """Return the paths of commits that readers and jobs no longer need."""
        committed_paths = [
            *self._published(_COMMIT_GLOB),
            *self._published(_PARTITION_COMMIT_GLOB),
        ]
        partition_paths = self._current_parts().values()
        root_commit = self.latest()
        active_paths = {
            *partition_paths,
            *[path.partition("/")[0] for path in partition_paths],
            root_commit and root_commit.name,
        }
        return [
            self._absolute(path) for path in committed_paths if path not in active_paths
        ]

    def _next(self, previous: Commit | None = None) -> Location:
        last_name = (
            previous.name if previous else max(self._names(), default="edition-0")
        )
        return (
            self._folder
            / f"edition-{int(last_name.split('-')[1]) + 1:08d}-{uuid.uuid4().hex[:8]}"
        )

    def publish(
        self,
        write_fn: Callable[[str], None],
        metadata: dict | None = None,
        previous: Commit | None = None,
    ) -> Commit:
        """Call ``write_fn`` with a new directory path and commit the output if it succeeds.

        A caller that wrote the latest commit can pass it as ``previous`` to skip a directory listing.
        """
        target = self._next(previous)
        write_fn(target.path)
        commit = Commit(target.path, metadata or {})
        (target / COMMIT_MARKER).create_text(json.dumps(commit.notes))
        _log.info("Published %s", commit.path)
        return commit

    def note(self, metadata: dict) -> None:
        """Publish a metadata-only commit."""
        self.publish(lambda path: Location(self._spark, path).make_folder(), metadata)

    def publish_whole(self, write_fn: Callable[[str], None]) -> Commit:
        """Like :meth:`publish`, but also supersede all existing partitions."""
        return self.publish(
            write_fn, {_REPLACES: self._published(_PARTITION_COMMIT_GLOB)}
        )

    def publish_parts(
        self, writer: DataFrameWriter, column: str, values: Collection[str]
    ) -> dict[str, str]:
        """Commit a partition for each of ``values``, even if empty; return the paths by value."""
        staging_dir = self._folder / _STAGING_DIR / uuid.uuid4().hex
        writer.partitionBy(column).save(staging_dir.path)
        staged = {
            _parse_partition_value(name): staging_dir / name
            for name in staging_dir.matching("*=*")
        }

        def commit_partition(value: str) -> Commit:
            source = staged.get(value) or staging_dir / partition_dir_name(
                column, value
            )
            source.make_folder()
            partition = self.part(column, value)
            return partition.publish(
                lambda path: source.move_to(Location(self._spark, path))
            )

        return {value: commit_partition(value).path for value in values}

    def regroup(
        self, writer: DataFrameWriter, column: str, values: Collection[str]
    ) -> None:
        """Atomically replace the partitions in ``values`` with those that ``writer`` produces."""
        metadata = {_REPLACES: self.notes.get(_REPLACES, []), _KEEPS: []}
        for value, path in self._current_parts().items():
            was_compacted = COMMIT_NAME_PATTERN.match(path)
            if value in values and not was_compacted:
                metadata[_REPLACES].append(path)
            elif value not in values and was_compacted:
                metadata[_KEEPS].append(path)
        self.publish(writer.partitionBy(column).save, metadata)
