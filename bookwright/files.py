"""File system utilities for any Hadoop-compatible storage that Spark can access."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory, accessed through Hadoop with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._store = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._store.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._store.isDirectory(self._path)

    def _relative(self, file_statuses, depth: int) -> list[str]:
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(file_statuses)
        # Concatenate the paths in the JVM to avoid two Py4J calls per entry.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.splitlines()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this path is not a directory."""
        return (
            self._relative(self._store.listStatus(self._path), 1)
            if self.is_folder()
            else []
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a wildcard glob."""
        if not self.is_folder():
            return []
        glob_location = Location(self.spark, f"{escape_glob(self.path)}/{pattern}")
        return self._relative(
            self._store.globStatus(glob_location._path), pattern.count("/") + 1
        )

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._store.mkdirs(target._path.getParent())
        if target.exists() or not self._store.rename(self._path, target._path):
            raise OSError(f"Could not create {target.path}")

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        stream = self._store.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
