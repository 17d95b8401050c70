"""Small-file operations on any file system accessible to the Spark session."""

import re
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession

# Matches the generated name of a `NewFolder`.
RANDOM_NAME_PATTERN = re.compile(r"\b[0-9a-f]{32}\b")
# The tables are mostly repetitive text, which zstd compresses much better than Spark's default codec.
# Partitioned writes keep the session's codec because they run in every micro-batch, where speed matters more.
PARQUET_CODEC = "zstd"
# Dictionary encoding and statistics take about half the write time for wide text rows. Files are larger without them.
FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        path = self._java("org.apache.hadoop.fs.Path")(location)
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    @property
    def uri(self) -> str:
        """The fully qualified URI."""
        return self._path.toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the entry names matching a glob pattern, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        glob_filter = self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path, glob_filter)
        ]

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        if not self._files.exists(target_path):
            raise OSError(f"could not create {self.uri}/{name}")
        return False

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)


class NewFolder(Folder):
    """A directory with a unique random name. Only this class supports deletion, as it holds no pre-existing data."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid4().hex}")

    def subfolders(self, pattern: str) -> list["NewFolder"]:
        """Return the immediate subdirectories matching a glob pattern. They are also new, so they can be deleted."""
        children = {name: copy(self) for name in self.names(pattern)}
        for name, folder in children.items():
            folder._path = self._child(name)
        return list(children.values())

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
