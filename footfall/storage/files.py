"""Path utilities for any file system supported by the session's Hadoop configuration."""

import copy
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the input path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(path))


class Folder:
    """Hadoop path wrapper for file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified = self._path_of(path)
        self._system = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(unqualified).toString().rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def _path(self):
        return self._path_of(f"{self.uri}/")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def names_after(self, prefix: str) -> list[str]:
        """Return the entry names that start with ``prefix``, with the prefix removed."""
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def _glob(self, pattern: str) -> dict:
        statuses = (
            self._system.globStatus(self._path_of(f"{escape_glob(self.uri)}/{pattern}"))
            or ()
        )
        return {
            status.getPath().toString().removeprefix(f"{self.uri}/"): status
            for status in statuses
        }

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        return list(self._glob(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each matching file, keyed by relative path."""
        return {path: status.getLen() for path, status in self._glob(pattern).items()}

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def make(self) -> "Folder":
        self._system.mkdirs(self._path)
        return self

    def mark(self, name: str) -> bool:
        """Create an empty marker file in this directory. Return False if it already exists."""
        return self._system.createNewFile((self / name)._path)

    def write_file(self, name: str, content: bytes) -> "Folder":
        """Create a small file in this directory."""
        stream = self._system.create((self / name)._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self / name

    def move(self, path: str, target: "Folder") -> None:
        """Move a file under this directory to the same relative path under ``target``."""
        destination = (target / path)._path
        self._system.mkdirs(destination.getParent())
        if not self._system.rename((self / path)._path, destination):
            raise OSError(f"could not move {path} to {target.uri}")

    def _make_new(self, name: str) -> "Folder":
        child = self / name
        if child.exists():
            raise FileExistsError(child.uri)
        return child.make()

    def make_temporary(self, name: str) -> "Folder":
        """Create a subdirectory that is deleted when the application exits."""
        child = self._make_new(name)
        self._system.deleteOnExit(child._path)
        return child

    @contextmanager
    def work_folder(self, name: str) -> Iterator["Folder"]:
        """Yield a new subdirectory that is deleted on success and retained on failure."""
        child = self._make_new(name)
        yield child
        self._system.delete(child._path, True)
