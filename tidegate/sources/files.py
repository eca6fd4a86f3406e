"""Hadoop FileSystem helpers for listing folders and managing marker files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, subpath: str) -> str:
        return f"{self.path}/{subpath}"

    def names(self, subpath: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        return [name for (name,) in self.find(subpath, "*")]

    def find(self, subpath: str, *patterns: str) -> list[tuple[str, ...]]:
        """Glob a subfolder in one call and return the relative path components of each match."""
        escaped_path = re.sub(r"[*?\[\]{}]", r"\\\g<0>", self / subpath)
        entries = self._file_system.globStatus(
            self._path_class("/".join([escaped_path, *patterns]))
        )
        if not entries:
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent = paths[0].toString().rsplit("/", len(patterns))[0]
        return [
            tuple(path.split("/"))
            for path in f",{listing[1:-1]}".split(f",{parent}/")[1:]
        ]

    def modification_times(self, subpath: str) -> dict[str, float]:
        """Return the modification time of each entry in a subfolder, in epoch seconds."""
        entries = self._file_system.listStatus(self._path_class(self / subpath))
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def make(self, subpath: str) -> None:
        """Create a subfolder if it does not exist."""
        self._file_system.mkdirs(self._path_class(self / subpath))

    def touch(self, subpath: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._file_system.create(self._path_class(self / subpath), False).close()

    @contextmanager
    def marker(self, subpath: str) -> Iterator[Callable[[], None]]:
        """Create an empty marker file, yield a function that rewrites it, and delete it on exit."""
        path = self._path_class(self / subpath)
        self.touch(subpath)
        try:
            yield lambda: self._file_system.create(path, True).close()
        finally:
            self._file_system.delete(path, False)

    def write_in_steps(
        self, df: DataFrame, column: str, steps: Iterable[int]
    ) -> Iterator[int]:
        """Write all partitions in one pass, then move each to ``step-<n>`` and yield its number."""
        df.write.partitionBy(column).parquet(self / "_waiting")
        for step in steps:
            pending_dir = f"_waiting/{column}={step}"
            self.make(pending_dir)
            source, target = (
                self._path_class(self / name) for name in (pending_dir, f"step-{step}")
            )
            if not self._file_system.rename(source, target):
                raise OSError(f"could not move {pending_dir} in {self.path}")
            yield step

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield a unique temporary path in this folder and delete it recursively on exit."""
        path = self / f"temporary-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._file_system.delete(self._path_class(path), True)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI as returned by ``DataFrame.inputFiles``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )
