"""File system helpers for tables on any Hadoop-compatible storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, a file stream ignores new files over a week older than the latest file it has seen.
ANY_FILE_AGE = {"maxFileAge": "365000d"}


class Folder:
    """A path on any Hadoop-compatible file system. Supports create and rename, but never deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def size_in_bytes(self) -> int:
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def labelled(self, partition_col: str) -> list[str]:
        """List the partition values of subdirectories named ``partition_col=<number or date>``."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid a Py4J call per entry.
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return re.findall(rf"/{partition_col}=([\d-]+)[,}}]", listing)

    def numbered(self, partition_col: str) -> list[int]:
        """List the integer values of subdirectories named ``partition_col=<number>``, ascending."""
        return sorted(map(int, self.labelled(partition_col)))

    def rename(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def written_atomically(self) -> Iterator[str]:
        """Yield a hidden sibling staging path and rename it to this path if the write succeeds."""
        staging_dir = Folder(
            self.spark, f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
        )
        yield staging_dir.path
        staging_dir.rename(self)
