"""Lightweight metadata operations on Hadoop-compatible file systems."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on local disk, HDFS or an object store, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the percent-encoded URI in the format that Spark scans report."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def exists(self) -> bool:
        """Return whether the path exists or, as a glob pattern, has any matches."""
        return self._files.exists(self._path) or bool(
            self._files.globStatus(self._path)
        )

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def count(self, pattern: str | None = None) -> int:
        """Count directory entries, optionally filtering their names by a glob ``pattern``."""
        if not self._files.exists(self._path):
            return 0
        if pattern is None:
            return len(self._files.listStatus(self._path))
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return len(self._files.listStatus(self._path, glob_filter))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        staging_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(self._path) and self._files.rename(
            staging_path, self._path
        ):
            return True
        self._files.delete(staging_path, False)
        return False

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging path that replaces this path if the block exits without error.

        The old data is backed up alongside as ``_<name>.replaced-<id>``, which Spark readers skip.
        """
        parent, _, name = str(self).rpartition("/")
        staging_path, backup_path = (
            HadoopPath(self._spark, f"{parent}/_{name}.{state}-{uuid4().hex}")
            for state in ("draft", "replaced")
        )
        try:
            yield str(staging_path)
        except BaseException:
            self._files.delete(staging_path._path, True)
            raise
        for source, target in ((self, backup_path), (staging_path, self)):
            if not self._files.rename(source._path, target._path):
                raise OSError(f"could not move {source} to {target}")
        self._spark.catalog.refreshByPath(str(self))


class TempDirectory(HadoopPath):
    """A uniquely named temporary directory under ``parent``, deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/tallymill-{label}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
