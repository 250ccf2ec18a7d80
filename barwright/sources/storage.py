"""Path operations on any file system Spark is configured for: local, HDFS or an object store."""

import os
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import SparkSession

Path = str | os.PathLike


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: Path):
        self.spark = spark
        self.path = os.fspath(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def folder(self) -> "Location":
        """Return the parent folder if this is a file, otherwise this location."""
        is_file = self._system.getFileStatus(self._path).isFile()
        return (
            Location(self.spark, self._path.getParent().toString() or ".")
            if is_file
            else self
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        return self.uri.startswith(other.uri) or other.uri.startswith(self.uri)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of this folder's entries that match a glob pattern."""
        if not self.exists():
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._system.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self) -> Iterator["Location"]:
        """Lazily walk the files that Spark would read here, skipping markers and hidden files."""
        if self._system.getFileStatus(self._path).isFile():
            yield self
            return
        entries = self._system.listStatusIterator(self._path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield from self.child(name).data_files()

    def read(self, limit: int = 2**31 - 1) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        file = parquet.util.HadoopInputFile.fromPath(self._path, self._system.getConf())
        reader = parquet.ParquetFileReader.open(file)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Move to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def make_folder(self) -> None:
        """Create this folder, which must not exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and delete it when the application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders the caller wrote in the same run."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    @cached_property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, with a trailing slash."""
        return (
            self._system.makeQualified(self._path).toUri().toASCIIString().rstrip("/")
            + "/"
        )
