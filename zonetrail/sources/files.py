"""Marker file and directory listing utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PARQUET_MAGIC = b"PAR1"


class Location:
    """A path on HDFS, an object store or a local disk, accessed through Hadoop's ``FileSystem``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def absolute(self) -> Location:
        """Return the fully qualified location, with its scheme and absolute path."""
        return Location(
            self._spark, self._fs.makeQualified(self._hadoop_path).toString()
        )

    def make_folder(self) -> str:
        """Create this directory if it does not exist and return its fully qualified URI."""
        self._fs.mkdirs(self._hadoop_path)
        return self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(s.getPath().toString().split("/")[-depth:]) for s in statuses
        )

    def first_data_file(self) -> Location | None:
        """Return this path if it is a file, otherwise the first non-hidden file under it, if any."""
        if self._fs.getFileStatus(self._hadoop_path).isFile():
            return self
        children = self._fs.listStatusIterator(self._hadoop_path)
        while children.hasNext():
            name = children.next().getPath().getName()
            if not name.startswith(("_", ".")) and (
                data_file := (self / name).first_data_file()
            ):
                return data_file
        return None

    def holds_parquet(self) -> bool:
        """Check whether the data is Parquet, using magic bytes rather than the file extension."""
        sample = self.first_data_file()
        return (
            sample is not None and sample._read(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
        )

    def read_text(self) -> str | None:
        """Return the contents of a marker file, or ``None`` if it does not exist."""
        if not self.exists():
            return None
        return self._read(self._fs.getFileStatus(self._hadoop_path).getLen()).decode()

    def read_json(self) -> dict:
        """Parse a JSON marker file, returning ``{}`` if it is missing or partially written."""
        try:
            return json.loads(self.read_text() or "{}")
        except json.JSONDecodeError:
            return {}

    def write_json(self, value: dict) -> None:
        self.write_text(json.dumps(value))

    def write_text(self, text: str, overwrite: bool = True) -> None:
        """Write a marker file; without ``overwrite``, raise ``FileExistsError`` if it exists."""
        try:
            stream = self._fs.create(self._hadoop_path, overwrite)
        except Py4JJavaError as error:
            if not overwrite and self.exists():
                raise FileExistsError(self.path) from error
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def fingerprint(self) -> str:
        """Return the path, size and modification time as a string for change detection."""
        size = self._fs.getContentSummary(self._hadoop_path).getLength()
        return f"{self.path} {size} {self.modified_at()}"

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime() / 1000

    def _read(self, length: int) -> bytes:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()


class OwnedFolder(Location):
    """A directory that the current run created and is therefore allowed to delete."""

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)


class TemporaryFolder(OwnedFolder):
    """A new, uniquely named directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)
