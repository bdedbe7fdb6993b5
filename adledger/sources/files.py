"""Path helpers for small metadata files on any file system that Spark supports."""

from __future__ import annotations

import secrets
import uuid
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession


def isolated_attempt_options() -> dict[str, int]:
    """Return writer options that give a job its own directory for uncommitted files.

    By default all jobs share `_temporary/0`, so an append would commit files left by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location):
        self.spark = spark
        self.path = str(path)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists. File system errors propagate."""
        return self._fs.exists(self._hadoop_path)

    def entries(self) -> dict[str, int]:
        """Map each directory entry's name to its modification time in epoch milliseconds."""
        if not self.exists():
            return {}
        statuses = self._fs.listStatus(self._hadoop_path)
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, creating parent directories as needed."""
        stream = self._fs.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        self.write_bytes(text.encode())

    def create_text(self, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        temp_file.write_text(text)
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename this file or directory to `target`."""
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self} to {target}")

    def fresh(self, prefix: str) -> TempLocation:
        """Return a new, unique path in this directory."""
        return TempLocation(self, prefix)


class TempLocation(Location):
    """A randomly named path owned by this process. Only these paths may be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent / self.name)

    def remove(self) -> None:
        """Recursively delete this path."""
        self._fs.delete(self._hadoop_path, True)
