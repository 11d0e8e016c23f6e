"""Hadoop file system helpers for directories and their ``_SUCCESS`` commit markers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ebbwatch.errors import AlreadyExistsError

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Folder:
    """A path or URI on a Hadoop file system. The path does not have to exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def require_new(self) -> None:
        if self.exists():
            raise AlreadyExistsError(f"{self.path} already exists")

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if not a directory."""
        if not self._file_system.isDirectory(self._hadoop_path):
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path, treated as a glob."""
        matches = self._file_system.globStatus(self._hadoop_path) or []
        return sum(self._size_of(match.getPath()) for match in matches)

    def move_to(self, target: Folder) -> None:
        """Move this directory to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def is_finished(self) -> bool:
        return (self / _SUCCESS_MARKER).exists()

    def mark_finished(self) -> None:
        """Commit the directory with a ``_SUCCESS`` marker. Must be the last step of a write."""
        if not self.is_finished():
            self.write_text(_SUCCESS_MARKER, "")

    def _size_of(self, hadoop_path) -> int:
        """Return the size in bytes, or 0 if the path is gone (e.g. a writer's temp directory)."""
        try:
            return self._file_system.getContentSummary(hadoop_path).getLength()
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return 0

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a new directory that omits ``_SUCCESS``, so the caller must commit."""
    return df.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
