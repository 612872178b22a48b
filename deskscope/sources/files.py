"""Directory and small text file utilities for any Spark-supported file system (HDFS, object stores, local)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from deskscope.session import new_checkpoint_path


class MissingInputError(FileNotFoundError):
    """Raised when a job's input has not been delivered or published yet."""


class HadoopFileSystem:
    """Thin wrapper around the Hadoop FileSystem operations that have no DataFrame API equivalent."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory. The path must exist."""
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def remove_folder(self, path: str) -> None:
        """Delete a directory recursively."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        fs, temp_path = self._resolve(f"{path}.pending")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path accessible to all executors, and delete it on exit."""
    temp_dir = new_checkpoint_path(spark)
    try:
        yield temp_dir
    finally:
        HadoopFileSystem(spark).remove_folder(temp_dir)
