"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or directory path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def beside(self, name: str) -> Location:
        return Location(
            self.spark,
            f"{self._system.makeQualified(self._path).getParent().toString()}/{name}",
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves consistently on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[Location]:
        """Return the sorted paths under this directory that match the glob pattern."""
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [
            Location(self.spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def complete_folders(self) -> list[str]:
        """Return the sorted paths of the immediate subdirectories that contain a ``_SUCCESS`` marker."""
        return [
            marker.path.removesuffix("/_SUCCESS") for marker in self.glob("*/_SUCCESS")
        ]

    def write_once(self, write_fn: Callable[[str], object]) -> None:
        """Call ``replace`` only if this path does not exist, making the write idempotent."""
        if not self.exists():
            self.replace(write_fn)

    def replace(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a hidden staging directory, then rename that directory to this path.

        Readers never see partial output, and a failed write leaves existing data intact. Previous
        contents are retained in a hidden sibling directory.
        """
        suffix = f"{self._path.getName().replace('=', '-')}-{uuid.uuid4().hex}"
        staging_dir = self.beside(f".staged-{suffix}")
        write_fn(staging_dir.path)
        if self.exists():
            self.move_to(self.beside(f".replaced-{suffix}"))
        staging_dir.move_to(self)

    def move_to(self, target: Location) -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete this directory recursively. Use only on scratch directories created by the running application."""
        self._system.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
