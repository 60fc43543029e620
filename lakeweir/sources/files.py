"""Lightweight file operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A file or directory in shared cluster storage. Intended for marker files and listings, not for bulk data."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        """The parent directory."""
        return SharedPath(
            self.spark, self.uri.rpartition("/")[0] if "/" in self.uri else "."
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory. The path must exist."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).isDirectory()

    def children(self) -> list[SharedPath]:
        """Return the directory entries sorted by name, or an empty list if the directory doesn't exist."""
        return [self / status.getPath().getName() for status in self._statuses()]

    def last_child(self, pattern: str) -> SharedPath | None:
        """Return the last entry, in name order, that matches a glob pattern."""
        statuses = self._statuses(pattern)
        return self / statuses[-1].getPath().getName() if len(statuses) else None

    def size_bytes(self) -> int:
        """Return the total size of all files at or below this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def modification_times(self) -> dict[str, float]:
        """Map each directory entry to its modification time in epoch seconds, using the storage system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._statuses()
        }

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a file containing ``text``. Raises ``FileExistsError`` if it already exists."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        temp_file.write_text(text)
        try:
            temp_file.move_to(self)
        except FileExistsError:
            temp_file.remove()
            raise

    def move_to(self, destination: SharedPath) -> None:
        """Rename this path to ``destination``, which must not exist."""
        fs, path = self._resolve()
        _, target = destination._resolve()
        if fs.exists(target) or not fs.rename(path, target):
            raise FileExistsError(f"Cannot move {self} to {destination}")

    def remove(self) -> None:
        """Recursively delete this path. Use only on files and directories created by the current job."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _statuses(self, pattern: str = "*") -> Sequence[JavaObject]:
        fs, path = SharedPath(
            self.spark, f"{escape_glob(self.uri)}/{pattern}"
        )._resolve()
        return fs.globStatus(path) or []

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
