"""Small-file I/O and directory listings on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._path_type(self._root, name)

    def has(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._root).isFile()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._system.globStatus(self._path(pattern)) or []
        )

    def _statuses(self) -> Iterator:
        listing = self._system.listFiles(self._root, True)
        while listing.hasNext():
            yield listing.next()

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the size of every file under the directory, recursively."""
        return (status.getLen() for status in self._statuses())

    def file_names(self) -> Iterator[str]:
        """Lazily yield the path of every file under the directory, with the directory prefix removed."""
        root_prefix = self._system.makeQualified(self._root).toString().rstrip("/")
        return (
            status.getPath().toString().removeprefix(root_prefix)
            for status in self._statuses()
        )

    @contextmanager
    def temporary_child(
        self, prefix: str, keep_on_failure: bool = False
    ) -> Iterator[str]:
        """Create a temporary subdirectory and delete only that subdirectory on exit."""
        temp_dir = self._path(f"{prefix}-{uuid.uuid4().hex}")
        should_keep = keep_on_failure
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
            should_keep = False
        finally:
            if not should_keep:
                self._system.delete(temp_dir, True)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write. The file must not already exist."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(self._path(name).toString())
