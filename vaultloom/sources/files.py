"""Small-file I/O and directory listing for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, such as ``hdfs:``, ``s3a:`` or ``file:``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, folder: str) -> list[str]:
        """List the non-hidden names in ``folder``, sorted. Return an empty list if it does not exist."""
        path = self._path(folder)
        if not self._hadoop.exists(path):
            return []
        names = (status.getPath().getName() for status in self._hadoop.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def partitions(self, folder: str, columns: Sequence[str]) -> list[str]:
        """List the partition folders under ``folder`` as sorted relative paths such as ``a=1/b=2``."""
        paths = [""] if columns else []
        for _ in columns:
            paths = [
                f"{parent}{name}/"
                for parent in paths
                for name in self.names(f"{folder}/{parent}")
            ]
        return [path.rstrip("/") for path in paths]

    def absolute(self, location: str) -> str:
        """Fully qualify ``location``. Spark's catalog resolves relative paths against its own directory."""
        return self._hadoop.makeQualified(self._path(location)).toString()

    def exists(self, location: str) -> bool:
        return self._hadoop.exists(self._path(location))

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a unique folder in ``parent`` that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    def delete_folder(self, folder: str) -> None:
        if not self._hadoop.delete(self._path(folder), True):
            raise OSError(f"cannot delete {folder}")

    def move(self, source: str, target: str) -> None:
        """Rename a file. Fails if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_json(self, location: str) -> Any:
        stream = self._hadoop.open(self._path(location))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, location: str, content: Any) -> None:
        """Create a JSON file atomically. Fails if it already exists."""
        temp_path = f"{location.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_path, location)
