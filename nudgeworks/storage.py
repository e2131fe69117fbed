"""Path utilities for any Hadoop-compatible file system: HDFS, object stores or local disk."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class StoragePath:
    """A fully qualified path, resolved with the session's Hadoop configuration.

    Intended for listings and small metadata files. Table data is always read and written by Spark.
    """

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._java_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._java_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def covers(self, other: StoragePath) -> bool:
        """Return whether `other` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{self._text.rstrip('/')}/")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def is_hidden(self) -> bool:
        """Return whether Spark's readers skip files with this name."""
        return (
            self.name.startswith(".")
            or self.name.startswith("_")
            and "=" not in self.name
        )

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def as_uri(self) -> str:
        return self._path.toUri().toString()

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, so that readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)

    def expanded(self) -> list[StoragePath]:
        """Return this path if it exists; otherwise expand it as a glob pattern."""
        if self.exists():
            return [self]
        entries = self._fs.globStatus(self._path) or []
        return [
            StoragePath(self._spark, entry.getPath().toString()) for entry in entries
        ]

    def names(self, files_only: bool = False) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._path)
        return sorted(
            e.getPath().getName() for e in entries if not files_only or e.isFile()
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        return [
            entry.getPath().toString()[len(self._text) + 1 :]
            for entry in self._glob(pattern)
        ]

    def last_match(self, pattern: str) -> StoragePath | None:
        """Return the last glob match in sort order, or None if nothing matches."""
        entries = self._glob(pattern)
        return self / entries[len(entries) - 1].getPath().getName() if entries else None

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def can_concatenate(self) -> bool:
        """Return whether the file system natively supports concatenating files."""
        return self._plain_fs().hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence[StoragePath]) -> None:
        """Create this file by concatenating `parts` in order. They must be in the same folder."""
        sources = self._spark.sparkContext._gateway.new_array(
            self._java_path, len(parts)
        )
        for i, part in enumerate(parts):
            sources[i] = part._path
        self._plain_fs().create(self._path, False).close()
        self._plain_fs().concat(self._path, sources)

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first `limit` bytes of a file of any size."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(limit) if limit else stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content, indent=1).encode())

    def publish_json(self, content: Any) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_file = StoragePath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_file.write_json(content)
        temp_file.move_to(self)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._java_path(self.as_pattern(), pattern)) or []

    def _plain_fs(self):
        """Return the raw file system, bypassing Hadoop's checksum layer on local disks."""
        return (
            self._fs.getRawFileSystem() if self._text.startswith("file:") else self._fs
        )


class OwnedFolder(StoragePath):
    """A uniquely named folder that this process creates and can therefore safely delete."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class OwnedFile(StoragePath):
    """A new JSON file that this process creates and can therefore safely delete."""

    def __init__(self, path: StoragePath, content: Any):
        super().__init__(path._spark, path)
        self.publish_json(content)

    def remove(self) -> None:
        self._fs.delete(self._path, False)
