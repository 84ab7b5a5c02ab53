"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def qualified(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._store.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._store.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._store.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._store.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, content: str) -> None:
        self.publish(content.encode("utf-8"))

    def publish(self, content: bytes) -> None:
        """Write a small file atomically, without overwriting an existing file."""
        folder = self._location.rsplit("/", 1)[0]
        temp_file = SharedPath(self._spark, f"{folder}/_draft-{uuid.uuid4().hex}")
        stream = self._store.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.rename(self._location)

    def rename(self, location: str) -> None:
        """Rename this file or folder to ``location``, which must not already exist."""
        target = SharedPath(self._spark, location)
        if target.exists() or not self._store.rename(self._path, target._path):
            raise FileExistsError(location)

    def remove(self) -> None:
        self._store.delete(self._path, True)
