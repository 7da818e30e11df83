"""Read and write small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A local or remote directory, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def _at(self, name: str) -> Any:
        return self._new_path(f"{self.uri}/{name}")

    def create(self) -> HadoopDirectory:
        self._fs.mkdirs(self._new_path(self.uri))
        return self

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        entries = self._fs.listStatus(self._new_path(self.uri)) if self.has("") else []
        return sorted(entry.getPath().getName() for entry in entries)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Intended for entries the caller has just created."""
        self._fs.delete(self._at(name), True)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        self.publish(name, json.dumps(value).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it.

        Raises `FileExistsError` if the file already exists. This is not a lock: two concurrent
        writers publishing the same name may both succeed.
        """
        temp_path = self._at(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name} was written by another writer")
