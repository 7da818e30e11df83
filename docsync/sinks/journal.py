"""An append-only log of small JSON records."""

from __future__ import annotations

from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

from docsync.files import HadoopDirectory

_RECORD_CACHE_SIZE = 64


class Journal:
    """A log of immutable records, numbered consecutively from 1 and stored one per file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)
        self._read_json = lru_cache(_RECORD_CACHE_SIZE)(self._folder.read_json)
        self._known = 0

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:012d}.json"

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the journal is empty.

        Uses exponential search to avoid listing a directory that grows without bound.
        """
        step = 1
        while step:
            if self._folder.has(self._name(self._known + step)):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def read(self, number: int) -> Any:
        return self._read_json(self._name(number))

    def append(self, number: int, record: Any) -> None:
        """Append record `number`; raise `FileExistsError` if another writer already wrote it."""
        self._folder.publish_json(self._name(number), record)
