"""Distribute this package to the executors for tasks that run Python code."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from docsync.files import HadoopDirectory
from docsync.workspace import get_shared_dir

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so tasks can import it without installing it.

    Skipped if the package was loaded from an archive, as with `--py-files`, since the executors
    already have it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
        archive_name = f"docsync-{uuid4().hex}.zip"
        shared_dir.publish(archive_name, buffer.getvalue())
        sc.addPyFile(f"{shared_dir.uri}/{archive_name}")
        _shipped_contexts.add(sc)
