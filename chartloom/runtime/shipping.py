"""Distribute this library to executors so that Python workers can import it."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from chartloom.runtime.filesystem import SharedPath
from chartloom.runtime.scratch import new_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and ship them to the executors, once per application.

    Do nothing if the library was imported from an archive, as ``--py-files`` already shipped it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                name = module.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, module.read_bytes())
        archive_path = f"{new_scratch_folder(spark, 'library')}.zip"
        SharedPath(spark, archive_path).publish(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_contexts.add(spark.sparkContext)
