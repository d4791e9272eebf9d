"""Distribute the library to executors so that Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_application_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors, once per application, for operators that run Python in tasks.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_application_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
        HadoopFileSystem(spark).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_application_ids.add(sc.applicationId)
