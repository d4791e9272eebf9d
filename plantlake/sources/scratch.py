"""Scratch space on storage shared by all executors.

Intermediate results are written there rather than cached on executors, so losing an executor only reruns its tasks.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from plantlake.session import is_local_session, with_settings
from plantlake.sources.files import HadoopFileSystem, ManagedFolders
from plantlake.sources.parquet import read_parquet, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[str, str] = {}
_lock = threading.Lock()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    key = f"{spark.sparkContext.applicationId} {shared_folder}"
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = HadoopFileSystem(spark).make_transient_folder(
                shared_folder, "plantlake"
            )
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is cleaned up when the application exits.

    The setting is optional only in local mode, which falls back to the system's temporary directory.
    """
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder that is deleted after the ``with`` block, so long-running streams don't leak files."""
    folders = ManagedFolders(HadoopFileSystem(spark), _get_application_folder(spark))
    try:
        yield folders.new()
    finally:
        folders.remove_all()


@contextmanager
def staged(
    rows: DataFrame, **measures: str
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Materialize rows for the duration of a ``with`` block. Yields them with the SQL aggregates in ``measures``."""
    with temporary_folder(rows.sparkSession) as folder:
        metrics = write_parquet(rows, folder, measures)
        yield read_parquet(rows.sparkSession, [folder], rows.schema), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows in scratch space for reuse by several downstream jobs.

    The files are kept until the application exits, since the returned DataFrame reads them lazily. Use
    :func:`staged` when the result is only needed within a block.
    """
    return materialize_with_count(rows)[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    folder = new_scratch_path(rows.sparkSession, "rows")
    row_count = write_parquet(rows, folder)["row_count"]
    return read_parquet(rows.sparkSession, [folder], rows.schema), row_count


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for large shuffles: delete shuffle files without waiting for garbage collection."""
    folder = new_scratch_path(rows.sparkSession, "rows")
    with_settings(rows, _SHUFFLE_CLEANUP_SETTINGS).write.parquet(folder)
    return read_parquet(rows.sparkSession, [folder], rows.schema)
