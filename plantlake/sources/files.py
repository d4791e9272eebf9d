"""Small-file and folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that takes string paths and uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._filter_class = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._settings = spark._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create the folder {path}")

    def make_transient_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        fs, hadoop_path = self.locate(path)
        fs.deleteOnExit(hadoop_path)
        return self.qualified(path)

    def entries(self, folder: str, pattern: str = "[!._]*") -> list[str]:
        """List the paths in a folder whose names match a glob. Intended for subfolders: Spark lists data files itself."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().toString()
            for entry in fs.listStatus(hadoop_path, self._filter_class(pattern))
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        fs, hadoop_path = self.locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by renaming a temporary file. Fails if the file already exists."""
        temp_path = f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_path, text.encode())
        self.rename(temp_path, path)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Fails if the file already exists."""
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class ManagedFolders:
    """Allocates and tracks unique folder paths, and restricts deletion to those folders."""

    def __init__(self, files: HadoopFileSystem, parent: str):
        self._files = files
        self._parent = parent
        self._made: list[str] = []

    def new(self) -> str:
        """Allocate and return a unique folder path."""
        self._made.append(folder := f"{self._parent}/{uuid.uuid4().hex}")
        return folder

    def remove_among(self, candidates: Collection[str]) -> list[str]:
        """Delete the tracked folders and partition subfolders listed in ``candidates``, and return their paths."""
        managed_paths = (
            path
            for folder in self._made
            for path in [folder, *self._files.entries(folder, "*=*")]
        )
        removed = [path for path in managed_paths if path in candidates]
        self._remove(removed)
        return removed

    def remove_all(self) -> None:
        """Recursively delete all tracked folders."""
        self._remove(self._made)
        self._made = []

    def _remove(self, paths: list[str]) -> None:
        for path in paths:
            fs, hadoop_path = self._files.locate(path)
            fs.delete(hadoop_path, True)
