"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

import json
import time
import uuid
from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `root`. Never overwrites or deletes pre-existing paths."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def age(self, path: str) -> timedelta:
        """Return the time since a file or directory was last modified."""
        modified_at = (
            self._system.getFileStatus(self._path(path)).getModificationTime() / 1_000
        )
        return timedelta(seconds=time.time() - modified_at)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> Callable[[], object]:
        """Create a new directory that is deleted on exit, and return a cleanup callback to delete it earlier."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        self.make_folder(path)
        temp_dir = self._path(path)
        self._system.deleteOnExit(temp_dir)
        return lambda: self._system.delete(
            temp_dir, True
        ) and self._system.cancelDeleteOnExit(temp_dir)

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target path must not exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"cannot create {target}; is another job writing to it?"
            )

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Create a new JSON file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(json.dumps(content, indent=1).encode()))
        finally:
            stream.close()
        self.move(temp_path, path)
