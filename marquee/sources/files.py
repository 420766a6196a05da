"""Small-file and directory operations on any Hadoop-compatible file system."""

import posixpath
import re
import uuid
from functools import partial

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for a root path, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._class = partial(getattr, spark.sparkContext._jvm)
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under ``directory`` that match ``pattern``, as relative paths."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
        statuses = self._system.globStatus(self._path(f"{escaped_dir}/{pattern}"))
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in statuses or ())
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        directory, name = posixpath.split(path)
        temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(posixpath.dirname(target)))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, parent: str) -> "OwnFolder":
        """Allocate a unique directory path under ``parent``."""
        return OwnFolder(self, parent)


class OwnFolder:
    """A uniquely named directory that this process owns and can safely delete."""

    def __init__(self, fs: HadoopFileSystem, parent: str):
        self._files = fs
        self.path = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"

    def remove(self) -> None:
        self._files._system.delete(self._files._path(self.path), True)
