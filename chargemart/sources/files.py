"""Small-file I/O through the Hadoop FileSystem API, so that any URI supported by Spark works."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can read. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._to_path(str(location))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)
        self.location: str = self._root.toString()

    def _path(self, path: str):
        return self._to_path(self._root, path)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def count(self, pattern: str) -> int:
        return len(self._system.globStatus(self._path(pattern)) or [])

    def last_changes(self, pattern: str) -> dict[str, int]:
        """Return the modification time of each match. For a folder, this is when its listing last changed."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> bool:
        target = self._path(new_path)
        self._system.mkdirs(target.getParent())
        return self._system.rename(self._path(path), target)

    def remove(self) -> None:
        """Recursively delete this folder. Use only on a scratch folder that the caller has just created."""
        self._system.delete(self._root, True)
