"""Hadoop FileSystem helpers for the small metadata files that jobs maintain."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's immediate files and subfolders."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._fs.getContentSummary(self._root).getLength()

    def make(self) -> Folder:
        self._fs.mkdirs(self._root)
        return self

    def move_to(self, destination: Folder) -> None:
        self._rename(self._root, destination._root)

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str = "") -> None:
        """Create a file, failing if it exists."""
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Write a temporary file and rename it, so readers never see a partial write."""
        self.create_text(f"{name}.draft", text)
        self._rename(self._child(f"{name}.draft"), self._child(name))

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def _rename(self, source, destination) -> None:
        if not self._fs.rename(source, destination):
            raise OSError(f"could not rename {source} to {destination}")


class TemporaryFolder(Folder):
    """A randomly named folder under ``parent`` that is deleted when the application exits.

    A folder that is ``nested`` in another temporary folder is deleted with that folder instead.
    """

    def __init__(self, spark: SparkSession, parent: str, nested: bool = False):
        super().__init__(spark, f"{parent.rstrip('/')}/rulefold-{uuid.uuid4().hex}")
        self.make()
        if not nested:
            self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder now rather than on exit."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
