"""File system helpers for any storage that Spark supports: local disk, HDFS or object stores."""

import copy
from contextlib import ExitStack

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem for its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> "Folder":
        """Return a `Folder` for a child path, whether or not it exists."""
        child_folder = copy.copy(self)
        child_folder.path = self.child(name)
        return child_folder

    def holds(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def holds_file(self, name: str) -> bool:
        """Return whether the entry exists and is a file."""
        return self._files.isFile(self._hadoop_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        root = self._hadoop_path(self.path)
        if not self._files.exists(root):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(root)]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self.child(name)), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_temporary(self, name: str, scope: ExitStack | None = None) -> str:
        """Create a temporary subfolder that is deleted when `scope` or the application exits."""
        if self.holds(name):
            raise FileExistsError(self.child(name))
        temp_path = self._hadoop_path(self.child(name))
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        if scope is not None:
            scope.callback(self._files.delete, temp_path, True)
        return self.child(name)
