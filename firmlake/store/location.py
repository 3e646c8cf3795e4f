"""Paths on any file system that Spark supports: local, HDFS or an object store."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

# The marker file that Spark and many other writers create when an output folder is complete.
SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or folder path, with file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """The sorted names of the visible entries in this folder; none if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def first_match(self, pattern: str) -> "Location | None":
        """Return the first entry in this folder that matches a glob pattern, or None."""
        entries = self._file_system.globStatus((self / pattern)._hadoop_path)
        return self / entries[0].getPath().getName() if entries else None

    def read_text(self) -> str:
        """Read this file as UTF-8 text. Intended for small files."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def add_file(self, name: str, text: str = "") -> None:
        """Atomically write a small file to this folder."""
        temp_file = self / f".{name}.draft"
        stream = self._file_system.create(temp_file._hadoop_path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not self._file_system.rename(
            temp_file._hadoop_path, (self / name)._hadoop_path
        ):
            raise OSError(f"could not add {name} to {self.path}")


class TemporaryFolder(Location):
    """A temporary folder that is deleted by :meth:`remove` or on application exit."""

    def __init__(self, parent: Location) -> None:
        super().__init__(
            parent.spark, f"{parent.path}/firmlake-scratch-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
