"""Basic file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def get_executor_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, since Python workers cannot use Spark's file systems."""
    return FileSystem.from_uri(quote(qualified_path, safe=":/@"))


class SharedPath:
    """A path on HDFS, an object store or a local disk, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"Could not create {self.qualified()}")

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.qualified()} to {target.qualified()}")


class TemporaryFolder(SharedPath):
    """A new, randomly named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
