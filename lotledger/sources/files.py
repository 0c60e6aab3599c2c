"""File operations not exposed by Spark's API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        self._write(self._path, text)

    def claim(self, text: str) -> None:
        """Create this file and its parent directory in one step; raise FileExistsError on a conflicting write.

        A staging directory is renamed into place because, unlike a file rename, this never overwrites
        an existing target. On file systems with atomic rename, exactly one concurrent writer succeeds.
        """
        target_dir = self._path.getParent()
        staging_dir = target_dir.suffix(f".draft-{uuid4().hex}")
        self._write(self._new_path(staging_dir, self._path.getName()), text)
        if not self.exists():
            self._file_system.rename(staging_dir, target_dir)
        self._file_system.delete(staging_dir, True)
        if self.read_text() != text:
            raise FileExistsError(str(self))

    def _write(self, path: object, text: str) -> None:
        stream = self._file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A temporary directory that is safe to delete because its name is uniquely generated."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"scratch-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
