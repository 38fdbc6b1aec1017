"""File utilities for any file system the Spark session can access (HDFS, S3, GCS, local)."""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """Lists folders and reads and writes small text files through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted names of the immediate subfolders of `folder`."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last path, in sort order, that matches a glob pattern."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        final_path = self._path(path)
        temp_path = self._path(final_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)


class NewFolder(Storage):
    """A uniquely named folder created by this run. Only these folders can be removed."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._created = self._path(self.path)
        self._system.mkdirs(self._created)

    def remove(self) -> None:
        self._system.delete(self._created, True)


class TemporaryFolder(NewFolder):
    """A `NewFolder` that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._system.deleteOnExit(self._created)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._created)
