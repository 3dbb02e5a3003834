"""Filesystem operations that PySpark does not expose.

They use the session's Hadoop configuration, so they work on any storage that Spark can read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Fail if it already exists."""
        tmp = (
            SharedPath(self._spark, self._path.getParent().toString())
            / f"_{uuid.uuid4().hex}"
        )
        stream = self._files.create(tmp._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(tmp._path, self._path):
            raise FileExistsError(self._location)


class ScratchFolder(SharedPath):
    """A new temporary folder with a random name. This library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_when_application_ends(self) -> None:
        self._files.deleteOnExit(self._path)
