"""File operations used by the sinks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._to_hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the directory is missing."""
        if not self.has(""):
            return []
        if not self._files.getFileStatus(self._entry("")).isDirectory():
            raise NotADirectoryError(self.path)
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(""))
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        with self.staging() as staging:
            stream = self._files.create(staging._entry(name), False)
            try:
                stream.write(content)
            finally:
                stream.close()
            self.publish(f"{staging.path}/{name}", name)

    def publish(self, staged_path: str, name: str) -> None:
        """Move a staged file or directory into this directory with a single rename. Fail if the target exists."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        self.create()
        if not self._files.rename(self._to_hadoop_path(staged_path), self._entry(name)):
            raise OSError(f"could not move {staged_path} to {self.path}/{name}")

    def create(self) -> None:
        if not self.has(""):
            self._files.mkdirs(self._entry(""))

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique staging subdirectory that Spark readers ignore. Only that subdirectory is deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield Folder(self.spark, f"{self.path}/{name}")
        finally:
            self._files.delete(self._entry(name), True)
