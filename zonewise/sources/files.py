"""File utilities built on the Hadoop FileSystem API, for any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._to_path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a pattern, relative to this folder."""
        return [self._relative(status, pattern) for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return self._relative(statuses[-1], pattern) if statuses else None

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists in this folder."""
        return self._files.exists(self._to_path(self.path, name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._files.getContentSummary(self._to_path(self.path, name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._to_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, draft: str) -> None:
        """Create a small file atomically by writing the temporary file ``draft`` and renaming it."""
        temp_path = self._to_path(self.path, draft)
        target_path = self._to_path(self.path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has just created {self.path}/{name}")

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._files.globStatus(self._to_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )

    @staticmethod
    def _relative(status: JavaObject, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().split("/")[-1 - pattern.count("/") :]
        )
