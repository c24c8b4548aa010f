"""File system operations not provided by Spark's readers and writers."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Path arguments are relative to it.

    An instance only deletes paths it generated with `new_name`, never pre-existing data.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the fully qualified, escaped URI in the form Spark reports for files under this directory."""
        return (
            self._files.makeQualified(self._hadoop_path(self.location))
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def children(self, name: str = "") -> list[str]:
        """List the direct children of this directory, or of subdirectory `name`, as sorted relative paths."""
        entries = (
            self._files.listStatus(self._resolve(name)) if self.exists(name) else []
        )
        return sorted(
            posixpath.join(name, entry.getPath().getName()) for entry in entries
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = self.new_name(f"{name}.draft-")
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            self._resolve(temp_name), self._resolve(name)
        ):
            self.remove_if_own(temp_name)
            raise FileExistsError(self.path(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and track it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete a path if it or its parent was generated by `new_name`, and return whether it was owned."""
        is_owned = name in self._own or name.rpartition("/")[0] in self._own
        if is_owned:
            self._files.delete(self._resolve(name), True)
        return is_owned

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
