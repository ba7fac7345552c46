"""Helpers for small metadata files and directory listings on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob characters so that Spark readers match ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory at a path or URI, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_tools = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @property
    def address(self) -> str:
        """The fully qualified path, including the scheme, as Spark reports it for files in this directory."""
        return self._system.makeQualified(self._child("")).toString().rstrip("/")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._child(""))

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return (
            self.holds(name) and self._system.getFileStatus(self._child(name)).isFile()
        )

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.holds(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._child(subdir))
        )

    def walk(self, subdir: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the path, size and modification time in milliseconds of every file in ``subdir``.

        Unlike Spark's own listing, this includes empty files and names that start with ``_`` or ``.``.
        """
        for entry in self._system.listStatus(self._child(subdir)):
            path = f"{subdir.rstrip('/')}/{entry.getPath().getName()}"
            if entry.isDirectory():
                yield from self.walk(path)
            else:
                yield path, entry.getLen(), entry.getModificationTime()

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy one file to another directory."""
        source_path = self._child(name)
        target_path = target._child(new_name)
        self._file_tools.copy(
            self._system,
            source_path,
            target._system,
            target_path,
            False,
            False,
            self._system.getConf(),
        )

    def size_bytes(self, subdir: str) -> int:
        """Return the total size of all files under ``subdir``, recursively."""
        return self._system.getContentSummary(self._child(subdir)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
