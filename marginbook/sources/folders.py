"""Directory utilities for any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import unix_millis

HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$")


class FileInfo(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    written: int

    @property
    def is_hidden(self) -> bool:
        return bool(HIDDEN_PATH_PATTERN.search(self.name))


def file_modification_time() -> Column:
    """Return the input file's modification time in epoch milliseconds, matching ``FileInfo.written``."""
    return unix_millis("_metadata.file_modification_time")


class Folder:
    """A directory whose path is fully qualified on construction, making it independent of the working directory."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path(str(location))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        return self._system.exists(self._path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths under this directory that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._system.globStatus(self._path(self / pattern)) or ()
        )

    def files(self, subpath: str = "") -> Iterator[FileInfo]:
        """Recursively list the files under this directory or ``subpath``, including hidden and empty files."""
        for status in self._system.listStatus(self._path(self / subpath)):
            relative_path = status.getPath().toString().removeprefix(self / "")
            if status.isDirectory():
                yield from self.files(relative_path)
            else:
                yield FileInfo(
                    relative_path, status.getLen(), status.getModificationTime()
                )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._path(self / f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._path(self / name)
        ):
            raise FileExistsError(f"Another writer has created {self / name}.")

    def remove(self, name: str) -> None:
        """Recursively delete a path. Use only for paths that the caller wrote earlier in this run."""
        self._system.delete(self._path(self / name), True)


def read_first_line(spark: SparkSession, file: str) -> str:
    """Return the first non-blank line of a text file, decompressing if needed, or an empty string if there is none."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    ).getCodec(path)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        reader = jvm.java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        return next(
            filter(str.strip, iter(jvm.java.io.BufferedReader(reader).readLine, None)),
            "",
        )
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
