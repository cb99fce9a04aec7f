"""Metadata operations on any file system supported by the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class Artifact(NamedTuple):
    """A stored file or folder, with the total size and SHA-256 of its data files in path order."""

    path: str
    n_bytes: int
    sha256: str


def _iter_data_files(fs, hadoop_path) -> Iterator:
    for status in fs.listStatus(hadoop_path):
        if status.isDirectory():
            yield from _iter_data_files(fs, status.getPath())
        elif not status.getPath().getName().startswith((".", "_")):
            yield status.getPath()


def compute_fingerprint(spark: SparkSession, path: str) -> Artifact:
    """Hash a file or folder of any size as one stream, since SHA-256 cannot be parallelized."""
    fs, hadoop_path = _resolve_path(spark, path)
    java = spark._jvm.java
    digest = java.security.MessageDigest.getInstance("SHA-256")
    n_bytes = 0
    sink = java.security.DigestOutputStream(
        java.io.OutputStream.nullOutputStream(), digest
    )
    for file_path in sorted(_iter_data_files(fs, hadoop_path), key=str):
        with closing(fs.open(file_path)) as stream:
            n_bytes += stream.transferTo(sink)
    return Artifact(path, n_bytes, bytes(digest.digest()).hex())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(content))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomic(spark, path, text.encode())


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
