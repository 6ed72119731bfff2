"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """List the sorted names in ``directory`` that start with ``prefix``; empty if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as UTF-8 using :func:`write_bytes`."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_file = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_file)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))
    move(spark, temp_file, path)


class TemporaryFolder:
    """A uniquely named directory in ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._system, self._made = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
