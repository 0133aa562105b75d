"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or directory, identified by its fully qualified path."""

    path: str
    is_folder: bool


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_token() -> str:
    """Return a random token for avoiding name collisions between writers."""
    return uuid.uuid4().hex[:12]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system, including mounts."""
    return _resolve_path(spark, path)[0].getUri().getScheme() == "file"


def status(spark: SparkSession, path: str) -> Entry:
    """Return the file status of ``path`` as an ``Entry``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return _entry_from_status(fs.getFileStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entries(spark: SparkSession, directory: str) -> list[Entry]:
    """List all entries in a directory, including hidden ones."""
    fs, hadoop_path = _resolve_path(spark, directory)
    return list(map(_entry_from_status, fs.listStatus(hadoop_path)))


def _entry_from_status(found) -> Entry:
    return Entry(found.getPath().toString(), found.isDirectory())


def find(spark: SparkSession, directory: str, pattern: str) -> Iterator[str]:
    """Yield the relative paths under a directory that match a glob pattern, in descending order.

    Paths are fetched lazily from the JVM, so taking the first few of many matches is cheap.
    """
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(directory)}/{pattern}")
    depth = pattern.count("/") + 1
    for file_status in reversed(fs.globStatus(hadoop_path) or []):
        yield "/".join(file_status.getPath().toString().split("/")[-depth:])


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``OSError`` if the rename is rejected."""
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())


def add_text_file(
    spark: SparkSession, directory: str, text: str, prefix: str = ""
) -> str:
    """Atomically add a small file so that streams never see a partial write; return its path."""
    name = f"{prefix}{unique_token()}.txt"
    write_text(spark, f"{directory}/_{name}", text)
    rename(spark, f"{directory}/_{name}", f"{directory}/{name}")
    return f"{directory}/{name}"


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named directory that the caller created during this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
