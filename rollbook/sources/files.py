"""File listing and metadata file I/O on any Hadoop file system that Spark is configured to access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, when


class FileEntry(NamedTuple):
    """A file or directory. ``path`` is fully qualified and not URL-encoded; ``modified`` is in epoch milliseconds."""

    path: str
    name: str
    size: int
    modified: int
    is_folder: bool = False


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's entries sorted by name, skipping hidden entries as Spark does.

    A file path returns that file's entry, and a missing path returns an empty list.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = []
    for stat in fs.listStatus(hadoop_path):
        entry_path = stat.getPath().toString()
        name = entry_path.rsplit("/", 1)[-1]
        if not name.startswith(("_", ".")):
            entries.append(
                FileEntry(
                    entry_path,
                    name,
                    stat.getLen(),
                    stat.getModificationTime(),
                    stat.isDirectory(),
                )
            )
    return sorted(entries)


def list_input(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the input files at ``path``, a file or directory. Raises ``FileNotFoundError`` if there are none."""
    input_files = [entry for entry in list_entries(spark, path) if not entry.is_folder]
    if not input_files:
        raise FileNotFoundError(f"No input file at {path}")
    return input_files


def get_file_metadata(field: str) -> Column:
    """Return the URL-decoded ``file_name`` or ``file_path`` of each row's source file."""
    encoded = col(f"_metadata.{field}")
    return when(
        encoded.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
    ).otherwise(encoded)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically. Raises ``FileExistsError`` instead of overwriting."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, staging_path = _resolve_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        fs.delete(staging_path, False)
        raise FileExistsError(path)


@contextmanager
def published_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory that is atomically renamed to ``path`` on success and deleted on failure.

    Raises ``FileExistsError`` instead of overwriting.
    """
    fs, hadoop_path = _resolve_path(spark, qualify_path(spark, path))
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    with temporary_folder(
        spark, hadoop_path.getParent().toString(), "_draft"
    ) as staging_dir:
        yield staging_dir
        if fs.exists(hadoop_path) or not fs.rename(
            _resolve_path(spark, staging_dir)[1], hadoop_path
        ):
            raise FileExistsError(path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent``. Only that directory is deleted when the JVM exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like :func:`make_temporary_folder`, but delete the directory as soon as the block exits."""
    path = make_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@cache
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's ``Path`` class and configuration. Cached because the lookup takes several JVM calls."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
