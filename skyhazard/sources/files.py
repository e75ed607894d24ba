"""Listing, rename and metadata helpers for any Hadoop-compatible file system. These never delete files."""

import json
import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``directory``."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    depth = len(pattern.split("/"))
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def total_bytes(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Return the total size in bytes of files given as URIs, as returned by ``DataFrame.inputFiles``."""
    fs_paths = (
        _get_fs_and_path(spark, spark._jvm.java.net.URI(uri)) for uri in file_uris
    )
    return sum(fs.getFileStatus(path).getLen() for fs, path in fs_paths)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def file_size(spark: SparkSession, location: str) -> int | None:
    """Return the file size in bytes, or None for a directory or glob pattern."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).getLen() if fs.isFile(path) else None


def make_hidden_path(directory: str, prefix: str) -> str:
    """Return a unique hidden path that Spark ignores when reading ``directory``."""
    return f"{directory}/_{prefix}-{uuid.uuid4().hex}"


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, path = _get_fs_and_path(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    if not (
        fs.mkdirs(path.getParent())
        and fs.rename(_get_fs_and_path(spark, source)[1], path)
    ):
        raise OSError(f"cannot rename {source} to {target}")


def write_metadata(
    spark: SparkSession, directory: str, name: str, value: object
) -> None:
    """Atomically write a small value to a JSON file."""
    staging_path = make_hidden_path(directory, "attempt")
    fs, path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(path, False)) as stream:
        stream.write(json.dumps(value).encode())
    rename(spark, staging_path, f"{directory}/{name}")


def read_metadata(spark: SparkSession, directory: str, name: str) -> object:
    """Read a value written by ``write_metadata``, or return None if the file does not exist."""
    fs, path = _get_fs_and_path(spark, f"{directory}/{name}")
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
