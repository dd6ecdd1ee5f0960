"""File listing and marker file utilities for any file system that Spark is configured for."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, which is independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a `qualify_path` result to an Arrow file system and path, for Python tasks that write custom formats."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def find_descending(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Lazily yield the paths under `folder` that match the glob `pattern`, in descending name order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete it when the context exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def concatenate_files(
    spark: SparkSession, source_paths: Iterable[str], path: str
) -> None:
    """Concatenate `source_paths` into a new file at `path`, streaming through a small buffer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as target:
        for source_path in source_paths:
            with closing(
                fs.open(_resolve_hadoop_path(spark, source_path)[1])
            ) as source:
                source.transferTo(target)


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small marker file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")
