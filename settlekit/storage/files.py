"""File utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession | SparkContext, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def names_matching(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def max_name_matching(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching name in sort order without transferring the listing to Python."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write(spark: SparkSession, path: str, content: bytes, may_exist: bool) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, may_exist)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if it already exists."""
    _write(spark, path, content, may_exist=False)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_bytes(spark, path, text.encode())


def update_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small pointer file, such as a manifest."""
    _write(spark, path, text.encode(), may_exist=True)


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file unless the target exists. Return whether the rename succeeded."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    return not fs.exists(target) and fs.rename(source, target)


def new_temporary_folder(context: SparkContext, parent: str) -> str:
    """Create a unique subfolder of `parent`. Only the subfolder is deleted on JVM exit."""
    folder = f"{parent.rstrip('/')}/settlekit-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique subfolder of `parent`. Only the subfolder is deleted when the block exits."""
    folder = f"{parent.rstrip('/')}/steps-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def tentative_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a folder that must not already exist, and delete it if the block raises."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    except BaseException:
        fs.delete(hadoop_path, True)
        raise
