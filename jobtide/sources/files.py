"""File utilities for any file system that Spark can read: local, HDFS or an object store."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as an absolute URI."""
    return resolve(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at `location`."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def require_exists(spark: SparkSession, location: str, what: str) -> None:
    """Raise `FileNotFoundError` if `location` does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"No {what} at {location}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, path = resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def list_visible_children(spark: SparkSession, folder: str) -> list[str]:
    """List the entries in `folder`, excluding those Spark ignores (dot or underscore prefix)."""
    return [name for name in children(spark, folder) if not name.startswith((".", "_"))]


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return the modification time of a file or a folder's entry list, in epoch milliseconds."""
    fs, path = resolve(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, path = resolve(spark, folder)
    fs.mkdirs(path)


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staged file or folder to `target`, which must not already exist."""
    fs, path = resolve(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    if not fs.rename(resolve(spark, draft)[1], path):
        raise OSError(f"Could not rename {draft} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a staging file and renaming it."""
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs, path = resolve(spark, staging_path)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, f"{folder}/{name}")
