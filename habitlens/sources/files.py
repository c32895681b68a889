"""File utilities for any Hadoop-compatible file system available to Spark."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if none match."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(path)
    return matches[-1].getPath().toString() if matches else None


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file_path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    temp_path = f"{file_path}.{uuid.uuid4().hex}.draft"
    fs, path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, file_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def require_replaceable(spark: SparkSession, output_path: str) -> None:
    """Raise if the output path contains data that does not look like Spark job output."""
    if not exists(spark, output_path) or find_last_glob_match(
        spark, join_path(output_path, "{part-*,_temporary}")
    ):
        return
    if size_in_bytes(spark, output_path) and not exists(
        spark, join_path(output_path, "_SUCCESS")
    ):
        raise FileExistsError(
            f"{output_path} is not an earlier output and will not be replaced"
        )


def remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Delete a scratch directory created by this run and cancel its deletion on exit."""
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Register a scratch directory created by this run for deletion on application exit."""
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.deleteOnExit(path)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
