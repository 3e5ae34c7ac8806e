"""File utilities that work on any Spark-supported file system."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, excluding the hidden entries that Spark's readers also skip."""
    fs, path = resolve_path(spark, directory)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sort order, without fetching the other matches from the JVM."""
    fs, path = resolve_path(spark, pattern)
    matches = fs.globStatus(path)
    return matches[-1].getPath().toString() if matches else None


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def fingerprint(spark: SparkSession, *locations: str) -> str:
    """Return a metadata hash that changes when a file at these locations is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
    )
    summary = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr((locations, tuple(summary))).encode()).hexdigest()


def move(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, path = resolve_path(spark, location)
    _, target_path = resolve_path(spark, new_location)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(path, target_path):
        raise OSError(f"Could not move {location} to {new_location}.")


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Create a small file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
    fs, target_path = resolve_path(spark, f"{directory}/{name}")
    _, temp_path = resolve_path(spark, f"{directory}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{directory}/{name}")
