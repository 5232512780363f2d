"""Small-file operations using the session's Hadoop file system configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including scheme and authority."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def temp_sibling_path(path: str) -> str:
    """Return a unique sibling path for staging files before moving them to ``path``."""
    return f"{path.rstrip('/')}-{uuid.uuid4().hex}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file written by this run to its final path."""
    fs, hadoop_path = resolve(spark, source)
    if not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"could not publish {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, temp_path = resolve(spark, f"{path}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, f"{path}.draft", path)
