"""File and directory helpers for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(base: str, *names: str) -> str:
    """Join path segments with single slashes, whether or not `base` has a trailing slash."""
    return "/".join([str(base).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate in the JVM, since one Py4J call per entry takes seconds for a large directory.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the names, sizes and modification times of the files that Spark would read at `paths`."""
    files = []
    for index, path in enumerate(paths):
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        for status in file_system.listStatus(hadoop_path):
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                files.append(
                    (index, name, status.getLen(), status.getModificationTime())
                )
    return sha256(repr(sorted(files)).encode()).hexdigest()


def get_completion_time(
    spark: SparkSession, directory: str, marker: str = SUCCESS_MARKER
) -> int | None:
    """Return the completion marker's modification time in epoch milliseconds, or None if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, join_path(directory, marker))
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has a success marker from a completed write."""
    return get_completion_time(spark, directory) is not None


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final path, failing if that path already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path.getParent())
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    if not file_system.rename(resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"Could not rename {staging_path} to {path}")


def write_note(spark: SparkSession, directory: str, name: str, text: str = "") -> None:
    """Atomically create a small text file."""
    staging_path = join_path(directory, f".{uuid4().hex}")
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    publish(spark, staging_path, join_path(directory, name))


def read_metadata_file(spark: SparkSession, directory: str, name: str) -> str:
    """Read a text file written by `write_note`."""
    return read_bytes(spark, join_path(directory, name)).decode()


def read_bytes(
    spark: SparkSession, path: str, max_bytes: int = 2**24, unpack: bool = False
) -> bytes:
    """Read up to `max_bytes` from the start of a file. With `unpack`, decompress based on the file extension."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        if unpack:
            codec_factory = (
                spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
                    file_system.getConf()
                )
            )
            if codec := codec_factory.getCodec(hadoop_path):
                stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()
