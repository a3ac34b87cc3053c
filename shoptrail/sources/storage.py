"""Directory listing and small JSON file helpers for any Hadoop-compatible file system."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, as it appears in Spark's file listings."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return sizes in bytes for a file, or for a directory's non-hidden entries in name order.

    The result is empty if the path does not exist. Non-file entries are reported as one byte, so
    readers fail on them instead of silently skipping them.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return {status.getPath().toString(): status.getLen()}
    visible = (
        e for e in fs.listStatus(hadoop_path) if e.getPath().getName()[0] not in "._"
    )
    sizes = ((e.getPath().toString(), e.getLen() if e.isFile() else 1) for e in visible)
    return dict(sorted(sizes))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def publish_folder(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Rename a fully written staging directory to its final path, which must not exist yet."""
    fs, source = resolve_hadoop_path(spark, staging_dir)
    _, destination = resolve_hadoop_path(spark, target_dir)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise FileExistsError(f"Could not publish {staging_dir} as {target_dir}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write or overwrite a small JSON document, such as a report."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode() + b"\n")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
