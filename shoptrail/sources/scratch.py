"""Scratch space on shared storage, so intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import storage


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also receives Spark's checkpoints.

    Where it is unset, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="shoptrail-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _unused_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_root(spark)}/{purpose}-{uuid4().hex}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root that is deleted on application exit."""
    parent = _unused_path(spark, purpose)
    fs, hadoop_path = storage.resolve_hadoop_path(spark, parent)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{parent}/{purpose}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique directory path for intermediate tables, deleting it when the block exits."""
    folder = _unused_path(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = storage.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and avoid recomputation.

    The files are deleted with their ``working_folder`` if one is given, or on application exit.
    """
    spark = rows.sparkSession
    path = f"{folder}/rows-{uuid4().hex}" if folder else new_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
