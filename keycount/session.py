"""Session helpers: scratch folders under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that materialise tables (stores, side outputs, lineage cuts) write below it, so every
    executor can read what another wrote.  Only a local session without the setting gets a fresh
    folder of its own; a cluster session without it is an error, because a machine-local folder
    is not visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="keycount-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared folder, unique to this call."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/keycount/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os`` functions in local tests."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system (any scheme Spark can read)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


class WorkTables:
    """Intermediate tables of one job, each written once below the shared folder.

    Reading a table back cuts the lineage, so a lost executor costs no earlier step, and it lets
    Spark split a skewed join at run time, which it can't do behind an aggregation.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_work_dir(spark, name)
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{len(self._written)}"
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((table, path))
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete the files of tables that this object wrote and that nothing reads any more."""
        for path in (path for written, path in self._written for table in tables if table is written):
            folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


__all__ = [
    "WorkTables",
    "shared_dir",
    "new_work_dir",
    "local_path",
    "path_exists",
]
