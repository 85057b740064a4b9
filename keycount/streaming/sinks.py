"""Idempotent table sinks for ``foreachBatch``.

A micro-batch may be replayed after a failure with the same epoch id and the same rows.  Append
sinks write an epoch's output under ``epoch=<id>`` with dynamic partition overwrite, so a replay
replaces its own earlier attempt; the upsert table keeps every epoch's rows under the epoch's id, so a
replayed epoch is not merged twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycount.session import path_exists


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one epoch's rows under ``path/epoch=<epoch_id>`` (replaces a replayed attempt)."""
    (
        df.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All epochs written at ``path`` (empty when nothing was written yet)."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def upsert_table(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
    """A table sink kept up to date from update-mode output: each epoch's rows replace the stored
    rows of the same keys.

    An epoch writes only its own rows, in as many tasks as the stream has, and an epoch applied
    twice replaces itself.  The latest epoch of each key is picked when the table is read.
    """
    from keycount.plans.stores import PartialStore

    values = [f.name for f in schema.fields if f.name not in keys]
    latest = lambda: [F.max_by(F.struct(*values), F.col("_batch")).getField(v).alias(v) for v in values]
    store = PartialStore(spark, path, schema, list(keys), latest)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        store.apply(f"{int(epoch_id):012d}", batch)

    return sink, store.table
