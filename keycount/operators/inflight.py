"""In-flight metrics: counts taken while rows pass through another job's own action.

Each function returns ``(df, handle)``.  ``df`` has the same rows as the input and the caller
writes or acts on it as usual; the metric is filled by that same pass and read from the handle
afterwards.  No extra scan, stage or shuffle is added.

* Row counts and sketch estimates use ``DataFrame.observe``: the aggregate runs inside the
  caller's stage and only the first complete action reports, so a later action or ``limit``
  cannot change the value.
* Exact per-key counts use an identity ``mapInArrow`` pass: each task counts its keys with Arrow
  compute.  With a ``spill_dir`` (a shared folder) each task writes its partition's counts there
  at the end of a complete pass, as one Parquet file named by partition id and moved into place
  atomically, so a retried task or a repeated action replaces its file instead of adding to it;
  the result is then an ordinary Spark aggregation over those small files, with no bound on the
  number of keys.  Without a ``spill_dir`` the counts travel through an accumulator under the
  partition id and are held by the Spark driver, bounded by ``max_keys``.  With ``mask_keys``
  (and always for distinct counts) tasks store 128-bit digests, never the keys themselves.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from dataclasses import dataclass

from pyspark import AccumulatorParam, cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycount.functions.sketch import DEFAULT_PRECISION, estimate_of
from keycount.operators.frequencies import MASK

DEFAULT_MAX_KEYS = 5_000_000

# The per-partition counting function and its accumulator type travel to executors by value, so
# the pass works even where this package is installed on the Spark driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TooManyKeysError(RuntimeError):
    """More distinct keys passed than the configured bound of an exact in-flight metric."""


class MetricHandle:
    """Reads an ``Observation`` after the caller's action and returns it as a one-row table."""

    def __init__(self, observation: Observation, schema: T.StructType, check=None):
        self._observation = observation
        self._schema = schema
        self._check = check

    def values(self) -> dict:
        got = self._observation.get
        if self._check is not None:
            self._check(got)
        return {f.name: got.get(f.name) for f in self._schema.fields}

    def to_df(self, spark: SparkSession) -> DataFrame:
        v = self.values()
        return spark.createDataFrame([tuple(v[f.name] for f in self._schema.fields)], self._schema)


def observe_row_count(df: DataFrame, name: str = "rows") -> tuple[DataFrame, MetricHandle]:
    """Rows reaching this point of the plan."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    out = df.observe(obs, F.count(F.lit(1)).alias(name))
    return out, MetricHandle(obs, T.StructType([T.StructField(name, T.LongType())]))


def observe_approx_distinct(
    df: DataFrame, key: str, precision: int = DEFAULT_PRECISION, name: str = "distinct_estimate",
    rows_name: str | None = None,
) -> tuple[DataFrame, MetricHandle]:
    """Sketch estimate of the distinct non-null keys passing; optionally the row count too."""
    obs = Observation(f"distinct-{uuid.uuid4().hex[:8]}")
    exprs = []
    fields = []
    if rows_name:
        exprs.append(F.count(F.lit(1)).alias(rows_name))
        fields.append(T.StructField(rows_name, T.LongType()))
    exprs.append(estimate_of(F.col(key), precision).alias(name))
    fields.append(T.StructField(name, T.LongType()))
    return df.observe(obs, *exprs), MetricHandle(obs, T.StructType(fields))


def observe_distinct_keys(
    df: DataFrame, key: str, name: str = "distinct_keys", max_keys: int = DEFAULT_MAX_KEYS
) -> tuple[DataFrame, MetricHandle]:
    """Exact distinct keys passing (null counts as one key); exposes only the number.

    ``observe`` cannot run a DISTINCT aggregate, so the set of keys seen is collected inside the
    observation and only its size leaves it.  The set lives on the Spark driver: the metric
    fails when it exceeds ``max_keys``.
    """
    obs = Observation(f"keys-{uuid.uuid4().hex[:8]}")
    out = df.observe(obs, F.size(F.collect_set(F.struct(F.col(key)))).cast("bigint").alias(name))

    def check(got):
        if got.get(name) is not None and got[name] > max_keys:
            raise TooManyKeysError(f"{got[name]} distinct keys passed, more than max_keys={max_keys}")

    return out, MetricHandle(obs, T.StructType([T.StructField(name, T.LongType())]), check)


class _PartitionCounts(AccumulatorParam):
    """Accumulator of ``{partition: (rows_seen, {key: n})}``; a partition's best report wins."""

    def zero(self, value):
        return {}

    def addInPlace(self, a, b):
        for part, report in b.items():
            if part not in a or report[0] >= a[part][0]:
                a[part] = report
        return a


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8"), digest_size=16).digest()


@dataclass
class FrequencyHandle:
    """Result of :func:`observe_key_frequencies`, ready after the caller's action."""

    accumulator: object
    key: str
    mask_keys: bool
    max_keys: int
    name: str = "n"
    key_type: T.DataType = T.StringType()

    def counts(self) -> dict:
        merged: dict = {}
        for _, (_, counts) in sorted(self.accumulator.value.items()):
            for k, n in counts.items():
                merged[k] = merged.get(k, 0) + n
                if len(merged) > self.max_keys:
                    raise TooManyKeysError(f"more than max_keys={self.max_keys} distinct keys passed")
        return merged

    def to_df(self, spark: SparkSession) -> DataFrame:
        counts = self.counts()
        key_type = T.StringType() if self.mask_keys else self.key_type
        schema = T.StructType([T.StructField(self.key, key_type), T.StructField(self.name, T.LongType())])
        if self.mask_keys:
            rows = [(MASK, n) for n in counts.values()]
        else:
            rows = list(counts.items())
        return spark.createDataFrame(rows, schema)


_NULL_DIGEST = b"\x00null"


def _write_partition_counts(spill_dir: str, partition: int, attempt: int, keys: list, counts: list) -> None:
    """Write one partition's ``(key, n)`` counts as ``part-<partition>.parquet`` under ``spill_dir``.

    The file is written under an attempt-specific name and then moved over the final name, so a
    reader never sees half a file and the last complete attempt wins.
    """
    import pyarrow as pa
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    uri = spill_dir
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    fs, root = pafs.FileSystem.from_uri(uri)
    fs.create_dir(root, recursive=True)
    table = pa.table({"key": pa.array(keys, type=pa.string()), "n": pa.array(counts, type=pa.int64())})
    final = f"{root}/part-{partition:06d}.parquet"
    staging = f"{root}/.part-{partition:06d}-{attempt}.tmp"
    pq.write_table(table, staging, filesystem=fs)
    fs.move(staging, final)


@dataclass
class SpilledFrequencies:
    """Per-key counts spilled by the tasks of a pass; read back and merged with Spark."""

    spill_dir: str
    key: str
    mask_keys: bool
    max_keys: int | None = None
    name: str = "n"
    key_type: str = "string"

    def table(self, spark: SparkSession) -> DataFrame:
        """``(key, n)`` summed over partitions: one row per distinct key passed."""
        parts = spark.read.schema("key string, n bigint").parquet(self.spill_dir)
        merged = parts.groupBy("key").agg(F.sum("n").cast("bigint").alias(self.name))
        if self.max_keys is not None:
            found = merged.count()
            if found > self.max_keys:
                raise TooManyKeysError(f"{found} distinct keys passed, more than max_keys={self.max_keys}")
        return merged

    def to_df(self, spark: SparkSession) -> DataFrame:
        merged = self.table(spark)
        key = F.lit(MASK) if self.mask_keys else F.col("key").cast(self.key_type)
        return merged.select(key.alias(self.key), F.col(self.name))

    def distinct_keys(self, spark: SparkSession) -> int:
        return spark.read.schema("key string, n bigint").parquet(self.spill_dir).select("key").distinct().count()


def _batch_totals(batch, key: int, weight: int | None):
    """``key, n`` of one Arrow batch: its rows per key, or the sum of their weights (null adds 0)."""
    import pyarrow as pa

    keys = batch.column(key)
    n = pa.array([1] * len(keys), pa.int64()) if weight is None else batch.column(weight).cast(pa.int64()).fill_null(0)
    return _added_up([pa.table({"key": keys, "n": n})])


def _added_up(tables: list):
    """One table with a row per key from several tables ``key, n``."""
    import pyarrow as pa

    total = pa.concat_tables(tables).group_by("key").aggregate([("n", "sum")])
    return total.select(["key", "n_sum"]).rename_columns(["key", "n"])


def observe_key_frequencies(
    df: DataFrame, key: str, mask_keys: bool = False, max_keys: int | None = None, name: str = "n",
    spill_dir: str | None = None, weight: str | None = None,
):
    """Rows per key (null is a key) counted as rows pass; keys shown or masked.

    With ``weight``, an integer column, its values are added up per key instead; a null weight adds 0.
    Keys may be text or numbers and come back in their own type.

    Each task adds up its batches with Arrow and reports once, at the end of its partition, so a
    pass cut short (for example by a ``limit``) is not reported.
    With ``spill_dir`` the reports are files in that shared folder (see the module notes) and the
    handle is a :class:`SpilledFrequencies`, without a limit unless ``max_keys`` is given;
    otherwise an accumulator and a :class:`FrequencyHandle`, held by the Spark driver and so bounded
    by ``max_keys`` (``DEFAULT_MAX_KEYS`` unless given).
    """
    if spill_dir is not None:
        return _spilled_counts(df, key, mask_keys, spill_dir, max_keys, name, weight)
    spark = df.sparkSession
    max_keys = DEFAULT_MAX_KEYS if max_keys is None else max_keys
    acc = spark.sparkContext.accumulator({}, _PartitionCounts())
    schema = df.schema
    position, weighed = df.columns.index(key), None if weight is None else df.columns.index(weight)

    def count_partition(batches):
        from pyspark import TaskContext

        counts: dict = {}
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            for item in _batch_totals(batch, position, weighed).to_pylist():
                k = item["key"]
                if mask_keys:
                    k = _NULL_DIGEST if k is None else _digest(str(k))
                counts[k] = counts.get(k, 0) + item["n"]
            if len(counts) > max_keys:
                raise TooManyKeysError(f"a task saw more than max_keys={max_keys} distinct keys")
            yield batch
        ctx = TaskContext.get()
        acc.add({ctx.partitionId(): (rows, counts)})

    out = df.mapInArrow(count_partition, schema)
    return out, FrequencyHandle(acc, key, mask_keys, max_keys, name, schema[key].dataType)


def _spilled_counts(df: DataFrame, key: str, digest_keys: bool, spill_dir: str, max_keys: int | None, name: str,
                    weight: str | None = None):
    schema = df.schema
    position, weighed = df.columns.index(key), None if weight is None else df.columns.index(weight)

    def count_partition(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        parts = [pa.table({"key": pa.array([], pa.string()), "n": pa.array([], pa.int64())})]
        for batch in batches:
            totals = _batch_totals(batch, position, weighed)
            parts.append(totals.set_column(0, "key", totals.column("key").cast(pa.string())))
            if sum(map(len, parts[1:])) > 2 * len(parts[0]) + 100_000:
                parts = [_added_up(parts)]
            yield batch
        counts = _added_up(parts)
        keys = counts.column("key").to_pylist()
        if digest_keys:  # once per distinct key of the partition
            keys = [(_NULL_DIGEST if k is None else _digest(k)).hex() for k in keys]
        ctx = TaskContext.get()
        _write_partition_counts(spill_dir, ctx.partitionId(), ctx.taskAttemptId(), keys, counts.column("n").to_pylist())

    out = df.mapInArrow(count_partition, schema)
    key_type = schema[key].dataType.simpleString()
    return out, SpilledFrequencies(spill_dir, key, digest_keys, max_keys, name, key_type)


def observe_distinct_keys_spilled(df: DataFrame, key: str, spill_dir: str) -> tuple[DataFrame, SpilledFrequencies]:
    """Exact distinct keys passing (null is one key), with no bound on their number.

    Tasks spill digests of their partition's distinct keys to ``spill_dir``; the count is a Spark
    job over those files (:meth:`SpilledFrequencies.distinct_keys`), never a set on the driver.
    """
    return _spilled_counts(df, key, True, spill_dir, None, "n")
