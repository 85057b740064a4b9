"""Stored tables kept up to date batch by batch: daily sketches, frequency tables, ingestion.

:class:`PartialStore` is the shared mechanism.  Each batch's partial aggregate is written once, to a
folder of its own, and a marker then names that folder as the batch's current one; reading the table
merges the current partials of all batches.  So batches may arrive in any order, a batch applied
again replaces its own partial and nothing else, a run that stopped half way leaves the table as it
was, and each batch costs as much as the batch.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycount.functions import dates
from keycount.functions.sketch import DEFAULT_PRECISION, sketch_of, union_of
from keycount.operators.inflight import observe_approx_distinct, observe_row_count
from keycount.operators.sketches import estimate_sketches, merge_sketches, sketch_rollup
from keycount.session import new_work_dir, path_exists
from keycount.sources.tables import ACTIVITY_SCHEMA, activity


class PartialStore:
    """A table kept as one partial aggregate per batch, merged when it is read.

    ``merge()`` gives the aggregates that combine the rows of a key; the column ``_batch`` holds each
    row's batch id, so that a merge can prefer the latest one, which turns the store into an upsert
    table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partial_schema: T.StructType,
        keys: Sequence[str],
        merge: Callable[[], list[Column]],
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partial_schema = partial_schema
        self.keys = list(keys)
        self.merge = merge

    def _current(self) -> dict[str, tuple[int, int]]:
        """Per applied batch: the version that counts and the number of rows it was made from."""
        current: dict[str, tuple[int, int]] = {}
        for name in _list_names(self.spark, f"{self.path}/_applied"):
            batch_id, version, rows = name.rsplit("@", 2)
            current[batch_id] = max(current.get(batch_id, (-1, 0)), (int(version), int(rows)))
        return current

    def applied(self) -> dict[str, int]:
        """Ids of the batches already applied, with the number of rows each was made from."""
        return {batch_id: rows for batch_id, (_, rows) in self._current().items()}

    def _folder(self, batch_id: str, version: int) -> str:
        return f"{self.path}/partials/{batch_id}@{version}"

    def apply(self, batch_id: str, partial: DataFrame, rows: int = 0) -> None:
        """Make ``partial`` the batch's part of the table; ``rows`` tells how many rows it sums up."""
        version = self._current().get(batch_id, (-1, 0))[0] + 1
        named = partial.select(*self.partial_schema.names).withColumn("_batch", F.lit(batch_id))
        # A folder without a marker is left by a run that stopped half way.
        named.write.mode("overwrite").parquet(self._folder(batch_id, version))
        _touch(self.spark, f"{self.path}/_applied/{batch_id}@{version}@{rows}")

    def table(self) -> DataFrame:
        """The stored table, columns in the order of the partial schema."""
        folders = [self._folder(batch_id, version) for batch_id, (version, _) in self._current().items()]
        if not folders:
            return self.spark.createDataFrame([], self.partial_schema)
        schema = T.StructType([*self.partial_schema.fields, T.StructField("_batch", T.StringType())])
        partials = self.spark.read.schema(schema).parquet(*folders)
        return partials.groupBy(*self.keys).agg(*self.merge()).select(*self.partial_schema.names)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (on any Hadoop file system)."""
    p, fs = _hadoop_fs(spark, path)
    fs.create(p, True).close()


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    p, fs = _hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


class ReplacedTable:
    """A partitioned table that every write replaces as a whole.

    Each write goes to a folder of its own, and a marker then makes it the current one.  So readers see
    the old rows or the new ones, never both and never half of them, and no earlier file is touched.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def replace(self, df: DataFrame, partition_by: str) -> DataFrame:
        """Write ``df``, partitioned by one of its columns, and make it the table's only content."""
        versions = [int(name.split("@")[0]) for name in _list_names(self.spark, f"{self.path}/_current")]
        name = f"{max(versions, default=0) + 1:09}@{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(partition_by).parquet(f"{self.path}/versions/{name}")
        _touch(self.spark, f"{self.path}/_current/{name}")
        return self.table()

    def table(self) -> DataFrame:
        names = _list_names(self.spark, f"{self.path}/_current")
        if not names:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/versions/{names[-1]}")
        return rows.select(self.schema.names)


def batch_sizes(df: DataFrame, batch: Column) -> dict[str, int]:
    """The rows of every batch id of ``df``, by id (one small value per batch)."""
    return dict(df.groupBy(batch.cast("string").alias("b")).count().where("b is not null").orderBy("b").collect())


def run_batches(store: PartialStore, rows: DataFrame, batch: Column, partial: Callable[[DataFrame], DataFrame],
                stop_after: int | None = None, select: Callable[[str], Column] | None = None) -> list[str]:
    """Apply every batch of ``rows`` that is new or has more rows than when it was applied.

    ``select(batch_id)`` gives the filter of one batch's rows.  It should be a plain range on a
    stored column (see :func:`ingest_day_range`) so the filter reaches the Parquet scan and each
    batch reads only the row groups that can hold it; the default compares ``batch`` itself.
    ``stop_after`` applies at most that many batches (a controlled stop, used to resume later).
    Returns the ids applied now.

    ``rows`` has to be the whole log of every batch in it.  A batch with fewer rows than before can't be that, and
    is an error before anything is written: its rows would otherwise be lost or replace the earlier ones.
    """
    done, sizes = store.applied(), batch_sizes(rows, batch)
    if partial_logs := sorted(b for b, n in sizes.items() if n < done.get(b, 0)):
        raise ValueError(f"batches have fewer rows than when they were applied: {', '.join(partial_logs)}")
    pending = {b: n for b, n in sizes.items() if n > done.get(b, 0)}
    applied_now = list(pending)[:stop_after]
    for b in applied_now:
        condition = select(b) if select is not None else (batch.cast("string") == F.lit(b))
        store.apply(b, partial(rows.where(condition)), pending[b])
    return applied_now


def ingest_day_range(ts: str = "ingest_time") -> Callable[[str], Column]:
    """Filter of one UTC day of ``ts``, as a half-open timestamp range that Parquet can push down."""
    import datetime as dt

    def select(day: str) -> Column:
        start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))

    return select


SKETCH_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
    ]
)


def daily_sketch_store(spark: SparkSession, path: str, precision: int = DEFAULT_PRECISION) -> PartialStore:
    """Per-tenant daily sketches; partials merge by sum and sketch union."""
    return PartialStore(
        spark, path, SKETCH_TABLE_SCHEMA, ["tenant", "day"],
        lambda: [F.sum("rows").cast("bigint").alias("rows"), union_of(F.col("sketch")).alias("sketch")],
    )


def daily_partial(precision: int = DEFAULT_PRECISION, key: str = "user_key") -> Callable[[DataFrame], DataFrame]:
    def build(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", dates.utc_day(F.col("event_time"))).groupBy("tenant", "day").agg(
            F.count(F.lit(1)).alias("rows"), sketch_of(F.col(key), precision).alias("sketch")
        )

    return build


def ingest_day(ts: str = "ingest_time") -> Column:
    return dates.utc_day(F.col(ts))


def build_daily_sketch_store(spark: SparkSession, rows: DataFrame, path: str, precision: int = DEFAULT_PRECISION,
                             stop_after: int | None = None) -> DataFrame:
    """Process ``rows`` in batches by UTC ingest date into the daily sketch table at ``path``."""
    store = daily_sketch_store(spark, path, precision)
    run_batches(store, rows, ingest_day(), daily_partial(precision), stop_after, ingest_day_range())
    return store.table()


FREQUENCY_SCHEMA = T.StructType(
    [
        T.StructField("user_key", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def frequency_store(spark: SparkSession, path: str) -> PartialStore:
    """Per-key frequency table; partials add up."""
    return PartialStore(
        spark, path, FREQUENCY_SCHEMA, ["user_key"],
        lambda: [F.sum("n").cast("bigint").alias("n")],
    )


def frequency_partial(key: str = "user_key") -> Callable[[DataFrame], DataFrame]:
    def build(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col(key).alias("user_key")).agg(F.count(F.lit(1)).alias("n"))

    return build


def build_frequency_table(spark: SparkSession, rows: DataFrame, path: str, stop_after: int | None = None) -> DataFrame:
    """Upsert each UTC ingest day's per-key counts into the frequency table at ``path``."""
    store = frequency_store(spark, path)
    run_batches(store, rows, ingest_day(), frequency_partial(), stop_after, ingest_day_range())
    return store.table()


def daily_sketch_store_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The activity log processed in ingest-date batches into stored per-tenant daily sketches."""
    return build_daily_sketch_store(spark, activity(spark, tables_dir), path or new_work_dir(spark, "daily-sketches"))


def frequency_table_upsert_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The activity log's per-key counts upserted day by day into a stored frequency table."""
    return build_frequency_table(spark, activity(spark, tables_dir), path or new_work_dir(spark, "frequency-table"))


def sketch_rollup_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Weekly and whole-span distinct users from the stored daily sketches (no event rescan)."""
    table = daily_sketch_store_job(spark, tables_dir, path)
    return sketch_rollup(table)


def stored_sketches(spark: SparkSession, tables_dir: str, precision: int = DEFAULT_PRECISION,
                    path: str | None = None) -> DataFrame:
    """Write the (tenant, day) sketch table and return a reader of the stored copy only."""
    from keycount.operators.sketches import daily_sketches

    path = path or new_work_dir(spark, "sketches")
    daily_sketches(activity(spark, tables_dir), precision=precision).write.mode("errorifexists").parquet(path)
    return spark.read.schema(SKETCH_TABLE_SCHEMA).parquet(path)


def sketch_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts read from a stored sketch table without rescanning the events."""
    stored = stored_sketches(spark, tables_dir)
    return estimate_sketches(stored, ["tenant", "day"], name="estimate")


def sketch_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sketches unioned per tenant, so a user seen on several days counts once."""
    stored = stored_sketches(spark, tables_dir)
    merged = merge_sketches(stored, ["tenant"])
    return estimate_sketches(
        merged.withColumnRenamed("sketches", "days"), ["tenant", "days"], name="merged_estimate"
    ).select("tenant", F.col("days").cast("bigint").alias("days"), "merged_estimate")


def ingest_activity(spark: SparkSession, source: str, table_path: str, key: str = "user_key",
                    files_per_day: int = 4) -> DataFrame:
    """Load raw activity into a table partitioned by UTC event day, dropping exact repeats.

    The distinct rows are staged first, and the metrics come from that pass: rows read are observed
    before de-duplication, distinct rows and the distinct-user estimate after it.  Rows that the
    table does not hold yet are then appended, so late deliveries add to their event day, and running a delivery
    again leaves the table unchanged.  ``files_per_day`` spreads a day over that many tasks.
    """
    raw = spark.read.schema(ACTIVITY_SCHEMA).parquet(source)
    counted, read_handle = observe_row_count(raw, "rows_read")
    distinct = counted.dropDuplicates()
    written, write_handle = observe_approx_distinct(
        distinct, key, DEFAULT_PRECISION, name="distinct_users", rows_name="rows_written"
    )
    staged = new_work_dir(spark, "delivery")
    written.write.parquet(staged)
    fresh = spark.read.schema(ACTIVITY_SCHEMA).parquet(staged).withColumn("day", dates.utc_day(F.col("event_time")))
    if path_exists(spark, table_path):
        schema = T.StructType([*ACTIVITY_SCHEMA.fields, T.StructField("day", T.DateType())])
        fresh = fresh.subtract(spark.read.schema(schema).parquet(table_path))
    spread = fresh.repartition("day", F.pmod(F.xxhash64("event_id"), F.lit(files_per_day)))
    spread.write.mode("append").partitionBy("day").parquet(table_path)
    r = {"rows_read": 0, "rows_written": 0, "distinct_users": 0}  # an empty input reports nothing
    if not raw.isEmpty():
        r |= read_handle.values() | write_handle.values()
    return spark.createDataFrame(
        [(r["rows_read"], r["rows_written"], r["distinct_users"])],
        "rows_read bigint, rows_written bigint, distinct_users bigint",
    )


def ingest_activity_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The activity table loaded into a day-partitioned table without exact repeats, with its metrics."""
    from keycount.sources.tables import table_path as source_path

    return ingest_activity(spark, source_path(tables_dir, "activity"), table_path or new_work_dir(spark, "activity-by-day"))
