"""Parquet tables of a data folder, read with explicit schemas.

Reading with a declared schema (instead of inferring it from file footers) pins every column's
type, so a job fails at planning time if a file drifts, and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("user_key", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("detail", T.StringType()),
    ]
)

CONTACTS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("col1", "col2", "col3")]
)

LEAVE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("id", "value", "leave_type", "start_date", "days", "approved")
    ]
)

KEY_TALLIES_SCHEMA = T.StructType(
    [
        T.StructField("tally", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

REGISTER_DUMPS_SCHEMA = T.StructType(
    [
        T.StructField("dump", T.StringType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("rnk", T.IntegerType()),
    ]
)

WEIGHT_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("spec", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

COUNT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("rows", T.StringType()),
        T.StructField("cols", T.StringType()),
        T.StructField("technique", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("salt", T.LongType()),
    ]
)

SCHEMAS = {
    "activity": ACTIVITY_SCHEMA,
    "contacts": CONTACTS_SCHEMA,
    "leave_entries": LEAVE_SCHEMA,
    "key_tallies": KEY_TALLIES_SCHEMA,
    "register_dumps": REGISTER_DUMPS_SCHEMA,
    "weight_specs": WEIGHT_SPECS_SCHEMA,
    "count_requests": COUNT_REQUESTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (one Parquet file or folder per table)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity")
