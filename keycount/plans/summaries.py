"""Jobs that condense the activity log into stored daily summaries and answer from these alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keycount.functions import dates
from keycount.functions.sketch import sketch_estimate, sketch_of, union_of
from keycount.operators import summaries
from keycount.plans.stores import ReplacedTable
from keycount.session import new_work_dir
from keycount.sources.tables import activity

KEY = "user_key"
PERCENTILES = (0, 25, 50, 75, 90, 99, 100)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity(spark, tables_dir).withColumn("day", dates.utc_day(F.col("event_time")))


def _stored(table: DataFrame, path: str | None, name: str, partition_by: str = "day") -> DataFrame:
    """Write a summary table, replacing an earlier one at ``path``, and read it back."""
    spark = table.sparkSession
    return ReplacedTable(spark, path or new_work_dir(spark, name), table.schema).replace(table, partition_by)


def normalised_channel(channel: Column) -> Column:
    """A client channel in lower case, without spaces, tabs and line breaks around it."""
    return F.lower(F.trim(channel, F.lit(" \t\r\n")))


def users_weekly_by_channel(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Distinct users per tenant, normalised channel and week, united from stored daily sketches."""
    rows = _daily(spark, tables_dir).withColumn("channel", normalised_channel(F.col("channel")))
    daily = _stored(rows.groupBy("tenant", "channel", "day").agg(sketch_of(F.col(KEY), 14).alias("sketch")), path, "channel-sketches")
    weekly = daily.groupBy("tenant", "channel", dates.week_start(F.col("day")).alias("week_start"))
    return weekly.agg(sketch_estimate(union_of(F.col("sketch"))).alias("distinct_estimate"))


def tenant_overlap_weekly(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Per week and pair of tenants: users they share and users of only one, from stored daily sketches."""
    daily = _stored(summaries.theta_sketches(_daily(spark, tables_dir), KEY, ["tenant", "day"]), path, "theta-sketches")
    weekly = daily.withColumn("week_start", dates.week_start(F.col("day")))
    return summaries.overlap_from_sketches(weekly, "tenant", ["week_start"])


def key_frequency_quantiles(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Quantiles of rows per user key, per tenant and over all tenants, from one stored summary per tenant."""
    stored = _stored(summaries.frequency_sketches(activity(spark, tables_dir), KEY, "tenant"), path, "frequency-sketches", "tenant")
    return summaries.frequency_quantiles(stored, "tenant", PERCENTILES)


def frequent_users(spark: SparkSession, tables_dir: str, share: float = 0.01, path: str | None = None) -> DataFrame:
    """Users with at least ``share`` of their tenant's rows, from stored daily summaries of bounded size."""
    error = share / 4
    daily = summaries.frequent_key_summaries(_daily(spark, tables_dir), KEY, ["tenant", "day"], error)
    return summaries.frequent_keys(_stored(daily, path, "frequent-users"), KEY, "tenant", share, error)
