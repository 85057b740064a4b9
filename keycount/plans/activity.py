"""Counting jobs over the activity log (key ``user_key``, grouped by tenant, day or event type)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycount.functions import dates
from keycount.operators import cohorts, counting, exact, frequencies, overlap, people, registers, sketches
from keycount.operators.dedup import first_delivery
from keycount.sources.tables import activity

KEY = "user_key"
PROFILE_COLUMNS = ("tenant", "user_key", "account_id", "channel", "session_id")


def count_distinct_exact(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Distinct non-null user keys: the ground truth for every estimate."""
    return exact.count_distinct_exact(activity(spark, tables_dir), key).select(
        F.col("distinct_keys").cast("bigint").alias("distinct_keys")
    )


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row, repeated deliveries and null keys included."""
    return exact.row_count(activity(spark, tables_dir)).select(F.col("Count").cast("bigint").alias("Count"))


def distinct_key_count(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Distinct user keys with null as one key; shows no key."""
    return exact.distinct_key_count(activity(spark, tables_dir), key).select(
        F.col("distinct_keys").cast("bigint").alias("distinct_keys")
    )


def key_frequencies(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Rows per user key (null is a key)."""
    return frequencies.key_frequencies(activity(spark, tables_dir), key)


def key_frequencies_masked(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Rows per user key with every key replaced by the mask."""
    return frequencies.key_frequencies_masked(activity(spark, tables_dir), key)


def key_frequencies_by_tenant(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Rows per (tenant, user key)."""
    return frequencies.key_frequencies(activity(spark, tables_dir), key, by=["tenant"])


def frequency_histogram(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Number of keys seen once, twice, ...; shows no key."""
    return frequencies.frequency_histogram(activity(spark, tables_dir), key)


def key_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, empties and distinct counts of the candidate key columns."""
    return exact.key_column_profile(activity(spark, tables_dir), PROFILE_COLUMNS)


def event_type_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type: rows, exact distinct users and a precision-14 sketch estimate."""
    both = exact.exact_beside(
        activity(spark, tables_dir),
        ["event_type"],
        KEY,
        lambda k: [F.count(k).alias("distinct_users"), sketches.estimate_of(k, 14).alias("users_estimate")],
    )
    return both.select(
        "event_type", F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_users").cast("bigint").alias("distinct_users"), "users_estimate",
    )


def distinct_users_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per (tenant, event type), per tenant and overall."""
    return exact.distinct_rollup(activity(spark, tables_dir), KEY, ["tenant", "event_type"]).select(
        "tenant", "event_type", F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_users").cast("bigint").alias("distinct_users"),
    )


def distinct_users_per_tenant_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and distinct users per tenant and UTC event day."""
    a = activity(spark, tables_dir).withColumn("day", dates.utc_day(F.col("event_time")))
    return exact.rows_and_distinct(a, KEY, ["tenant", "day"]).select(
        "tenant", "day", F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_users").cast("bigint").alias("distinct_users"),
    )


def approx_distinct(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Built-in HLL++ estimate at 5% relative standard deviation."""
    return sketches.approx_distinct(activity(spark, tables_dir), key)


def sketch_distinct(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Per tenant: precision-14 sketch estimate of distinct users."""
    return sketches.sketch_distinct(activity(spark, tables_dir), key, by=["tenant"], precision=14)


def sketch_build(spark: SparkSession, tables_dir: str, precision: int = 12) -> DataFrame:
    """Per (tenant, UTC day): rows and a binary sketch of the users."""
    return sketches.daily_sketches(activity(spark, tables_dir), KEY, precision=precision)


def sketch_precision_sweep(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Exact distinct users beside the sketch estimate at every precision 4..21."""
    return sketches.precision_sweep(activity(spark, tables_dir), key)


def rolling_7day_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and day: estimated distinct users over the trailing seven days."""
    daily = sketches.daily_sketches(activity(spark, tables_dir), KEY, precision=12)
    return sketches.rolling_distinct(daily, days=7)


def hll_registers(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Classic HyperLogLog registers of the users per tenant (sparse table)."""
    return registers.classic_registers(activity(spark, tables_dir), key, by=["tenant"])


def hll_raw_estimate(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Per tenant: empty registers and the raw harmonic-mean estimate."""
    return registers.raw_estimate(activity(spark, tables_dir), key, by=["tenant"])


def hll_corrected_estimate(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Per tenant: classic HyperLogLog with small- and large-range corrections."""
    return registers.corrected_estimate(activity(spark, tables_dir), key, by=["tenant"])


def accuracy_report(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Exact distinct users beside each estimator's result and its relative error."""
    return counting.method_comparison(activity(spark, tables_dir), key)


def method_comparison_by_tenant(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Per tenant: exact count, built-in estimate, precision-14 sketch and classic HyperLogLog."""
    return counting.method_comparison(activity(spark, tables_dir), key, by=["tenant"])


def count_uniques_activity(spark: SparkSession, tables_dir: str, technique: str = "exact") -> DataFrame:
    """The activity log's unique users by the chosen technique."""
    return counting.count_uniques(activity(spark, tables_dir), KEY, technique)


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event: its first delivery."""
    return first_delivery(activity(spark, tables_dir))


def key_spelling_variants(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Per canonical user handle: the raw spellings seen and their rows."""
    return exact.spelling_variants(activity(spark, tables_dir), key)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and UTC event day: rows, rows too late for the streams (ingested more than three
    days after the event), rows ingested before their event time (clock skew), and the largest
    delay in seconds."""
    a = activity(spark, tables_dir)
    delay = F.unix_micros(F.col("ingest_time")) - F.unix_micros(F.col("event_time"))
    return a.groupBy("tenant", dates.utc_day(F.col("event_time")).alias("day")).agg(
        exact.count_rows().cast("bigint").alias("rows"),
        F.count_if(delay > F.lit(3 * 86_400_000_000)).cast("bigint").alias("too_late"),
        F.count_if(delay < F.lit(0)).cast("bigint").alias("ingested_early"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def person_identity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user key: the person behind it, found through shared accounts, with the person's keys and accounts."""
    return people.person_map(activity(spark, tables_dir), KEY, "account_id")


def user_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and week of first use: how many of those users are active in each later week."""
    return cohorts.weekly_retention(activity(spark, tables_dir), KEY, "event_time", ["tenant"])


def tenant_user_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of tenants: the users active in both and their share of all users of the two."""
    return overlap.group_overlap(activity(spark, tables_dir), KEY, "tenant")


def classic_hll_settings_sweep(spark: SparkSession, tables_dir: str, key: str = KEY) -> DataFrame:
    """Exact distinct users beside classic HyperLogLog at every index width and two rank widths."""
    return registers.settings_sweep(activity(spark, tables_dir), key)
