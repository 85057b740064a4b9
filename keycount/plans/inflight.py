"""In-flight metric jobs: the activity log is copied by a job of its own, and counts are taken
from that same pass.

The copy (a Parquet write to ``out_dir``) stands for any job a user already runs; the metric
operators attach to its plan and add no stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keycount.operators import inflight
from keycount.session import new_work_dir
from keycount.sources.tables import activity

KEY = "user_key"


def _write(df: DataFrame, out_dir: str) -> None:
    df.write.mode("errorifexists").parquet(out_dir)


def observe_row_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the activity log counted while a copy of it is written."""
    passed, handle = inflight.observe_row_count(activity(spark, tables_dir), "rows")
    _write(passed, out_dir or new_work_dir(spark, "observed-copy"))
    return handle.to_df(spark)


def observe_approx_distinct(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Precision-12 distinct-user estimate taken while a copy of the activity log is written."""
    passed, handle = inflight.observe_approx_distinct(activity(spark, tables_dir), KEY, 12)
    _write(passed, out_dir or new_work_dir(spark, "observed-copy"))
    return handle.to_df(spark)


def observe_distinct_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact distinct users of the copied rows; tasks spill key digests to a shared folder."""
    passed, handle = inflight.observe_distinct_keys_spilled(
        activity(spark, tables_dir), KEY, new_work_dir(spark, "distinct-spill")
    )
    _write(passed, out_dir or new_work_dir(spark, "observed-copy"))
    return spark.createDataFrame([(handle.distinct_keys(spark),)], "distinct_keys bigint")


def observe_key_frequencies(spark: SparkSession, tables_dir: str, mask_keys: bool = False,
                            max_keys: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Rows per user key of the copied rows; tasks spill their counts to a shared folder."""
    passed, handle = inflight.observe_key_frequencies(
        activity(spark, tables_dir), KEY, mask_keys, max_keys, spill_dir=new_work_dir(spark, "frequency-spill")
    )
    _write(passed, out_dir or new_work_dir(spark, "observed-copy"))
    return handle.to_df(spark)


def observe_account_bytes(spark: SparkSession, tables_dir: str, max_keys: int | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Bytes per account of the copied rows, added up in the copy's own pass; null is an account."""
    passed, handle = inflight.observe_key_frequencies(
        activity(spark, tables_dir), "account_id", max_keys=max_keys, name="total_bytes",
        spill_dir=new_work_dir(spark, "bytes-spill"), weight="bytes",
    )
    _write(passed, out_dir or new_work_dir(spark, "observed-copy"))
    return handle.to_df(spark)
