"""Jobs over a work-leave CSV file with a header line (every column text).

The counting jobs take values as written: no trimming, case folding or number parsing, so ``'0042'``,
``'42'`` and ``' 42 '`` are three ids, and ``''`` is kept apart from null.  Only :func:`clean_leave_days` parses
them, and sets aside what it can't read.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycount.operators import exact, inflight
from keycount.operators.sketches import approx_distinct, sketch_distinct
from keycount.session import new_work_dir
from keycount.sources.csv_io import read_csv_header

logger = logging.getLogger(__name__)


def leave_rows(spark: SparkSession, csv_path: str) -> DataFrame:
    """The leave file's rows: names from the header line, every column text."""
    return read_csv_header(spark, csv_path)


def exact_distinct_ids(spark: SparkSession, csv_path: str) -> DataFrame:
    """Distinct non-null employee ids as written."""
    return exact.count_distinct_exact(leave_rows(spark, csv_path), "id", name="distinct_ids").select(
        F.col("distinct_ids").cast("bigint").alias("distinct_ids")
    )


def approx_distinct_ids(spark: SparkSession, csv_path: str) -> DataFrame:
    """Built-in HLL++ estimate of the distinct ids at 5% relative standard deviation."""
    return approx_distinct(leave_rows(spark, csv_path), "id", name="approx_distinct_ids")


def sketch_distinct_ids(spark: SparkSession, csv_path: str) -> DataFrame:
    """Distinct ids estimated from one merged precision-14 sketch."""
    return sketch_distinct(leave_rows(spark, csv_path), "id", precision=14, name="distinct_ids_estimate")


def row_count(spark: SparkSession, csv_path: str) -> DataFrame:
    """All rows of the leave file, repeats and empty values included."""
    return exact.row_count(leave_rows(spark, csv_path)).select(F.col("Count").cast("bigint").alias("Count"))


def distinct_ids_by_type(spark: SparkSession, csv_path: str) -> DataFrame:
    """Per leave type as written: entries, distinct ids and distinct login handles."""
    return leave_rows(spark, csv_path).groupBy("leave_type").agg(
        exact.count_rows().cast("bigint").alias("entries"),
        exact.distinct_non_null(F.col("id")).cast("bigint").alias("distinct_ids"),
        exact.distinct_non_null(F.col("value")).cast("bigint").alias("distinct_values"),
    )


def inflight_distinct_values(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Rows passing into a Parquet copy, with the distinct-handle estimate taken in that pass."""
    passed, handle = inflight.observe_approx_distinct(
        leave_rows(spark, csv_path), "value", 12, name="distinct_values_estimate", rows_name="rows_passed"
    )
    passed.write.mode("errorifexists").parquet(out_dir or new_work_dir(spark, "leave-copy"))
    return handle.to_df(spark)


def inflight_value_frequencies(spark: SparkSession, csv_path: str, mask_keys: bool = False,
                               max_keys: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Rows per login handle counted while the rows pass into a Parquet copy."""
    passed, handle = inflight.observe_key_frequencies(
        leave_rows(spark, csv_path), "value", mask_keys, max_keys, spill_dir=new_work_dir(spark, "value-spill")
    )
    passed.write.mode("errorifexists").parquet(out_dir or new_work_dir(spark, "leave-copy"))
    return handle.to_df(spark)


class CleanedLeave(NamedTuple):
    """Totals of the usable entries, the rejected entries as they were read, and how many there are of both."""

    totals: DataFrame
    rejected: DataFrame
    usable_entries: int
    rejected_entries: int


def _trimmed(column: str) -> Column:
    """A value without spaces, tabs and line breaks around it."""
    return F.trim(F.col(column), F.lit(" \t\r\n"))


def clean_leave_days(entries: DataFrame, out_dir: str) -> CleanedLeave:
    """Leave days per employee and leave type from entries as typed; unusable entries go to quarantine.

    Rows equal in every column are one entry.  An entry is usable if its id has 1 to 18 digits and its days are
    digits with at most one decimal mark, a point or a comma, between them.  Zero padding of ids, case of
    leave types and white space around values don't matter; a null and an empty leave type are two groups.

    One pass parses, counts and writes all entries, into a folder each below ``out_dir``; the totals are read
    from the usable ones.
    """
    usable = F.coalesce(
        _trimmed("id").rlike(r"\A[0-9]{1,18}\z") & _trimmed("days").rlike(r"\A[0-9]+([.,][0-9]+)?\z"), F.lit(False)
    )
    checked = entries.distinct().withColumn("usable", usable)
    seen = Observation()
    counted = checked.observe(seen, F.count("*").alias("entries"), F.count_if("usable").alias("usable"))
    counted.write.partitionBy("usable").parquet(out_dir)
    schema = T.StructType([*entries.schema.fields, T.StructField("usable", T.BooleanType())])
    written = entries.sparkSession.read.schema(schema).parquet(out_dir)
    counts = {"entries": 0, "usable": 0} if written.isEmpty() else seen.get  # an empty input reports nothing

    days = F.translate(_trimmed("days"), ",", ".").cast("double")
    approved = F.coalesce(F.lower(_trimmed("approved")) == "true", F.lit(False))
    totals = written.where("usable").groupBy(
        _trimmed("id").cast("bigint").alias("employee_id"), F.lower(_trimmed("leave_type")).alias("leave_type")
    ).agg(
        F.count("*").alias("entries"), F.sum(days).alias("days"),
        F.sum(F.when(approved, days).otherwise(0.0)).alias("approved_days"),
    )
    return CleanedLeave(
        totals, written.where("not usable").drop("usable"), counts["usable"], counts["entries"] - counts["usable"]
    )


def days_by_employee(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Leave days per employee and leave type; reports how many entries were usable and rejected."""
    cleaned = clean_leave_days(leave_rows(spark, csv_path), out_dir or new_work_dir(spark, "leave-entries"))
    logger.info("%d leave entries are usable, %d are rejected", cleaned.usable_entries, cleaned.rejected_entries)
    return cleaned.totals
