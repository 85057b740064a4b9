"""Jobs over stored per-key tallies and exported classic HyperLogLog register dumps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from keycount.operators import frequencies, registers
from keycount.session import new_work_dir
from keycount.sources.tables import read_table


_log = logging.getLogger(__name__)


def merge_frequencies(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """One frequency table from the saved tallies, leaving out tallies saved masked.

    The left-out tallies (names only, one row each) are written as a report table to
    ``report_dir`` and their number is logged.
    """
    merged, left_out = frequencies.merge_frequencies(read_table(spark, tables_dir, "key_tallies"))
    report_dir = report_dir or new_work_dir(spark, "masked-tallies")
    left_out.write.mode("errorifexists").parquet(report_dir)
    n = spark.read.parquet(report_dir).count()
    _log.info("merge_frequencies: %d masked tallies left out, listed in %s", n, report_dir)
    return merged


def register_dump_estimate(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validate each register dump and estimate the keys behind it; bad rows go to quarantine."""
    per_dump, rejected = registers.dump_estimates(read_table(spark, tables_dir, "register_dumps"))
    rejected.write.mode("errorifexists").parquet(quarantine_dir or new_work_dir(spark, "dump-quarantine"))
    return per_dump


def register_dump_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all dumps of each tenant and estimate the tenant's distinct keys."""
    return registers.merged_dump_estimates(read_table(spark, tables_dir, "register_dumps"))


def tally_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved (unmasked) tally: the share of its keys that occur in the activity log."""
    from keycount.sources.tables import activity

    return frequencies.tally_coverage(read_table(spark, tables_dir, "key_tallies"), activity(spark, tables_dir), "user_key")
