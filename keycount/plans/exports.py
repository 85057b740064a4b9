"""Address export jobs: read a header-less address CSV, validate, filter, count and write."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycount.functions.email import PROVIDERS
from keycount.operators import emails
from keycount.operators.inflight import observe_row_count
from keycount.session import path_exists
from keycount.sources.csv_io import read_csv_positional, write_csv

ADDRESS_COLUMNS = ("col1", "col2", "col3")


def read_addresses(spark: SparkSession, csv_path: str) -> DataFrame:
    return read_csv_positional(spark, csv_path, ADDRESS_COLUMNS)


def validate_export(spark: SparkSession, csv_path: str, out_path: str,
                    providers: Sequence[str] = PROVIDERS) -> tuple[DataFrame, int]:
    """Keep valid addresses of ``providers`` and write them as header-less CSV to ``out_path``.

    The kept-row count is observed in the writing pass (no second action).  An existing target
    folder is an error, raised before anything is written.  Returns the kept rows (lazy) and
    the count.
    """
    if path_exists(spark, out_path):
        raise FileExistsError(f"target folder already exists: {out_path}")
    kept = emails.keep_provider_addresses(read_addresses(spark, csv_path), providers=providers)
    counted, handle = observe_row_count(kept, "kept_rows")
    write_csv(counted, out_path, header=False, mode="errorifexists")
    n = handle.values()["kept_rows"]
    logging.getLogger(__name__).info("validate_export: %d rows kept and written to %s", n, out_path)
    return kept, n


def quarantine_split(df: DataFrame, split_path: str,
                     providers: Sequence[str] = PROVIDERS) -> tuple[DataFrame, dict, dict]:
    """Sort rows into kept / other / invalid; write kept rows and quarantine invalid ones.

    One pass writes every row partitioned by outcome under ``split_path``: the
    ``outcome=kept`` folder is the output, ``outcome=invalid`` the quarantine and
    ``outcome=other`` holds valid addresses of other providers.  The per-outcome counts are
    observed in the same pass.  Returns the labeled rows (lazy), the counts and the folders.
    """
    labeled = emails.outcome(df, providers=providers)
    observed, handle = _observe_outcomes(labeled)
    observed.write.mode("errorifexists").partitionBy("outcome").parquet(split_path)
    folders = {
        "output": f"{split_path}/outcome={emails.KEPT}",
        "quarantine": f"{split_path}/outcome={emails.INVALID_OUTCOME}",
        "other": f"{split_path}/outcome={emails.OTHER}",
    }
    return labeled, handle.values(), folders


def _observe_outcomes(labeled: DataFrame):
    from pyspark.sql import Observation
    from pyspark.sql import types as T

    from keycount.operators.inflight import MetricHandle

    obs = Observation("outcomes")
    names = (emails.KEPT, emails.OTHER, emails.INVALID_OUTCOME)
    exprs = [F.count_if(F.col("outcome") == F.lit(n)).alias(n) for n in names]
    schema = T.StructType([T.StructField(n, T.LongType()) for n in names])
    return labeled.observe(obs, *exprs), MetricHandle(obs, schema)
