"""Streaming address export: validate and filter address CSV files as they arrive."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycount.functions.email import PROVIDERS
from keycount.operators import emails
from keycount.sources import csv_io
from keycount.sources.tables import CONTACTS_SCHEMA


def email_filter(spark: SparkSession, source_dir: str, work: str, files_per_batch: int = 1,
                 providers: Sequence[str] = PROVIDERS) -> tuple[DataFrame, list[int]]:
    """Kept rows of every arriving header-less address file, appended to a CSV folder sink.

    The file sink commits each micro-batch exactly once with the checkpoint.  The kept-row
    count of each batch is observed in the batch itself and read from the query progress.
    Returns the sink's rows and the per-batch counts of this run.
    """
    stream = (
        spark.readStream.schema(CONTACTS_SCHEMA)
        .options(**csv_io._COMMON)
        .option("multiLine", "true")
        .option("nullValue", csv_io._NULL_MARKER)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(source_dir)
    )
    kept = emails.keep_provider_addresses(stream, providers=providers).observe(
        "kept_per_batch", F.count(F.lit(1)).alias("kept_rows")
    )
    out = f"{work}/kept"
    query = (
        kept.writeStream.format("csv")
        .options(**csv_io._COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("path", out)
        .option("checkpointLocation", f"{work}/_ck")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counts = []
    for progress in query.recentProgress:
        metrics = progress.observedMetrics.get("kept_per_batch") if progress.observedMetrics else None
        if metrics is not None and progress.numInputRows > 0:
            counts.append(int(metrics["kept_rows"]))
    logging.getLogger(__name__).info("email_filter: kept rows per batch %s", counts)
    return csv_io.read_csv_positional(spark, out, ("col1", "col2", "col3")), counts
