"""De-duplication of repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(df: DataFrame, key: str = "event_id", order: str = "ingest_time") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` (any one of tied rows).

    ``min_by`` over a struct of all columns is an ordinary aggregate with a partial step, so a
    key delivered many times collapses to one row per task before the shuffle.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def exact_repeats_dropped(df: DataFrame) -> DataFrame:
    """Rows identical in every column kept once."""
    return df.dropDuplicates()
