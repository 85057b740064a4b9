"""Keyed pseudonyms: the same secret and value always give the same digest, and no value can be read back."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def secret_column(spark: SparkSession, secret: str) -> Column:
    """The secret as a column that no plan, query page or event log shows.

    A literal would be printed with every expression that holds it.  The secret is the one row of a local
    table instead, read by a scalar subquery: plans print a local table's column names, not its rows.
    """
    return spark.createDataFrame([(secret,)], "pepper string").scalar()


def pseudonym(value: Column, kind: str, secret: Column) -> Column:
    """SHA-256 of ``secret:kind:value`` as 64 hex digits; null stays null.

    ``kind`` keeps equal values of different columns apart.
    """
    return F.sha2(F.concat(secret, F.lit(f":{kind}:"), value.cast("string")), 256)
