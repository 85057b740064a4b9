"""Exact counts: rows, distinct keys (with or without null as a key), profiles and rollups.

Spark plans a distinct count as a two-step aggregation: a partial aggregate on ``(group, key)``
in each task collapses repeated keys before the shuffle, so a hot key costs one row per task, not
one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(by: Sequence[str] | str) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def count_rows() -> Column:
    return F.count(F.lit(1))


def distinct_non_null(key: Column) -> Column:
    """Aggregate: distinct non-null keys."""
    return F.count_distinct(key)


def distinct_with_null(key: Column) -> Column:
    """Aggregate: distinct keys where null counts as one key when present."""
    return F.count_distinct(F.struct(key))


def count_distinct_exact(df: DataFrame, key: str, by: Sequence[str] = (), name: str = "distinct_keys") -> DataFrame:
    """Distinct non-null values of ``key`` (per group of ``by``)."""
    by = _cols(by)
    return df.groupBy(*by).agg(distinct_non_null(F.col(key)).alias(name))


def row_count(df: DataFrame, by: Sequence[str] = (), name: str = "Count") -> DataFrame:
    """All rows, repeats and nulls included (per group of ``by``)."""
    by = _cols(by)
    return df.groupBy(*by).agg(count_rows().alias(name))


def distinct_key_count(df: DataFrame, key: str, by: Sequence[str] = (), name: str = "distinct_keys") -> DataFrame:
    """Distinct values of ``key`` with null as one key; shows no key."""
    by = _cols(by)
    return df.groupBy(*by).agg(distinct_with_null(F.col(key)).alias(name))


def rows_and_distinct(df: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """Per group: ``rows`` (all rows) and ``distinct_users`` (distinct non-null keys)."""
    return df.groupBy(*_cols(by)).agg(
        count_rows().alias("rows"), distinct_non_null(F.col(key)).alias("distinct_users")
    )


def distinct_rollup(df: DataFrame, key: str, levels: Sequence[str]) -> DataFrame:
    """Rows and distinct keys at every rollup level of ``levels`` (subtotals are true unions).

    A subtotal's distinct count is recomputed over its whole set by the grouping-set expansion,
    never summed from its parts.  The expansion runs over distinct ``(levels..., key)`` pairs
    carrying their row counts, not over the raw rows.
    """
    pairs = df.groupBy(*levels, key).agg(count_rows().alias("_n"))
    return pairs.rollup(*levels).agg(
        F.sum("_n").alias("rows"), distinct_non_null(F.col(key)).alias("distinct_users")
    )


def key_column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, nulls, empties and distinct counts of each column in ``columns``.

    The columns are unpivoted into ``(column_name, value)`` pairs so that one aggregation with a
    single distinct count serves them all.  Values are compared as text; a numeric column's text
    form is one-to-one with its values, and it can never be ``''``.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    )
    long = df.select(pairs.alias("p")).select("p.column_name", "p.value")
    return long.groupBy("column_name").agg(
        count_rows().alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == F.lit("")).alias("empties"),
        distinct_non_null(F.col("value")).alias("distinct_non_null"),
    ).withColumn(
        "distinct_with_null",
        F.col("distinct_non_null") + F.when(F.col("nulls") > 0, F.lit(1)).otherwise(F.lit(0)),
    ).select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("empties").cast("bigint").alias("empties"),
        F.col("distinct_non_null").cast("bigint").alias("distinct_non_null"),
        F.col("distinct_with_null").cast("bigint").alias("distinct_with_null"),
    )


def key_pairs(df: DataFrame, by: Sequence[str], key: str, count: str = "_n") -> DataFrame:
    """Distinct ``(by..., key)`` pairs with their row counts (null keys kept as a pair).

    Each task pre-aggregates its rows, so a hot key costs one row per task, and the single
    shuffle carries only distinct pairs.  Distinct counts, sketches and registers are all
    insensitive to repeats, so they can all be computed from this table; built once in a plan,
    its exchange is reused by every branch that reads it.
    """
    return df.groupBy(*_cols(by), key).agg(F.count(F.lit(1)).alias(count))


def exact_beside(df: DataFrame, by: Sequence[str], key: str, aggs) -> DataFrame:
    """Per group: ``rows`` plus the aggregates ``aggs(key_column)`` computed over distinct pairs.

    A distinct count becomes ``count(key)`` over the pairs, so no aggregate mixes a DISTINCT
    count with sketches (which Spark would plan by holding a sketch per distinct key).
    """
    pairs = key_pairs(df, by, key)
    return pairs.groupBy(*_cols(by)).agg(F.sum("_n").alias("rows"), *aggs(F.col(key)))


def canonical_handle(key: Column) -> Column:
    """A key's canonical spelling: trimmed of white space, lower-cased, and a ``u<digits>`` handle
    without zero padding (``' U000123\\t'`` -> ``'u123'``)."""
    folded = F.lower(F.regexp_replace(key, r"^\s+|\s+$", ""))
    digits = F.regexp_extract(folded, r"^u0*([0-9]+)$", 1)
    return F.when(digits != F.lit(""), F.concat(F.lit("u"), digits)).otherwise(folded)


def spelling_variants(df: DataFrame, key: str) -> DataFrame:
    """Per canonical key: how many raw spellings and rows it has (null keys left out).

    Distinct counts treat keys as written, so one user written several ways counts several
    times; this table sizes that effect.  A hot key collapses per task in the partial step.
    """
    k = F.col(key)
    return (
        df.where(k.isNotNull())
        .groupBy(canonical_handle(k).alias("canonical_key"))
        .agg(F.count_distinct(k).cast("bigint").alias("spellings"), count_rows().cast("bigint").alias("rows"))
    )
