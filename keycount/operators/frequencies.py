"""Per-key frequency tables: counts, masking, merging and the frequency histogram.

A frequency table is an ordinary DataFrame ``(by..., key, n)``, never a map in one cell, so it can
hold any number of keys and spill like any other aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASK = "*" * 11  # eleven asterisks stand in for every hidden key


def key_frequencies(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    name: str = "n",
) -> DataFrame:
    """Sum of weights (1 per row by default) per distinct key; null is a key of its own."""
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    return df.groupBy(*by, key).agg(F.sum(w).alias(name))


def mask_keys(freqs: DataFrame, key: str, name: str = "masked_key", count: str = "n") -> DataFrame:
    """Replace every key by the mask, keeping one row per original key and its count.

    The projection drops the key column right after the aggregation, so no key value reaches the
    result, and the plan refers to the column only by name.
    """
    return freqs.select(F.lit(MASK).alias(name), F.col(count))


def key_frequencies_masked(df: DataFrame, key: str) -> DataFrame:
    return mask_keys(key_frequencies(df, key), key)


def masked_tallies(tallies: DataFrame, tally: str = "tally", key: str = "key") -> DataFrame:
    """Tallies saved masked: every key in them is the mask."""
    return (
        tallies.groupBy(tally)
        .agg(F.bool_and(F.coalesce(F.col(key) == F.lit(MASK), F.lit(False))).alias("all_masked"))
        .where("all_masked")
        .select(tally)
    )


def merge_frequencies(
    tallies: DataFrame, tally: str = "tally", key: str = "key", count: str = "n", name: str = "total"
) -> tuple[DataFrame, DataFrame]:
    """Add counts per key over all unmasked tallies.

    Returns ``(merged, left_out)``: the merged table ``(key, total)`` and the masked tallies that
    were left out.  Adding is associative and commutative, so tallies merge in any order.
    """
    left_out = masked_tallies(tallies, tally, key)
    usable = tallies.join(left_out, on=tally, how="left_anti")
    merged = usable.groupBy(key).agg(F.sum(F.col(count)).cast("bigint").alias(name))
    return merged, left_out


def add_frequency_tables(*tables: DataFrame, key: str = "key", count: str = "n") -> DataFrame:
    """Combine unmasked frequency tables by adding counts per key."""
    if not tables:
        raise ValueError("need at least one table")
    union = tables[0].select(key, count)
    for t in tables[1:]:
        union = union.unionByName(t.select(key, count))
    return union.groupBy(key).agg(F.sum(count).cast("bigint").alias(count))


def frequency_histogram(df: DataFrame, key: str) -> DataFrame:
    """How many keys occur exactly f times, for every f present; shows no key."""
    freqs = key_frequencies(df, key, name="f")
    return freqs.groupBy(F.col("f").alias("occurrences")).agg(
        F.count(F.lit(1)).cast("bigint").alias("keys")
    )


def tally_coverage(tallies: DataFrame, source: DataFrame, source_key: str,
                   tally: str = "tally", key: str = "key") -> DataFrame:
    """Per unmasked tally: its distinct keys, how many occur in ``source``, and the share.

    Null stands for the null key on both sides (null-safe match).  Both sides are reduced to
    distinct keys before the join (each task collapses repeats first), so a key that fills a
    third of the source is still one row on the join; masked tallies are left out.
    """
    usable = tallies.join(masked_tallies(tallies, tally, key), on=tally, how="left_anti")
    pairs = usable.select(tally, F.col(key).alias("_k")).distinct()
    seen = source.select(F.col(source_key).alias("_s")).distinct().withColumn("_hit", F.lit(True))
    matched = pairs.join(seen, pairs["_k"].eqNullSafe(seen["_s"]), "left")
    out = matched.groupBy(tally).agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count("_hit").cast("bigint").alias("present"),
    )
    return out.withColumn("coverage", F.col("present").cast("double") / F.col("keys").cast("double"))
