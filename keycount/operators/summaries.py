"""Small mergeable summaries of keys: overlap of groups, spread of frequencies and the most frequent keys.

Each kind has a function that condenses rows into one summary per group, to be stored, and one that answers from
stored summaries alone.  Summaries of any days or groups can be merged, and none grows with the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.functions.sketch import sketch_key

#: Entries of a theta sketch, as a power of two.  Counts are exact below; above, their standard error is 0.8 % of
#: the keys in either group.
THETA_BITS = 14
#: Size of a quantile sketch; its ranks are off by about 0.7 %.
QUANTILE_SIZE = 400


def theta_sketches(df: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """``by..., sketch``: a theta sketch of the distinct non-null keys of each group."""
    return df.groupBy(*by).agg(F.theta_sketch_agg(sketch_key(F.col(key)), THETA_BITS).alias("sketch"))


def overlap_from_sketches(sketches: DataFrame, group: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., {group}_a, {group}_b, shared_users, only_a, only_b`` for every pair of groups with a sketch.

    Sketches of one group, such as those of several days, are united first.
    """
    by = list(by)
    united = sketches.groupBy(*by, group).agg(F.theta_union_agg("sketch", THETA_BITS).alias("sketch"))
    a = united.withColumnsRenamed({group: f"{group}_a", "sketch": "a"})
    b = united.withColumnsRenamed({group: f"{group}_b", "sketch": "b", **{c: f"_{c}" for c in by}})
    pair = F.col(f"{group}_a") < F.col(f"{group}_b")
    for c in by:
        pair &= F.col(c) == F.col(f"_{c}")

    def users(sketch: F.Column) -> F.Column:
        return F.theta_sketch_estimate(sketch).cast("bigint")

    return a.join(b, pair).select(
        *by, f"{group}_a", f"{group}_b", users(F.theta_intersection("a", "b")).alias("shared_users"),
        users(F.theta_difference("a", "b")).alias("only_a"), users(F.theta_difference("b", "a")).alias("only_b"),
    )


def frequency_sketches(df: DataFrame, key: str, group: str) -> DataFrame:
    """``group, keys, sketch``: how many keys a group has, and a quantile sketch of their numbers of rows."""
    counts = df.where(F.col(group).isNotNull()).groupBy(group, key).agg(F.count("*").alias("n"))
    return counts.groupBy(group).agg(
        F.count("*").alias("keys"), F.kll_sketch_agg_bigint("n", QUANTILE_SIZE).alias("sketch")
    )


def frequency_quantiles(sketches: DataFrame, group: str, percentiles: Sequence[int]) -> DataFrame:
    """``group, percentile, keys, frequency`` for every group, and for all of them together with a null group."""
    overall = sketches.groupBy().agg(F.sum("keys").alias("keys"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    every = sketches.select(group, "keys", "sketch").unionByName(overall.where("keys > 0"), allowMissingColumns=True)
    quantiles = (
        F.struct(F.lit(p).alias("percentile"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100.0)).alias("frequency"))
        for p in percentiles
    )
    return every.select("*", F.inline(F.array(*quantiles))).select(group, "percentile", "keys", "frequency")


def frequent_key_summaries(df: DataFrame, key: str, by: Sequence[str], error: float) -> DataFrame:
    """``by..., rows, frequent``: each group's rows, and its keys with at least the share ``error`` of them.

    There are ``1 / error`` such keys at most.  Null is a key.
    """
    by = list(by)
    counts = df.groupBy(*by, key).agg(F.count("*").alias("n"))
    totals = counts.groupBy(*by).agg(F.sum("n").alias("rows"))
    kept = counts.join(totals, by).where(F.col("n") >= F.col("rows") * error).groupBy(*by).agg(
        F.collect_list(F.struct(F.col(key).alias("key"), "n")).alias("frequent")
    )
    return totals.join(kept, by, "left")


def frequent_keys(summaries: DataFrame, key: str, group: str, share: float, error: float) -> DataFrame:
    """``group, key, rows_estimate, {group}_rows``: the keys with at least ``share`` of their group's rows.

    A key is missing from a summary only where it has less than ``error`` of the rows.  So the estimate is at
    most that share of all rows too low, and never too high.  Every key with ``share`` of the rows is listed,
    and none with less than ``share - error``.
    """
    totals = summaries.groupBy(group).agg(F.sum("rows").alias(f"{group}_rows"))
    counts = summaries.select(group, F.explode("frequent").alias("f")).groupBy(group, F.col("f.key").alias(key)).agg(
        F.sum("f.n").alias("rows_estimate")
    )
    listed = F.col("rows_estimate") >= F.col(f"{group}_rows") * (share - error)
    return counts.join(totals, group).where(listed).select(group, key, "rows_estimate", f"{group}_rows")
