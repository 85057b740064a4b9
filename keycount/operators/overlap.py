"""How many keys two groups share, for every pair of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_overlap(df: DataFrame, key: str, group: str) -> DataFrame:
    """``{group}_a, {group}_b, shared_users, all_users, overlap`` for every pair of different groups.

    Keys are distinct and non-null.  Pairs without a shared key are listed, and so are groups whose keys are all
    null; rows without a group are left out.  ``overlap`` is null if neither group has a key.

    Groups are never joined on their keys.  Each key yields one row with its set of groups, equal
    sets are counted together, and only these counts are spread over the pairs of a set.  So the work
    grows with the keys and with the pairs of groups that the result lists anyway.
    """
    rows = df.where(F.col(group).isNotNull())
    by_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_set(group)).alias("groups"))
    sets = by_key.groupBy("groups").agg(F.count("*").alias("n"))
    first = sets.select("groups", "n", F.posexplode("groups").alias("i", "a"))
    shared = first.select("a", "n", F.explode(F.expr("slice(groups, i + 2, size(groups))")).alias("b"))
    shared = shared.groupBy("a", "b").agg(F.sum("n").alias("shared"))

    sizes = sets.select("n", F.explode("groups").alias("g")).unionAll(
        rows.select(F.lit(0).cast("bigint").alias("n"), F.col(group).alias("g")).distinct()
    ).groupBy("g").agg(F.sum("n").alias("n"))
    every = sizes.agg(F.collect_list(F.struct("g", "n"))).scalar()
    pairs = sizes.select(F.col("g").alias("a"), F.col("n").alias("n_a"), F.explode(every).alias("other"))
    pairs = pairs.where(F.col("a") < F.col("other.g")).select(
        "a", F.col("other.g").alias("b"), (F.col("n_a") + F.col("other.n")).alias("both")
    )
    found = pairs.join(shared, ["a", "b"], "left").withColumn("shared", F.coalesce("shared", F.lit(0).cast("bigint")))
    total = F.col("both") - F.col("shared")
    return found.select(
        F.col("a").alias(f"{group}_a"), F.col("b").alias(f"{group}_b"), F.col("shared").alias("shared_users"),
        total.alias("all_users"), F.when(total > 0, F.col("shared") / total).alias("overlap"),
    )
