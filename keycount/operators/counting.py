"""Count a table's unique keys by a chosen technique, and compare estimators with the truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycount.functions.sketch import estimate_of
from keycount.operators import registers
from keycount.operators.exact import distinct_with_null
from keycount.operators.inflight import observe_approx_distinct
from keycount.operators.sketches import DEFAULT_RSD, relative_error

# Counting techniques and the request codes that select them.
TECHNIQUES = ("observed", "sketch", "approx", "frequencies", "exact")
TECHNIQUE_CODES = {"1": "observed", "2": "sketch", "3": "approx", "4": "frequencies"}

OBSERVED_PRECISION = 12
SKETCH_PRECISION = 14


def technique_aggregate(technique: str, key: Column) -> Column:
    """Aggregate computing ``technique`` over ``key``.

    ``frequencies`` and ``exact`` both give the number of distinct keys with null as one key:
    the size of the frequency table.
    """
    if technique == "observed":
        return estimate_of(key, OBSERVED_PRECISION)
    if technique == "sketch":
        return estimate_of(key, SKETCH_PRECISION)
    if technique == "approx":
        return F.coalesce(F.approx_count_distinct(key, DEFAULT_RSD), F.lit(0)).cast("bigint")
    if technique in ("frequencies", "exact"):
        return distinct_with_null(key)
    raise ValueError(f"unknown technique {technique!r}; choose one of {', '.join(TECHNIQUES)}")


def count_uniques(df: DataFrame, key: str, technique: str) -> DataFrame:
    """One row ``(technique, result)``.

    ``observed`` takes the estimate in flight: the rows pass through a ``noop`` write (standing in
    for the caller's job) and the sketch is filled by that same pass.
    """
    if technique not in TECHNIQUES:
        raise ValueError(f"unknown technique {technique!r}; choose one of {', '.join(TECHNIQUES)}")
    spark = df.sparkSession
    if technique == "observed":
        passed, handle = observe_approx_distinct(df, key, OBSERVED_PRECISION, name="result")
        passed.write.format("noop").mode("overwrite").save()
        value = handle.values()["result"]
        return spark.createDataFrame([(technique, value)], "technique string, result bigint")
    return df.agg(technique_aggregate(technique, F.col(key)).cast("bigint").alias("result")).select(
        F.lit(technique).alias("technique"), "result"
    )


def count_by_request(generated: DataFrame, key: str = "value", method: str = "method") -> DataFrame:
    """Per request: the count its ``method`` asks for, all methods in one grouped pass.

    Each method's aggregate only sees the rows of requests that chose it (other rows are null
    to it), so one aggregation serves a mix of methods.
    """
    from keycount.operators.exact import key_pairs

    pairs = key_pairs(generated, ["request_id", method], key)
    k = F.col(key)
    m = F.col(method)
    parts = [technique_aggregate(t, F.when(m == t, k)).alias(f"_{t}") for t in ("observed", "sketch", "approx")]
    agg = pairs.groupBy("request_id", method).agg(*parts, F.count(F.lit(1)).alias("_exact"))
    result = (
        F.when(m == "observed", F.col("_observed"))
        .when(m == "sketch", F.col("_sketch"))
        .when(m == "approx", F.col("_approx"))
        .otherwise(F.col("_exact"))
    )
    return agg.select("request_id", method, result.cast("bigint").alias("result"))


def method_comparison(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows ``(method, exact, estimate, rel_error)`` for exact, approx, sketch, classic.

    The exact count, the built-in estimate and the sketch share one aggregation; classic
    HyperLogLog comes from its register table.  The two per-group results are joined on the group.
    """
    by = list(by)
    k = F.col(key)
    from keycount.operators.exact import key_pairs

    pairs = key_pairs(df, by, key)
    grouped = pairs.groupBy(*by).agg(
        F.count(k).alias("exact"),
        F.coalesce(F.approx_count_distinct(k, DEFAULT_RSD), F.lit(0)).cast("bigint").alias("approx"),
        estimate_of(k, SKETCH_PRECISION).alias("sketch"),
    )
    classic = registers.corrected_estimate(pairs, key, by).withColumnRenamed("corrected", "classic")
    if by:
        # A null-safe match keeps a null group, and leaves both branches' scans identical, so
        # Spark reuses the single exchange that builds the distinct pairs.
        renamed = classic.select(*[F.col(c).alias(f"_r_{c}") for c in by], "classic")
        cond = None
        for c in by:
            part = grouped[c].eqNullSafe(renamed[f"_r_{c}"])
            cond = part if cond is None else cond & part
        both = grouped.join(renamed, on=cond, how="left").drop(*[f"_r_{c}" for c in by])
    else:
        both = grouped.withColumn("_g", F.lit(1)).join(classic.withColumn("_g", F.lit(1)), on="_g").drop("_g")
    methods = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("method"), F.col(src).cast("bigint").alias("estimate"))
                for name, src in (("exact", "exact"), ("approx", "approx"), ("sketch", "sketch"), ("classic", "classic"))
            ]
        )
    )
    out = both.select(*by, F.col("exact").cast("bigint").alias("exact"), methods.alias("m"))
    return out.select(
        *by,
        F.col("m.method").alias("method"),
        "exact",
        F.col("m.estimate").alias("estimate"),
        relative_error(F.col("m.estimate"), F.col("exact")).alias("rel_error"),
    )
