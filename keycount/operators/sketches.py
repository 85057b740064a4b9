"""Approximate distinct counts: the built-in HLL++ estimator and mergeable binary sketches.

A sketch column is Spark's DataSketches HLL binary (``hll_sketch_agg``).  Sketches are built with
a partial aggregate per task and one small exchange, stored as Parquet ``binary``, merged with
``hll_union_agg`` (down rows) and read back with ``hll_sketch_estimate``, so counts over any union
of groups come from stored sketches without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keycount.functions import dates
from keycount.functions.sketch import (
    DEFAULT_PRECISION,
    MAX_PRECISION,
    MIN_PRECISION,
    check_precision,
    estimate_of,
    sketch_estimate,
    sketch_of,
    union_of,
)

DEFAULT_RSD = 0.05


def approx_distinct(df: DataFrame, key: str | None = None, rsd: float = DEFAULT_RSD, by: Sequence[str] = (),
                    name: str = "approx_distinct") -> DataFrame:
    """Spark's HLL++ estimate of distinct non-null keys; ``key`` defaults to the first column."""
    key = key or df.columns[0]
    return df.groupBy(*by).agg(
        F.coalesce(F.approx_count_distinct(F.col(key), rsd), F.lit(0)).cast("bigint").alias(name)
    )


def sketch_distinct(df: DataFrame, key: str, by: Sequence[str] = (), precision: int = 14,
                    name: str = "distinct_estimate") -> DataFrame:
    """Distinct estimate from one sketch per group, merged across partitions before estimating."""
    return df.groupBy(*by).agg(estimate_of(F.col(key), precision).alias(name))


def build_sketches(df: DataFrame, key: str, by: Sequence[str], precision: int = DEFAULT_PRECISION) -> DataFrame:
    """One row per group: ``rows`` and ``sketch`` (binary) of the non-null keys."""
    check_precision(precision)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), sketch_of(F.col(key), precision).alias("sketch")
    )


def daily_sketches(activity: DataFrame, key: str = "user_key", group: str = "tenant", time_col: str = "event_time",
                   precision: int = DEFAULT_PRECISION) -> DataFrame:
    """``(tenant, day, rows, sketch)`` with day the UTC date of the event time."""
    return build_sketches(
        activity.withColumn("day", dates.utc_day(F.col(time_col))), key, [group, "day"], precision
    ).select(group, "day", "rows", "sketch")


def estimate_sketches(sketches: DataFrame, by: Sequence[str], sketch: str = "sketch", name: str = "estimate") -> DataFrame:
    """Read the estimate of each stored sketch; an empty sketch gives 0."""
    return sketches.select(*by, sketch_estimate(F.col(sketch)).alias(name))


def merge_sketches(sketches: DataFrame, by: Sequence[str], sketch: str = "sketch",
                   allow_different_precision: bool = False) -> DataFrame:
    """Union the sketches of each group: ``sketches`` (count merged) and the merged ``sketch``."""
    return sketches.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sketches"),
        union_of(F.col(sketch), allow_different_precision).alias(sketch),
    )


def sketch_rollup(daily: DataFrame, group: str = "tenant", day: str = "day", sketch: str = "sketch") -> DataFrame:
    """Distinct estimates per (group, week), per group, per week and overall, from daily sketches.

    ``cube`` gives the four grouping sets in one pass over the daily table; each cell is a union
    of sketches, never a sum of estimates.
    """
    weekly = daily.withColumn("week_start", dates.week_start(F.col(day)))
    return weekly.cube(group, "week_start").agg(
        sketch_estimate(union_of(F.col(sketch))).alias("distinct_estimate")
    )


def rolling_distinct(daily: DataFrame, group: str = "tenant", day: str = "day", sketch: str = "sketch",
                     days: int = 7, name: str = "active_7d") -> DataFrame:
    """Per group and calendar day: estimated distinct keys over the trailing ``days`` days.

    Each daily sketch is fanned out to the ``days`` windows that contain it (a bounded fan-out),
    the windows are unioned per (group, day), and a calendar from the table's first to last day
    per group fills days without activity with 0.
    """
    # One row per group, so the whole-table window below holds as many rows as there are groups.
    span = daily.groupBy(group).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    everything = Window.partitionBy()
    bounds = span.select(
        group,
        F.min("_lo").over(everything).alias("first_day"),
        F.max("_hi").over(everything).alias("last_day"),
    )
    calendar = bounds.select(group, F.explode(F.sequence("first_day", "last_day")).alias(day))
    fanned = daily.select(
        group,
        F.explode(F.sequence(F.col(day), F.date_add(F.col(day), days - 1))).alias(day),
        F.col(sketch),
    )
    windows = fanned.groupBy(group, day).agg(union_of(F.col(sketch)).alias("_u"))
    return calendar.join(windows, on=[group, day], how="left").select(
        group, day, sketch_estimate(F.col("_u")).alias(name)
    )


def precision_sweep(df: DataFrame, key: str, precisions: Sequence[int] = tuple(range(MIN_PRECISION, MAX_PRECISION + 1))) -> DataFrame:
    """Exact distinct count beside a sketch estimate at each precision, from one scan."""
    from keycount.operators.exact import exact_beside

    for p in precisions:
        check_precision(p)
    wide = exact_beside(
        df, (), key, lambda k: [F.count(k).alias("exact")] + [estimate_of(k, p).alias(f"p{p}") for p in precisions]
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(p).alias("precision"), F.col(f"p{p}").alias("estimate")) for p in precisions])
    )
    return wide.select(F.col("exact").cast("bigint").alias("exact"), rows.alias("r")).select(
        F.col("r.precision").cast("int").alias("precision"),
        "exact",
        F.col("r.estimate").cast("bigint").alias("estimate"),
        relative_error(F.col("r.estimate"), F.col("exact")).alias("rel_error"),
    )


def relative_error(estimate: Column, exact: Column) -> Column:
    """``(estimate - exact) / exact``; null when exact is 0."""
    return F.when(exact == 0, F.lit(None).cast("double")).otherwise(
        (estimate.cast("double") - exact.cast("double")) / exact.cast("double")
    )
