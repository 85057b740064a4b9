"""Weekly retention: how many of the keys first seen in a week come back in each later week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.functions import dates


def weekly_retention(df: DataFrame, key: str, time: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., cohort_week, weeks_later, cohort_users, active_users, retention``.

    In each group of ``by`` a non-null key belongs to the cohort of its first week (Monday, UTC).  Every cohort
    has a row for each later week up to the last week of the whole table, also for weeks without activity.

    A key's rows shrink to its set of weeks in every task before the only large shuffle, so a key with
    a third of all rows costs one short row a task.  All later steps work on counts per cohort and week.
    """
    by = list(by)
    week = dates.week_start(dates.utc_day(F.col(time)))
    last_week = df.agg(F.max(week)).scalar()
    weeks = df.where(F.col(key).isNotNull()).groupBy(*by, key).agg(F.collect_set(week).alias("weeks"))
    first = F.array_min("weeks")
    active = weeks.select(*by, first.alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        *by, "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("later")
    ).agg(F.count("*").alias("n"))
    cohorts = active.groupBy(*by, "cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("later", "n"))).alias("users"),
        F.max(F.when(F.col("later") == 0, F.col("n"))).alias("cohort_users"),
    )
    span = (F.datediff(last_week, "cohort_week") / 7).cast("int")
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), span)).alias("weeks_later"))
    users = F.coalesce(F.col("users")[F.col("weeks_later")], F.lit(0).cast("bigint"))
    return grid.select(
        *by, "cohort_week", "weeks_later", "cohort_users", users.alias("active_users"),
        (users / F.col("cohort_users")).alias("retention"),
    )
