import hashlib
import os

from pyspark.sql import functions as F

from keycount.functions.pseudonyms import pseudonym, secret_column
from keycount.plans.pseudonymised import activity_pseudonymised_export
from keycount.sources.tables import activity

SECRET = "made-up-pepper"  # made up for the test


def test_counts_per_group_stay_and_a_rerun_replaces(spark, sf0001, scratch):
    out = scratch + "/export"
    first = activity_pseudonymised_export(spark, sf0001, SECRET, out).count()
    export = activity_pseudonymised_export(spark, sf0001, SECRET, out)
    rows = activity(spark, sf0001)
    assert export.count() == first == rows.count()

    def frequencies(df, key):
        return sorted(map(tuple, df.groupBy("tenant", key).count().select("tenant", F.col(key).isNull(), "count").collect()))

    for hidden, key in (("user_ref", "user_key"), ("account_ref", "account_id")):
        assert frequencies(export, hidden) == frequencies(rows, key)
    version = sorted(os.listdir(out + "/versions"))[-1]
    days = {d for d in os.listdir(f"{out}/versions/{version}") if d.startswith("day=")}
    assert len(days) == rows.select(F.to_date("event_time")).distinct().count()


def test_no_plan_shows_the_secret(spark):
    df = spark.createDataFrame([("u1",), ("",), (None,)], "k string")
    hidden = df.select("k", pseudonym(F.col("k"), "user", secret_column(spark, SECRET)).alias("ref"))
    expected = {k: k if k is None else hashlib.sha256(f"{SECRET}:user:{k}".encode()).hexdigest() for k in ("u1", "", None)}
    assert dict(hidden.collect()) == expected
    plans = hidden._jdf.queryExecution()
    assert SECRET not in plans.toString() and SECRET not in plans.executedPlan().toString()
    assert "made-up" not in hidden._jdf.queryExecution().optimizedPlan().toString()
