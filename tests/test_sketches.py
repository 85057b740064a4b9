import math

import pytest
from pyspark.sql import functions as F

from keycount.functions.sketch import check_precision
from keycount.operators import sketches


def keys(spark, n, prefix="k", parts=4):
    return spark.range(n, numPartitions=parts).select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("k"))


def test_empty_and_null_key_handling(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("",), (None,)], "k string")
    assert sketches.sketch_distinct(df, "k").first()[0] == 3
    assert sketches.approx_distinct(df, "k").first()[0] == 3
    empty = spark.createDataFrame([], "k string")
    assert sketches.sketch_distinct(empty, "k").first()[0] == 0
    assert sketches.approx_distinct(empty, "k").first()[0] == 0


def test_default_key_is_first_column(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x")], "first string, second string")
    assert sketches.approx_distinct(df).first()[0] == 2


def test_estimate_error_bounds(spark):
    n = 50_000
    df = keys(spark, n).unionByName(keys(spark, n, parts=3))
    est = sketches.sketch_distinct(df, "k", precision=14).first()[0]
    assert abs(est - n) <= 0.03 * n
    approx = sketches.approx_distinct(df, "k").first()[0]
    assert abs(approx - n) <= 0.15 * n


def test_groups_are_independent(spark):
    a = keys(spark, 1000, "a").withColumn("g", F.lit("A"))
    b = keys(spark, 10, "b").withColumn("g", F.lit("B"))
    got = dict(sketches.sketch_distinct(a.unionByName(b), "k", by=["g"]).collect())
    assert got["B"] == 10 and abs(got["A"] - 1000) <= 30


def test_merge_counts_shared_keys_once(spark, scratch):
    days = keys(spark, 20_000).withColumn("day", (F.abs(F.hash("k")) % 5).cast("int"))
    shared = days.unionByName(keys(spark, 20_000).withColumn("day", F.lit(9)))
    built = sketches.build_sketches(shared, "k", ["day"], precision=12)
    built.write.parquet(scratch + "/s")
    stored = shared.sparkSession.read.parquet(scratch + "/s")
    merged = sketches.merge_sketches(stored, [], "sketch")
    est = sketches.estimate_sketches(merged, [], name="e").first()["e"]
    assert abs(est - 20_000) <= 0.06 * 20_000
    summed = sum(r["estimate"] for r in sketches.estimate_sketches(stored, ["day"]).collect())
    assert summed > 1.5 * 20_000


def test_precision_bounds():
    for p in (4, 12, 21):
        assert check_precision(p) == p
    for p in (3, 22, 12.0, None):
        with pytest.raises(ValueError):
            check_precision(p)


def test_mixed_precision_merge_is_an_error_unless_allowed(spark):
    df = keys(spark, 1000)
    s12 = sketches.build_sketches(df.withColumn("g", F.lit(1)), "k", ["g"], 12)
    s14 = sketches.build_sketches(df.withColumn("g", F.lit(1)), "k", ["g"], 14)
    both = s12.unionByName(s14)
    with pytest.raises(Exception):
        sketches.merge_sketches(both, ["g"]).collect()
    allowed = sketches.merge_sketches(both, ["g"], allow_different_precision=True)
    assert abs(sketches.estimate_sketches(allowed, ["g"]).first()["estimate"] - 1000) <= 60


def test_rolling_window_and_calendar(spark):
    import datetime as dt

    rows = [("t", dt.datetime(2026, 3, 2, 1), "u1"), ("t", dt.datetime(2026, 3, 3, 1), "u2"),
            ("t", dt.datetime(2026, 3, 12, 1), "u3"), ("s", dt.datetime(2026, 3, 5, 1), None)]
    df = spark.createDataFrame(rows, "tenant string, event_time timestamp, user_key string")
    daily = sketches.daily_sketches(df)
    got = {(r[0], r[1].day): r[2] for r in sketches.rolling_distinct(daily).collect()}
    assert got[("t", 2)] == 1 and got[("t", 3)] == 2 and got[("t", 8)] == 2 and got[("t", 9)] == 1
    assert got[("t", 10)] == 0 and got[("t", 12)] == 1 and got[("s", 2)] == 0 and got[("s", 5)] == 0
    assert len(got) == 2 * 11


def test_precision_sweep_rows(spark):
    df = keys(spark, 5000)
    out = sketches.precision_sweep(df, "k").collect()
    assert [r["precision"] for r in out] == list(range(4, 22))
    for r in out:
        assert r["exact"] == 5000
        assert abs(r["estimate"] - 5000) <= max(2, 4 * 1.04 / math.sqrt(2 ** r["precision"]) * 5000)
        assert math.isclose(r["rel_error"], (r["estimate"] - 5000) / 5000)


def test_cube_rollup_of_daily_sketches(spark):
    import datetime as dt

    rows = [("a", dt.datetime(2026, 3, 2), "u1"), ("a", dt.datetime(2026, 3, 9), "u1"), ("b", dt.datetime(2026, 3, 8), "u2")]
    df = spark.createDataFrame(rows, "tenant string, event_time timestamp, user_key string")
    got = {(r[0], r[1]): r[2] for r in sketches.sketch_rollup(sketches.daily_sketches(df)).collect()}
    assert got[("a", None)] == 1 and got[(None, None)] == 2
    assert got[(None, dt.date(2026, 3, 2))] == 2 and got[("a", dt.date(2026, 3, 9))] == 1


def test_union_of_two_sketch_columns(spark):
    from keycount.functions.sketch import sketch_estimate, union_pair

    a = sketches.build_sketches(keys(spark, 3000, "x").withColumn("g", F.lit(1)), "k", ["g"]).withColumnRenamed("sketch", "a")
    b = sketches.build_sketches(keys(spark, 3000, "x").union(keys(spark, 1000, "y")).withColumn("g", F.lit(1)), "k", ["g"])
    both = a.select("g", "a").join(b.select("g", "sketch"), "g")
    est = both.select(sketch_estimate(union_pair(F.col("a"), F.col("sketch"))).alias("e")).first()["e"]
    assert abs(est - 4000) <= 0.06 * 4000


def test_key_encoding_is_one_to_one(spark):
    from keycount.functions.sketch import sketch_key

    # Made-up keys around the escape character.
    values = ["", "\u0000", "\u0000\u0000", "a", "\u0000a", None]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    encoded = [r[0] for r in df.select(sketch_key(F.col("k"))).collect()]
    assert encoded[-1] is None
    assert len(set(encoded[:-1])) == 5 and "" not in encoded
    assert sketches.sketch_distinct(df, "k").first()[0] == 5
