import datetime as dt

import pytest
from pyspark.sql import functions as F

from keycount.plans import stores
from keycount.sources.tables import ACTIVITY_SCHEMA


def activity_rows(spark):
    base = dt.datetime(2026, 3, 2, 10)
    rows = []
    for i in range(60):
        event = base + dt.timedelta(hours=7 * i)
        ingest = event + dt.timedelta(minutes=5 if i % 5 else 4 * 24 * 60)
        rows.append((i, event, ingest, f"t{i % 2}", None if i % 11 == 0 else f"u{i % 9}", None, "view", None, None, None, None))
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def truth(df):
    return {(r[0], r[1]): (r[2], r[3]) for r in df.withColumn("day", F.to_date("event_time")).groupBy("tenant", "day").agg(
        F.count(F.lit(1)), F.count_distinct("user_key")).collect()}


def estimate_table(table):
    return {(r["tenant"], r["day"]): (r["rows"], r["e"]) for r in table.select(
        "tenant", "day", "rows", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("e")).collect()}


def test_daily_store_resumes_and_is_idempotent(spark, scratch):
    df = activity_rows(spark)
    path = scratch + "/store"
    stores.build_daily_sketch_store(spark, df, path, stop_after=3)
    partial = estimate_table(stores.daily_sketch_store(spark, path).table())
    assert partial and partial != truth(df)
    final = estimate_table(stores.build_daily_sketch_store(spark, df, path))
    assert final == truth(df)
    store = stores.daily_sketch_store(spark, path)
    first = sorted(store.applied())[0]
    rows_of_first = df.where(stores.ingest_day().cast("string") == first)
    store.apply(first, stores.daily_partial()(rows_of_first))
    assert estimate_table(store.table()) == truth(df)


def test_frequency_table_upsert(spark, scratch):
    df = activity_rows(spark)
    path = scratch + "/freq"
    stores.build_frequency_table(spark, df, path, stop_after=2)
    got = dict(stores.build_frequency_table(spark, df, path).collect())
    assert got == dict(df.groupBy("user_key").count().collect())


def test_ingest_is_rerunnable(spark, scratch):
    df = activity_rows(spark)
    src = scratch + "/raw"
    df.unionByName(df.limit(5)).write.parquet(src)
    out = scratch + "/table"
    m1 = stores.ingest_activity(spark, src, out).first()
    m2 = stores.ingest_activity(spark, src, out).first()
    assert (m1["rows_read"], m1["rows_written"]) == (65, 60) and m1 == m2
    assert spark.read.parquet(out).count() == 60


def test_batches_may_arrive_late_and_out_of_order(spark, scratch):
    df = activity_rows(spark)
    days = sorted(r[0] for r in df.select(stores.ingest_day().cast("string")).distinct().collect())
    day = stores.ingest_day().cast("string")
    path = scratch + "/late"
    stores.build_daily_sketch_store(spark, df.where(day != days[2]), path)
    stores.build_daily_sketch_store(spark, df, path)  # an earlier ingest day arrives last
    assert estimate_table(stores.daily_sketch_store(spark, path).table()) == truth(df)
    path = scratch + "/more"
    stores.build_daily_sketch_store(spark, df.where("event_id % 3 > 0"), path)
    stores.build_daily_sketch_store(spark, df, path)  # more rows for days that are already applied
    assert estimate_table(stores.daily_sketch_store(spark, path).table()) == truth(df)


def test_second_delivery_keeps_earlier_rows(spark, scratch):
    df = activity_rows(spark)
    df.where("event_id % 2 = 0").write.parquet(scratch + "/a")
    df.where("event_id % 2 = 1 or event_id < 9").write.parquet(scratch + "/b")
    for source in ("a", "b", "b"):
        stores.ingest_activity(spark, f"{scratch}/{source}", scratch + "/table")
    stored = spark.read.parquet(scratch + "/table")
    assert sorted(r.event_id for r in stored.collect()) == list(range(60))


def test_empty_delivery(spark, scratch):
    activity_rows(spark).limit(0).write.parquet(scratch + "/none")
    assert tuple(stores.ingest_activity(spark, scratch + "/none", scratch + "/table").first()) == (0, 0, 0)


def test_a_partial_log_is_refused(spark, scratch):
    df = activity_rows(spark)
    before = estimate_table(stores.build_daily_sketch_store(spark, df, scratch + "/store"))
    day = df.groupBy(stores.ingest_day().alias("d")).count().where("count > 1").first().d
    some = df.where(stores.ingest_day() == F.lit(day)).limit(1)
    with pytest.raises(ValueError, match=str(day)):
        stores.build_daily_sketch_store(spark, some, scratch + "/store")
    assert estimate_table(stores.daily_sketch_store(spark, scratch + "/store").table()) == before
