import pytest
from pyspark.sql import functions as F

from keycount.operators import inflight


def sample(spark):
    data = [("a",), ("a",), ("b",), ("",), (None,), ("A",), (" a",)] * 30
    return spark.createDataFrame(data, "k string").repartition(4)


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_row_count_and_sketch_from_one_action(spark):
    df = sample(spark)
    passed, rows = inflight.observe_row_count(df)
    passed, est = inflight.observe_approx_distinct(passed, "k", 12)
    assert exchanges(passed) == exchanges(df)
    out = passed.collect()
    assert len(out) == 210
    assert rows.values() == {"rows": 210}
    assert est.values() == {"distinct_estimate": 5}
    passed.limit(3).collect()
    assert rows.values() == {"rows": 210}


def test_distinct_keys_counts_null_once(spark):
    passed, handle = inflight.observe_distinct_keys(sample(spark), "k")
    passed.write.format("noop").mode("overwrite").save()
    assert handle.values() == {"distinct_keys": 6}


def test_distinct_keys_bound(spark):
    passed, handle = inflight.observe_distinct_keys(sample(spark), "k", max_keys=3)
    passed.write.format("noop").mode("overwrite").save()
    with pytest.raises(inflight.TooManyKeysError):
        handle.values()


def test_frequencies_do_not_double_count(spark):
    df = sample(spark)
    passed, handle = inflight.observe_key_frequencies(df, "k")
    assert sorted(passed.collect(), key=str) == sorted(df.collect(), key=str)
    passed.write.format("noop").mode("overwrite").save()
    passed.limit(2).collect()
    got = dict(handle.to_df(spark).collect())
    assert got == {"a": 60, "b": 30, "": 30, None: 30, "A": 30, " a": 30}


def test_masked_frequencies_keep_counts(spark):
    # Made-up handles standing for real user identifiers.
    df = spark.createDataFrame([("alice.secret",), ("alice.secret",), ("bob.secret",), (None,)], "k string")
    passed, handle = inflight.observe_key_frequencies(df, "k", mask_keys=True)
    passed.write.format("noop").mode("overwrite").save()
    out = handle.to_df(spark).collect()
    assert sorted(r["n"] for r in out) == [1, 1, 2]
    assert {r["k"] for r in out} == {"*" * 11}
    assert all("secret" not in repr(k) for part in handle.accumulator.value.values() for k in part[1])


def test_frequency_bound_fails_clearly(spark):
    passed, handle = inflight.observe_key_frequencies(sample(spark).coalesce(1), "k", max_keys=2)
    with pytest.raises(Exception, match="max_keys"):
        passed.write.format("noop").mode("overwrite").save()
        handle.counts()


def test_rows_pass_unchanged(spark):
    df = sample(spark).withColumn("n", F.length("k"))
    passed, _ = inflight.observe_key_frequencies(df, "k")
    assert passed.schema == df.schema


def test_spilled_frequencies_do_not_double_count(spark, scratch):
    df = sample(spark)
    passed, handle = inflight.observe_key_frequencies(df, "k", spill_dir=scratch + "/spill")
    passed.write.format("noop").mode("overwrite").save()
    passed.write.format("noop").mode("overwrite").save()
    passed.limit(2).collect()
    got = dict(handle.to_df(spark).collect())
    assert got == {"a": 60, "b": 30, "": 30, None: 30, "A": 30, " a": 30}


def test_spilled_masked_counts_store_no_keys(spark, scratch):
    # Made-up handles standing for real user identifiers.
    df = spark.createDataFrame([("carol.secret",), ("carol.secret",), ("dan.secret",), (None,)], "k string")
    spill = scratch + "/spill"
    passed, handle = inflight.observe_key_frequencies(df, "k", mask_keys=True, spill_dir=spill)
    passed.write.format("noop").mode("overwrite").save()
    out = handle.to_df(spark).collect()
    assert sorted(r["n"] for r in out) == [1, 1, 2] and {r["k"] for r in out} == {"*" * 11}
    stored = [r["key"] for r in spark.read.parquet(spill).collect()]
    assert all("secret" not in k for k in stored)


def test_spilled_distinct_keys_and_bound(spark, scratch):
    passed, handle = inflight.observe_distinct_keys_spilled(sample(spark), "k", scratch + "/d")
    passed.write.format("noop").mode("overwrite").save()
    assert handle.distinct_keys(spark) == 6
    passed, bounded = inflight.observe_key_frequencies(sample(spark), "k", max_keys=3, spill_dir=scratch + "/b")
    passed.write.format("noop").mode("overwrite").save()
    with pytest.raises(inflight.TooManyKeysError):
        bounded.to_df(spark)


def test_spilled_counts_of_number_keys(spark, scratch):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    rows, handle = inflight.observe_key_frequencies(df, "k", spill_dir=scratch + "/spill")
    rows.write.parquet(scratch + "/copy")
    found = handle.to_df(spark)
    assert found.schema["k"].dataType.simpleString() == "bigint"
    assert {tuple(r) for r in found.collect()} == {(1, 2), (2, 1), (None, 1)}


@pytest.mark.parametrize("spilled", [True, False])
def test_weights_are_added_up_per_number_key(spark, scratch, spilled):
    data = [(1, 5), (1, None), (2, None), (None, 7), (None, 1), (-3, 2**40)]
    df = spark.createDataFrame(data * 2, "k bigint, w bigint").repartition(3)
    passed, handle = inflight.observe_key_frequencies(
        df, "k", name="total", spill_dir=scratch + "/spill" if spilled else None, weight="w"
    )
    assert exchanges(passed) == exchanges(df)
    passed.write.parquet(scratch + "/first")
    passed.write.parquet(scratch + "/again")  # a repeated action counts once
    assert spark.read.parquet(scratch + "/first").count() == 12
    found = handle.to_df(spark)
    assert found.dtypes == [("k", "bigint"), ("total", "bigint")]
    assert {tuple(r) for r in found.collect()} == {(1, 10), (2, 0), (None, 16), (-3, 2**41)}


def test_masked_counts_of_number_keys_without_a_folder(spark):
    passed, handle = inflight.observe_key_frequencies(spark.createDataFrame([(1,), (1,), (None,)], "k bigint"), "k", mask_keys=True)
    passed.write.format("noop").mode("overwrite").save()
    assert sorted(map(tuple, handle.to_df(spark).collect())) == [("*" * 11, 1), ("*" * 11, 2)]
