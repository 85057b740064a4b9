from pyspark.sql import functions as F

from keycount.operators import exact, frequencies
from tests.conftest import rows

KEYS = ["a", "a", "b", "", None]


def keys_df(spark, keys=KEYS, by=None):
    data = [(k, by[i] if by else "t") for i, k in enumerate(keys)]
    return spark.createDataFrame(data, "k string, g string")


def test_null_and_empty_keys(spark):
    df = keys_df(spark)
    assert exact.row_count(df).first()["Count"] == 5
    assert exact.count_distinct_exact(df, "k").first()["distinct_keys"] == 3
    assert exact.distinct_key_count(df, "k").first()["distinct_keys"] == 4


def test_empty_and_all_null_input(spark):
    empty = spark.createDataFrame([], "k string")
    nulls = spark.createDataFrame([(None,), (None,)], "k string")
    assert exact.count_distinct_exact(empty, "k").first()["distinct_keys"] == 0
    assert exact.count_distinct_exact(nulls, "k").first()["distinct_keys"] == 0
    assert exact.distinct_key_count(nulls, "k").first()["distinct_keys"] == 1
    assert exact.row_count(empty).first()["Count"] == 0


def test_repeats_and_partitioning_do_not_change_counts(spark):
    df = keys_df(spark)
    doubled = df.unionByName(df).repartition(7)
    assert exact.count_distinct_exact(doubled, "k").first()[0] == 3
    assert exact.distinct_key_count(doubled, "k").first()[0] == 4


def test_key_frequencies_laws(spark):
    df = keys_df(spark, ["x", "X", " x", "x\t", "x", None, None, ""])
    f = frequencies.key_frequencies(df, "k")
    got = dict(f.collect())
    assert got == {"x": 2, "X": 1, " x": 1, "x\t": 1, None: 2, "": 1}
    assert sum(got.values()) == df.count()
    left, right = df.limit(4), df.subtract(df.limit(4))
    halves = frequencies.add_frequency_tables(
        frequencies.key_frequencies(df.limit(4), "k").withColumnRenamed("k", "key"),
        frequencies.key_frequencies(df.exceptAll(df.limit(4)), "k").withColumnRenamed("k", "key"),
    )
    assert dict(halves.collect()) == got
    del left, right


def test_masked_frequencies_hide_keys_and_keep_counts(spark):
    df = keys_df(spark, ["secret-1", "secret-2", "secret-2", None])
    masked = frequencies.key_frequencies_masked(df, "k")
    got = masked.collect()
    assert sorted(r["n"] for r in got) == [1, 1, 2]
    assert {r["masked_key"] for r in got} == {"*" * 11}
    plan = masked._jdf.queryExecution().toString()
    assert "secret" not in plan


def test_histogram_laws(spark):
    df = keys_df(spark, ["a", "a", "b", "c", "c", "c", None])
    h = dict(frequencies.frequency_histogram(df, "k").collect())
    assert h == {2: 1, 1: 2, 3: 1}
    assert sum(h.values()) == exact.distinct_key_count(df, "k").first()[0]
    assert sum(f * n for f, n in h.items()) == df.count()


def test_merge_frequencies_skips_masked_tallies(spark):
    tallies = spark.createDataFrame(
        [("t1", "a", 2), ("t1", "a", 1), ("t1", None, 1), ("t2", "*" * 11, 5), ("t2", "*" * 11, 1),
         ("t3", "b", 0), ("t3", "*" * 11, 2)],
        "tally string, key string, n bigint",
    )
    merged, left_out = frequencies.merge_frequencies(tallies)
    assert dict(merged.collect()) == {"a": 3, None: 1, "b": 0, "*" * 11: 2}
    assert [r["tally"] for r in left_out.collect()] == ["t2"]


def test_rollup_subtotals_are_unions(spark):
    df = spark.createDataFrame(
        [("t1", "view", "u1"), ("t1", "login", "u1"), ("t1", "view", "u2"), ("t2", "view", "u1"), ("t2", "view", None)],
        "tenant string, event_type string, user_key string",
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in exact.distinct_rollup(df, "user_key", ["tenant", "event_type"]).collect()}
    assert got[("t1", None)] == (3, 2)
    assert got[(None, None)] == (5, 2)
    assert got[("t2", "view")] == (2, 1)


def test_key_column_profile(spark):
    df = spark.createDataFrame([("a", 1), ("", None), (None, 1), ("a", 2)], "c string, n bigint")
    got = {r[0]: tuple(r[1:]) for r in exact.key_column_profile(df, ["c", "n"]).collect()}
    assert got["c"] == (4, 1, 1, 2, 3)
    assert got["n"] == (4, 1, 0, 2, 3)


def test_count_rows_column_is_bigint(spark):
    df = keys_df(spark)
    assert dict(exact.row_count(df).dtypes)["Count"] == "bigint"
    assert rows(df.select(F.col("k")).where("k = 'a'")) == [("a",), ("a",)]


def test_first_delivery_laws(spark):
    import datetime as dt

    from keycount.operators.dedup import first_delivery

    t = dt.datetime(2026, 3, 2)
    rows = [(1, t, "a"), (1, t - dt.timedelta(hours=1), "b"), (2, t, "c"), (2, t, "c"), (3, t, None)]
    df = spark.createDataFrame(rows, "event_id bigint, ingest_time timestamp, detail string")
    once = first_delivery(df)
    got = {r["event_id"]: r["detail"] for r in once.collect()}
    assert got == {1: "b", 2: "c", 3: None}
    assert once.columns == df.columns
    assert sorted(map(tuple, first_delivery(once).collect())) == sorted(map(tuple, once.collect()))


def test_spelling_variants(spark):
    # Made-up handles: one user written five ways, a service account, a null and an empty key.
    df = spark.createDataFrame(
        [("u123",), ("U123",), (" u0123",), ("u000123\t",), ("u123",), ("svc-sync",), ("SVC-sync",), (None,), ("",)],
        "k string",
    )
    got = {r[0]: (r[1], r[2]) for r in exact.spelling_variants(df, "k").collect()}
    assert got == {"u123": (4, 5), "svc-sync": (2, 2), "": (1, 1)}


def test_tally_coverage(spark):
    tallies = spark.createDataFrame(
        [("t1", "a", 1), ("t1", "a", 2), ("t1", "z", 1), ("t1", None, 1), ("t2", "*" * 11, 3), ("t3", "b", 0)],
        "tally string, key string, n bigint",
    )
    source = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "user_key string")
    got = {r["tally"]: (r["keys"], r["present"], r["coverage"]) for r in frequencies.tally_coverage(tallies, source, "user_key").collect()}
    assert got == {"t1": (3, 2, 2 / 3), "t3": (1, 0, 0.0)}
