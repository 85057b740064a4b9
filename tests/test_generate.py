from pyspark.sql import functions as F

from keycount.sources import generate


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, category string, rows string, cols string, technique string, flag string, salt bigint")


def test_seeded_counts(spark):
    reqs = requests(spark, [(1, "normal", "10000", "1", "1", None, 42), (2, "SKEW", "10000", "3", "1", None, 42)])
    uni = generate.gen_uniform(reqs)
    assert uni.select(F.count_distinct("value")).first()[0] == 6287
    skew = dict(generate.gen_skewed(reqs).groupBy("value").count().collect())
    assert skew == {"21": 4988, "31": 3020, "41": 1992}


def test_independent_of_partitioning(spark, monkeypatch):
    reqs = requests(spark, [(1, "uniform", "3000", "3", "1", None, 7)])
    a = sorted(map(tuple, generate.gen_dataset(reqs).collect()))
    monkeypatch.setattr(generate, "CHUNK_ROWS", 128)
    b = sorted(map(tuple, generate.gen_dataset(reqs).collect()))
    assert a == b and len(a) == 3000


def test_request_parsing_rejects_bad_requests(spark):
    reqs = requests(spark, [(1, " normal", "10", "1", "1", None, 1), (2, "skewed", "10", "1", "1", None, 1),
                            (3, "normal", "2e4", "1", "1", None, 1), (4, "normal", "0", "1", "1", None, 1),
                            (5, "normal", "-5", "1", "1", None, 1), (6, None, "10", "1", "1", None, 1),
                            (7, "Normal", "10", "0", "1", None, 1), (8, "Normal", "5", "2", "1", None, 1)])
    got = generate.gen_dataset(reqs)
    assert {r["request_id"] for r in got.collect()} == {8}
    assert [len(r["fillers"]) for r in got.collect()] == [1] * 5


def test_filler_values_and_empty_fillers(spark):
    import hashlib

    reqs = requests(spark, [(1, "uniform", "3", "3", "1", None, 5), (2, "uniform", "2", "1", "1", None, 5)])
    got = {(r["request_id"], r["id"]): r["fillers"] for r in generate.gen_filler_columns(reqs).collect()}
    h = lambda s: int(hashlib.md5(s.encode()).hexdigest()[:8], 16)
    assert got[(1, 2)] == [h("5:Col-2:2") % 10000, h("5:Col-3:2") % 10000]
    assert got[(2, 0)] == []


def test_weight_spec_validation_order(spark):
    specs = spark.createDataFrame(
        [("ok", "a", 0.25), ("ok", "b", 0.75), ("nulls", None, None), ("neg", "a", 1.2), ("neg", "b", -0.2),
         ("rep", "x", 0.5), ("rep", "x", 0.5), ("short", "a", 0.5), ("nw", "a", None), ("nw", "b", -1.0)],
        "spec string, item string, weight double",
    )
    got = {r["spec"]: (r["reason"], r["usable"]) for r in generate.validate_weight_specs(specs).collect()}
    assert got == {"ok": ("ok", True), "nulls": ("null_item", False), "neg": ("negative_weight", False),
                   "rep": ("repeated_item", False), "short": ("bad_sum", False), "nw": ("null_weight", False)}
    draws = generate.weighted_tables(specs, rows=4000, seed=42)
    counts = dict(draws.groupBy("item").count().collect())
    assert set(counts) == {"a", "b"} and abs(counts["a"] - 1000) < 120
    assert draws.select("spec").distinct().count() == 1
