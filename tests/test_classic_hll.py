import hashlib
import math

from pyspark.sql import functions as F

from keycount.functions import classic_hll as hll
from keycount.operators import registers


def h32(text):
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def brute_registers(keys):
    regs = {}
    for k in keys:
        if k is None:
            continue
        h = h32(k)
        idx = h % 16384
        w = (h // 16384) % (1 << 15)
        rank = 16 if w == 0 else 1 + ((w & -w).bit_length() - 1)
        regs[idx] = max(regs.get(idx, 0), rank)
    return regs


def brute_estimates(regs):
    m = 16384
    alpha = 0.7213 / (1 + 1.079 / m)
    total = sum(2.0 ** -regs.get(i, 0) for i in range(m))
    e = alpha * m * m / total
    v = m - len(regs)
    if e < 2.5 * m and v > 0:
        c = m * math.log(m / v)
    elif e > 2 ** 32 / 30:
        c = None if e >= 2 ** 32 else -(2 ** 32) * math.log(1 - e / 2 ** 32)
    else:
        c = e
    return v, e, c


KEYS = [f"user-{i}" for i in range(3000)] + ["", "", None, "Ünïcode", " user-1", "user-1\t"]


def test_registers_match_brute_force(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "k string").repartition(5)
    got = {r["idx"]: r["rnk"] for r in registers.classic_registers(df, "k").collect()}
    assert got == brute_registers(KEYS)


def test_estimates_match_brute_force(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "k string")
    v, e, c = brute_estimates(brute_registers(KEYS))
    raw = registers.raw_estimate(df, "k").first()
    assert raw["empty_registers"] == v
    assert raw["raw_estimate"] == math.floor(e)
    assert registers.corrected_estimate(df, "k").first()["corrected"] == math.floor(c)


def test_rank_of_zero_bits_is_sixteen(spark):
    df = spark.createDataFrame([(16384 * 0 + 5,), (5 + 16384 * 8,)], "h bigint")
    got = [r[0] for r in df.select(hll.register_rank(F.col("h"))).collect()]
    assert got == [16, 4]


def test_all_null_group_and_empty_estimate(spark):
    df = spark.createDataFrame([("g1", None), ("g1", None), ("g2", "a")], "g string, k string")
    regs = registers.classic_registers(df, "k", ["g"])
    g1 = [tuple(r) for r in regs.where("g = 'g1'").collect()]
    assert g1 == [("g1", None, None)]
    raw = {r["g"]: (r["empty_registers"], r["raw_estimate"]) for r in registers.raw_estimate(df, "k", ["g"]).collect()}
    assert raw["g1"] == (16384, 11817)
    corrected = dict(registers.corrected_estimate(df, "k", ["g"]).collect())
    assert corrected["g1"] == 0 and corrected["g2"] == 1


def test_repeats_and_union_laws(spark):
    a = spark.createDataFrame([(k,) for k in KEYS[:2000]], "k string")
    b = spark.createDataFrame([(k,) for k in KEYS[1500:]], "k string")
    ra, rb = registers.classic_registers(a, "k"), registers.classic_registers(b, "k")
    union = registers.classic_registers(a.unionByName(b).unionByName(a), "k")
    merged = registers.merge_registers(ra, rb)
    assert sorted(map(tuple, union.collect())) == sorted(map(tuple, merged.collect()))


def test_large_range_correction_on_synthetic_registers(spark):
    regs = spark.range(16384).select(F.col("id").cast("int").alias("idx"), F.lit(14).alias("rnk"))
    e = registers.estimates(regs).first()
    alpha = 0.7213 / (1 + 1.079 / 16384)
    raw = alpha * 16384 * 16384 / (16384 * 2.0 ** -14)
    assert math.isclose(e["raw"], raw, rel_tol=1e-12)
    assert raw > 2 ** 32 / 30
    assert math.isclose(e["corrected"], -(2 ** 32) * math.log(1 - raw / 2 ** 32), rel_tol=1e-12)
    huge = spark.range(16384).select(F.col("id").cast("int").alias("idx"), F.lit(40).alias("rnk"))
    assert registers.estimates(huge).first()["corrected"] is None


def test_dump_validation(spark):
    dumps = spark.createDataFrame(
        [("t:1:0", 0, 3), ("t:1:0", 0, 1), ("t:1:0", None, 2), ("t:1:0", -1, 2), ("t:1:0", 16384, 2),
         ("t:1:0", 5, None), ("t:1:0", 6, 0), ("t:2:0", 7, 2), ("u:1:0", None, None)],
        "dump string, idx int, rnk int",
    )
    per_dump, rejected = registers.dump_estimates(dumps)
    got = {r["dump"]: r for r in per_dump.collect()}
    assert (got["t:1:0"]["accepted_rows"], got["t:1:0"]["rejected_rows"], got["t:1:0"]["empty_registers"]) == (2, 5, 16383)
    assert got["u:1:0"]["empty_registers"] == 16384 and got["u:1:0"]["corrected"] == 0
    assert rejected.count() == 6
    merged = {r["tenant"]: r for r in registers.merged_dump_estimates(dumps).collect()}
    assert merged["t"]["dumps"] == 2 and merged["t"]["empty_registers"] == 16382


# Classic HyperLogLog of lineitem.l_orderkey (as text) at three scales: empty registers, raw
# estimate and corrected estimate, rounded down, as computed independently in plain SQL.
LINEITEM_EXPECTED = {
    "sf0.001": (14962, 12553, 1487),
    "sf0.01": (6733, 20363, 14570),
    "sf0.1": (2, 150468, 150468),
}


def test_lineitem_order_keys_at_three_scales(spark, data_root):
    import os

    for sf, (empty, raw, corrected) in LINEITEM_EXPECTED.items():
        items = spark.read.parquet(os.path.join(data_root, sf, "lineitem.parquet")).select(
            F.col("l_orderkey").cast("string").alias("k")
        )
        r = registers.raw_estimate(items, "k").first()
        c = registers.corrected_estimate(items, "k").first()
        assert (r["empty_registers"], r["raw_estimate"], c["corrected"]) == (empty, raw, corrected), sf


def test_every_width_equals_registers_built_for_it(spark):
    df = spark.createDataFrame([(str(i % 700),) for i in range(2000)] + [(None,), ("",)], "k string")
    found = {(r.index_bits, r.rank_bits): r for r in registers.settings_sweep(df, "k").collect()}
    assert len(found) == 26 and {r.exact for r in found.values()} == {701}
    for index_bits, rank_bits in ((4, 28), (5, 15), (14, 15), (16, 16)):
        alone = registers.corrected_estimate(df, "k", index_bits=index_bits, rank_bits=rank_bits).first()
        assert found[index_bits, rank_bits].estimate == alone.corrected
    nothing = registers.settings_sweep(df.limit(0), "k").collect()
    assert {tuple(r)[2:] for r in nothing} == {(0, 0, None)} and len(nothing) == 26
