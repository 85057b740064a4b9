"""Classic HyperLogLog registers as a sparse, mergeable table ``(by..., idx, rnk)``.

An absent register is 0, so merging register tables is a per-``idx`` maximum, and each task
sends at most ``m`` rows per group to the shuffle whatever the data size or skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keycount.functions import classic_hll as hll
from keycount.functions.hashing import hash32
from keycount.operators.sketches import relative_error


def register_rows(df: DataFrame, key: str, by: Sequence[str] = (), index_bits: int = hll.INDEX_BITS,
                  rank_bits: int = hll.RANK_BITS) -> DataFrame:
    """Registers per group, plus a row with null ``idx`` for each group that has null keys.

    The null-index row adds nothing to an estimate (it is not counted as a register), so the
    estimators take this table as it is.  The hash is computed once per row in its own
    projection, and each task pre-aggregates to at most ``m`` rows per group.
    """
    by = list(by)
    hll.check_widths(index_bits, rank_bits)
    hashed = df.select(*by, hash32(F.col(key).cast("string")).alias("_h"))
    h = F.col("_h")
    ranked = hashed.select(*by, hll.register_index(h, index_bits).alias("idx"), hll.register_rank(h, index_bits, rank_bits).alias("rnk"))
    return ranked.groupBy(*by, "idx").agg(F.max("rnk").alias("rnk"))


def classic_registers(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Registers of the non-null keys per group of ``by`` (a sparse table).

    A group whose keys are all null keeps one row with ``idx`` and ``rnk`` null, so it is still
    reported (its estimate is 0).
    """
    by = list(by)
    regs = register_rows(df, key, by)
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    filled = regs.withColumn("_filled", F.count("idx").over(w))
    return filled.where(F.col("idx").isNotNull() | (F.col("_filled") == 0)).select(
        *by, F.col("idx").cast("int").alias("idx"), F.col("rnk").cast("int").alias("rnk")
    )


def register_summary(registers: DataFrame, by: Sequence[str] = (), index_bits: int = hll.INDEX_BITS) -> DataFrame:
    """Per group: ``empty_registers`` and the exact integer sums behind the raw estimate."""
    high, low = hll.inverse_power_sums(F.col("rnk"))
    return registers.groupBy(*by).agg(
        (F.lit(1 << index_bits) - F.count("idx")).cast("bigint").alias("empty_registers"),
        F.coalesce(high, F.lit(0)).alias("_high"),
        F.coalesce(low, F.lit(0)).alias("_low"),
    )


def estimates(registers: DataFrame, by: Sequence[str] = (), index_bits: int = hll.INDEX_BITS) -> DataFrame:
    """Per group: ``empty_registers``, ``raw`` and ``corrected`` estimates (double)."""
    s = register_summary(registers, by, index_bits)
    m = F.lit(1 << index_bits)
    raw = hll.raw_estimate(F.col("empty_registers"), F.col("_high"), F.col("_low"), m)
    return s.select(
        *by,
        "empty_registers",
        raw.alias("raw"),
    ).withColumn("corrected", hll.corrected_estimate(F.col("raw"), F.col("empty_registers"), m))


def raw_estimate(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``empty_registers`` and the harmonic-mean estimate, rounded down."""
    e = estimates(register_rows(df, key, by), by)
    return e.select(*by, "empty_registers", hll.floor_long(F.col("raw")).alias("raw_estimate"))


def corrected_estimate(df: DataFrame, key: str, by: Sequence[str] = (), index_bits: int = hll.INDEX_BITS,
                       rank_bits: int = hll.RANK_BITS) -> DataFrame:
    """Per group: the range-corrected estimate, rounded down (0 for an all-null group)."""
    e = estimates(register_rows(df, key, by, index_bits, rank_bits), by, index_bits)
    return e.select(*by, hll.floor_long(F.col("corrected")).alias("corrected"))


def settings_sweep(df: DataFrame, key: str) -> DataFrame:
    """``index_bits, rank_bits, exact, estimate, rel_error`` of every geometry beside the exact count.

    Index bits run from 4 to 16, each with 15 rank bits and with all that the hash has left.  Keys are hashed
    once, into the registers of the widest geometry (2^16 at most).  Those of every narrower one follow from
    them: an index gives up its upper bits, which then are the lowest bits of the rank.
    """
    widest = 16
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("k")).distinct()
    h = F.col("h")
    finest = keys.select(hash32(F.col("k")).alias("h")).select(
        hll.register_index(h, widest).alias("idx"), hll.register_rank(h, widest, hll.HASH_BITS - widest).alias("rnk")
    ).groupBy("idx").agg(F.max("rnk").alias("rnk"), F.count("*").alias("n"))

    bits = F.explode(F.sequence(F.lit(4), F.lit(widest))).alias("index_bits")
    given_up = F.expr("shiftright(idx, index_bits)")
    rank = F.when(given_up > 0, hll.trailing_zeros(given_up) + 1).otherwise(F.col("rnk") + widest - F.col("index_bits"))
    merged = finest.select("idx", "rnk", "n", bits).groupBy(
        "index_bits", F.expr("idx & (shiftleft(1, index_bits) - 1)").alias("idx")
    ).agg(F.max(rank).alias("full"), F.sum("n").alias("n"))
    # A group of its own for every geometry, also if there are no keys.
    settings = df.sparkSession.range(4, widest + 1).select(
        F.col("id").cast("int").alias("index_bits"),
        F.explode(F.array(F.lit(hll.RANK_BITS), F.lit(hll.HASH_BITS) - F.col("id").cast("int"))).alias("rank_bits"),
    )
    capped = settings.join(merged, "index_bits", "left").select(
        "index_bits", "rank_bits", "idx", "n", F.least(F.col("full"), F.col("rank_bits") + 1).alias("rnk")
    )
    high, low = hll.inverse_power_sums(F.col("rnk"))
    m = F.expr("shiftleft(1, index_bits)")
    sums = capped.groupBy("index_bits", "rank_bits").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("exact"), F.count("idx").alias("filled"), F.coalesce(high, F.lit(0)).alias("high"), F.coalesce(low, F.lit(0)).alias("low")
    ).withColumn("empty", m - F.col("filled"))
    raw = sums.withColumn("raw", hll.raw_estimate(F.col("empty"), F.col("high"), F.col("low"), m))
    estimate = hll.floor_long(hll.corrected_estimate(F.col("raw"), F.col("empty"), m))
    found = raw.select("index_bits", "rank_bits", "exact", estimate.alias("estimate"))
    return found.withColumn("rel_error", relative_error(F.col("estimate"), F.col("exact")))


def merge_registers(*tables: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Registers of the union of the inputs: the per-``idx`` maximum."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.where(F.col("idx").isNotNull()).groupBy(*by, "idx").agg(F.max("rnk").alias("rnk"))


def validate_dump_rows(dumps: DataFrame) -> DataFrame:
    """Flag rows of exported register dumps: ``accepted`` when idx is 0..m-1 and rnk >= 1."""
    ok = (
        F.col("idx").isNotNull()
        & (F.col("idx") >= 0)
        & (F.col("idx") < hll.REGISTERS)
        & F.col("rnk").isNotNull()
        & (F.col("rnk") >= 1)
    )
    return dumps.withColumn("accepted", F.coalesce(ok, F.lit(False)))


def dump_estimates(dumps: DataFrame, dump: str = "dump") -> tuple[DataFrame, DataFrame]:
    """Estimate the keys behind each exported register dump.

    Returns ``(per_dump, rejected_rows)``.  Rejected rows (bad idx or rnk) are counted and
    returned for quarantine; a register listed twice keeps its largest rank.
    """
    flagged = validate_dump_rows(dumps)
    counts = flagged.groupBy(dump).agg(
        F.count_if("accepted").cast("bigint").alias("accepted_rows"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rejected_rows"),
    )
    regs = (
        flagged.select(dump, F.when(F.col("accepted"), F.col("idx")).alias("idx"),
                       F.when(F.col("accepted"), F.col("rnk")).alias("rnk"))
        .groupBy(dump, "idx").agg(F.max("rnk").alias("rnk"))
    )
    e = estimates(regs, [dump])
    per_dump = counts.join(e, on=dump, how="left").select(
        dump,
        "accepted_rows",
        "rejected_rows",
        "empty_registers",
        hll.floor_long(F.col("raw")).alias("raw_estimate"),
        hll.floor_long(F.col("corrected")).alias("corrected"),
    )
    rejected = flagged.where(~F.col("accepted")).drop("accepted")
    return per_dump, rejected


def merged_dump_estimates(dumps: DataFrame, dump: str = "dump") -> DataFrame:
    """Merge all accepted dumps of each tenant (the dump name before its first ':')."""
    flagged = validate_dump_rows(dumps).withColumn(
        "tenant", F.substring_index(F.col(dump), ":", 1)
    )
    names = flagged.groupBy("tenant").agg(F.count_distinct(dump).cast("bigint").alias("dumps"))
    regs = (
        flagged.select("tenant", F.when(F.col("accepted"), F.col("idx")).alias("idx"),
                       F.when(F.col("accepted"), F.col("rnk")).alias("rnk"))
        .groupBy("tenant", "idx").agg(F.max("rnk").alias("rnk"))
    )
    e = estimates(regs, ["tenant"])
    return names.join(e, on="tenant", how="left").select(
        "tenant", "dumps", "empty_registers", hll.floor_long(F.col("corrected")).alias("corrected")
    )
