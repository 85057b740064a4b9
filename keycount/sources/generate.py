"""Seeded generators of key tables, and the request table that drives them.

Every value is a function of ``(seed, label, row number)`` through the portable 32-bit hash, so a
table is identical at any partitioning and can be reproduced by any engine with MD5.

Rows are produced in chunks: each request is split into chunks of ``CHUNK_ROWS`` row numbers,
the chunk list is spread round-robin over the cluster, and each chunk is exploded in its own
task.  A request of a billion rows is generated by many tasks, never by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycount.functions.hashing import hash32, seeded_text, unit_draw

CHUNK_ROWS = 1 << 18

# Cut points and values of the skewed table: '21' with probability 0.5, '31' with 0.3, '41' with 0.2.
SKEW_ITEMS = (("21", 0.5), ("31", 0.8), ("41", 1.0))

FILLER_MODULUS = 10_000  # filler columns hold four-digit integers 0..9999
RANDOM_INT_MODULUS = 16_777_215  # random integers are drawn below 2^24 - 1

UNIFORM_CATEGORIES = ("normal", "uniform")
SKEW_CATEGORIES = ("skew",)


def _digits_at_least_one(text: Column) -> Column:
    """The positive integer written as plain decimal digits, else null."""
    parsed = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    return F.when(parsed >= 1, parsed)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add typed request fields.

    * ``kind``: ``'uniform'`` for normal/uniform, ``'skew'`` for skew (any case, nothing around
      it), else null;
    * ``n_rows`` / ``n_cols``: positive integers written as plain digits, else null;
    * ``seed``: the salt.
    """
    cat = F.lower(F.col("category"))
    kind = F.when(cat.isin(*UNIFORM_CATEGORIES), F.lit("uniform")).when(
        cat.isin(*SKEW_CATEGORIES), F.lit("skew")
    )
    return requests.select(
        "*",
        kind.alias("kind"),
        _digits_at_least_one(F.col("rows")).alias("n_rows"),
        _digits_at_least_one(F.col("cols")).alias("n_cols"),
        F.col("salt").alias("seed"),
    )


def explode_rows(df: DataFrame, n_rows: str, id_name: str = "id", spread: int | None = None) -> DataFrame:
    """One output row per input row and ``i`` in ``0..n_rows-1`` (as column ``id_name``).

    The input is split into chunks of ``CHUNK_ROWS`` row numbers and the chunks are spread
    round-robin over ``spread`` tasks (default: the cluster's parallelism) before they are
    exploded, so a large request is generated in parallel.
    """
    spark = df.sparkSession
    spread = spread or max(1, spark.sparkContext.defaultParallelism)
    n = F.col(n_rows)
    chunks = df.where(n >= 1).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(CHUNK_ROWS)).cast("bigint")))
    )
    chunks = chunks.repartition(spread)
    start = F.col("_chunk") * F.lit(CHUNK_ROWS)
    stop = F.least(n, start + F.lit(CHUNK_ROWS)) - F.lit(1)
    return chunks.withColumn(id_name, F.explode(F.sequence(start, stop))).drop("_chunk")


def uniform_value(seed: Column, i: Column, n_rows: Column) -> Column:
    """Key drawn with replacement from ``0..n_rows-1``, as text."""
    return F.pmod(hash32(seeded_text(seed, "value", i)), n_rows).cast("string")


def skew_value(seed: Column, i: Column) -> Column:
    """'21', '31' or '41' with probabilities 0.5, 0.3 and 0.2."""
    u = unit_draw(seed, "value", i)
    out = None
    for item, cut in SKEW_ITEMS[:-1]:
        out = F.when(u <= F.lit(cut), F.lit(item)) if out is None else out.when(u <= F.lit(cut), F.lit(item))
    return out.otherwise(F.lit(SKEW_ITEMS[-1][0]))


def filler_values(seed: Column, i: Column, n_cols: Column) -> Column:
    """Array of filler values ``Col-2 .. Col-n``: ``hash32(seed:Col-k:i) mod 10000``."""
    ks = F.sequence(F.lit(2).cast("bigint"), n_cols.cast("bigint"))
    values = F.transform(
        ks,
        lambda k: F.pmod(
            hash32(F.concat_ws(":", seed.cast("string"), F.concat(F.lit("Col-"), k.cast("string")), i.cast("string"))),
            F.lit(FILLER_MODULUS),
        ).cast("bigint"),
    )
    return F.when(n_cols >= 2, values).otherwise(F.array().cast("array<bigint>"))


def random_int(seed: Column, i: Column) -> Column:
    """Random integer below 16,777,215 for row ``i``."""
    return F.pmod(hash32(seeded_text(seed, "value", i)), F.lit(RANDOM_INT_MODULUS))


def gen_uniform(requests: DataFrame) -> DataFrame:
    """``(request_id, id, value)`` for each usable uniform request."""
    used = parse_requests(requests).where((F.col("kind") == "uniform") & F.col("n_rows").isNotNull())
    rows = explode_rows(used.select("request_id", "seed", "n_rows"), "n_rows")
    return rows.select(
        "request_id", "id", uniform_value(F.col("seed"), F.col("id"), F.col("n_rows")).alias("value")
    )


def gen_skewed(requests: DataFrame) -> DataFrame:
    """``(request_id, id, value)`` for each usable skew request."""
    used = parse_requests(requests).where((F.col("kind") == "skew") & F.col("n_rows").isNotNull())
    rows = explode_rows(used.select("request_id", "seed", "n_rows"), "n_rows")
    return rows.select("request_id", "id", skew_value(F.col("seed"), F.col("id")).alias("value"))


def gen_dataset(requests: DataFrame, kinds: tuple[str, ...] = ("uniform", "skew"), keep: tuple[str, ...] = ()) -> DataFrame:
    """``(request_id, id, value, fillers)`` for each usable request of the given kinds.

    A request is used when its category, rows and cols are all valid.  ``keep`` names extra
    request columns to carry along.
    """
    used = parse_requests(requests).where(
        F.col("kind").isin(*kinds) & F.col("n_rows").isNotNull() & F.col("n_cols").isNotNull()
    )
    rows = explode_rows(used.select("request_id", "seed", "n_rows", "n_cols", "kind", *keep), "n_rows")
    seed, i = F.col("seed"), F.col("id")
    value = F.when(F.col("kind") == "skew", skew_value(seed, i)).otherwise(uniform_value(seed, i, F.col("n_rows")))
    return rows.select(
        "request_id",
        "id",
        value.alias("value"),
        filler_values(seed, i, F.col("n_cols")).alias("fillers"),
        *keep,
    )


def gen_filler_columns(requests: DataFrame) -> DataFrame:
    """Uniform requests with fillers: ``(request_id, id, value, fillers)``."""
    return gen_dataset(requests, kinds=("uniform",))


def wide_table(generated: DataFrame, n_cols: int) -> DataFrame:
    """One request's table as written: ``id, value, Col-2 .. Col-n`` (bigint fillers)."""
    return generated.select(
        "request_id", "id", "value", *[F.col("fillers")[k - 2].alias(f"Col-{k}") for k in range(2, n_cols + 1)]
    )


def validate_weight_specs(specs: DataFrame) -> DataFrame:
    """Per spec: ``items``, ``weight_sum`` and the first failing check as ``reason``.

    Checks, in order: ``null_item``, ``null_weight``, ``negative_weight``, ``repeated_item``,
    ``bad_sum`` (``|sum - 1| > 1e-9``); else ``ok``.
    """
    agg = specs.groupBy("spec").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("weight").alias("weight_sum"),
        F.count_if(F.col("item").isNull()).alias("_null_items"),
        F.count_if(F.col("weight").isNull()).alias("_null_weights"),
        F.count_if(F.col("weight") < 0).alias("_negative"),
        F.count("item").alias("_named"),
        F.count_distinct("item").alias("_distinct_items"),
    )
    total = F.coalesce(F.col("weight_sum"), F.lit(0.0))
    reason = (
        F.when(F.col("_null_items") > 0, F.lit("null_item"))
        .when(F.col("_null_weights") > 0, F.lit("null_weight"))
        .when(F.col("_negative") > 0, F.lit("negative_weight"))
        .when(F.col("_distinct_items") < F.col("_named"), F.lit("repeated_item"))
        .when(F.abs(total - F.lit(1.0)) > F.lit(1e-9), F.lit("bad_sum"))
        .otherwise(F.lit("ok"))
    )
    return agg.select(
        "spec",
        F.col("items").cast("bigint").alias("items"),
        total.cast("double").alias("weight_sum"),
        reason.alias("reason"),
        (reason == F.lit("ok")).alias("usable"),
    )


def weighted_tables(specs: DataFrame, rows: int = 10_000, seed: int = 42) -> DataFrame:
    """``(spec, id, item)``: ``rows`` draws from each usable distribution.

    Items are ordered by their text; row ``i`` takes the first item whose running weight is at
    least ``u_i = hash32(seed:spec:i) / 2^32``, or the last item when rounding leaves none.  Each
    spec's cumulative list is as long as the spec itself and is joined to its draws by name.
    """
    from pyspark.sql import Window

    usable = validate_weight_specs(specs).where("usable").select("spec")
    items = specs.join(usable, on="spec", how="left_semi")
    w = Window.partitionBy("spec").orderBy("item").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = items.withColumn("_cum", F.sum("weight").over(w))
    lists = cumulative.groupBy("spec").agg(
        F.array_sort(F.collect_list(F.struct(F.col("item").alias("item"), F.col("_cum").alias("cum")))).alias("_items")
    )
    draws = explode_rows(usable.withColumn("_n", F.lit(rows).cast("bigint")), "_n").select("spec", "id")
    draws = draws.withColumn("_u", hash32(F.concat_ws(":", F.lit(str(seed)), F.col("spec"), F.col("id").cast("string"))) / F.lit(float(1 << 32)))
    joined = draws.join(lists, on="spec")
    hits = F.filter(F.col("_items"), lambda x: x["cum"] >= F.col("_u"))
    item = F.when(F.size(hits) > 0, hits[0]["item"]).otherwise(F.element_at(F.col("_items"), -1)["item"])
    return joined.select("spec", "id", item.alias("item"))
