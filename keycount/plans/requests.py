"""Jobs driven by stored count requests and weight specifications: generate, then count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycount.operators import registers
from keycount.operators.counting import TECHNIQUE_CODES, count_by_request
from keycount.session import new_work_dir
from keycount.sources import generate
from keycount.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_requests")


def gen_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys drawn with replacement from 0..rows-1 for each uniform request."""
    return generate.gen_uniform(_requests(spark, tables_dir))


def gen_skewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys 21, 31, 41 with probabilities 0.5, 0.3, 0.2 for each skew request."""
    return generate.gen_skewed(_requests(spark, tables_dir))


def write_request_tables(generated: DataFrame, requests: DataFrame, out_dir: str) -> dict[int, str]:
    """Write each used request's table (``id, value, Col-2 .. Col-n``); returns its folder by id.

    Requests with the same column count share one write, partitioned by request id, so the
    number of jobs is the number of distinct column counts, not of requests.  Each folder
    ``out_dir/cols=<n>/request_id=<id>`` holds exactly that request's columns.
    """
    used = (
        generate.parse_requests(requests)
        .where(F.col("kind").isNotNull() & F.col("n_rows").isNotNull() & F.col("n_cols").isNotNull())
        .groupBy("n_cols")
        .agg(F.sort_array(F.collect_list("request_id")).alias("ids"))
        .orderBy("n_cols")
        .collect()
    )
    folders = {}
    for row in used:
        n_cols, ids = int(row["n_cols"]), list(row["ids"])
        subset = generated.where(F.col("request_id").isin(*ids))
        table = generate.wide_table(subset, n_cols)
        base = f"{out_dir}/cols={n_cols}"
        table.write.mode("errorifexists").partitionBy("request_id").parquet(base)
        folders.update({i: f"{base}/request_id={i}" for i in ids})
    return folders


def gen_filler_columns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Uniform request tables with filler columns; each table is also written out."""
    requests = _requests(spark, tables_dir).where(F.lower("category").isin(*generate.UNIFORM_CATEGORIES))
    generated = generate.gen_filler_columns(requests)
    write_request_tables(generated, requests, out_dir or new_work_dir(spark, "filler-tables"))
    return generated


def gen_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole test table per request (uniform or skewed keys plus fillers); each is written out."""
    requests = _requests(spark, tables_dir)
    generated = generate.gen_dataset(requests)
    write_request_tables(generated, requests, out_dir or new_work_dir(spark, "request-tables"))
    return generated


def weight_spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weight specification's item count, weight sum and first failing check."""
    return generate.validate_weight_specs(read_table(spark, tables_dir, "weight_specs"))


def gen_weighted(spark: SparkSession, tables_dir: str, rows: int = 10_000, seed: int = 42) -> DataFrame:
    """``rows`` seeded draws from each usable weight specification."""
    return generate.weighted_tables(read_table(spark, tables_dir, "weight_specs"), rows=rows, seed=seed)


def _request_method() -> F.Column:
    flag = F.lower(F.col("flag"))
    code = F.col("technique")
    method = None
    for c, name in TECHNIQUE_CODES.items():
        if name == "frequencies":
            continue
        method = F.when(code == c, F.lit(name)) if method is None else method.when(code == c, F.lit(name))
    return method.when((code == "4") & (flag == "false"), F.lit("exact")).when(code == "4", F.lit("frequencies"))


def count_uniques_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: generate the asked-for table and count its keys by the asked-for technique.

    A request is valid when its category, rows and cols are valid, its technique is 1-4 and its
    flag is absent, true or false.  Rejected requests get a row with status ``rejected``.
    """
    requests = generate.parse_requests(_requests(spark, tables_dir))
    flag_ok = F.col("flag").isNull() | F.lower(F.col("flag")).isin("true", "false")
    valid = (
        F.col("kind").isNotNull() & F.col("n_rows").isNotNull() & F.col("n_cols").isNotNull()
        & F.col("technique").isin(*TECHNIQUE_CODES) & flag_ok
    )
    flagged = requests.select("request_id", "category", "rows", "cols", "technique", "flag", "salt",
                              F.coalesce(valid, F.lit(False)).alias("_valid"), _request_method().alias("method"))
    chosen = flagged.where("_valid").drop("_valid")
    generated = generate.gen_dataset(chosen, keep=("method",))
    counts = count_by_request(generated)
    return flagged.select("request_id", "_valid").join(counts, on="request_id", how="left").select(
        "request_id",
        F.when(F.col("_valid"), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("_valid"), F.col("method")).alias("method"),
        F.when(F.col("_valid"), F.col("result")).cast("bigint").alias("result"),
    )


def random_int_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: N random integers counted exactly and by classic HyperLogLog."""
    requests = generate.parse_requests(_requests(spark, tables_dir)).where(F.col("n_rows").isNotNull())
    rows = generate.explode_rows(requests.select("request_id", "seed", "n_rows"), "n_rows")
    values = rows.select("request_id", "n_rows", generate.random_int(F.col("seed"), F.col("id")).alias("x"))
    truth = values.groupBy("request_id").agg(
        F.first("n_rows").alias("n"), F.count_distinct("x").cast("bigint").alias("exact_distinct")
    )
    classic = registers.corrected_estimate(
        values.select("request_id", F.col("x").cast("string").alias("x")), "x", by=["request_id"]
    )
    return truth.join(classic, on="request_id").select(
        "request_id", F.col("n").cast("bigint").alias("n"), "exact_distinct",
        F.col("corrected").alias("classic_estimate"),
    )
