"""The operators applied to the tables of a folder; each job is a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycount.llm import decontamination, infilling, licenses, lines, minhash, passages, pii, quality, secrets, sentencepieces, simhash, substrings
from keycount.llm.texts import span_text
from keycount.sources.tables import read_table


def piece_model() -> str:
    """The SentencePiece model used by the jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _of_kinds(spans: str, *kinds: str) -> F.Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is a near copy of."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of word pairs and the smallest document it is a near copy of; one of each group is kept."""
    found = minhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, all spans and a digest of the known ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = secrets.train(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs, model).withColumn("base", _of_kinds("spans", *secrets.FORMATS))
    return found.select(
        "doc_id", *(F.size(_of_kinds("base", kind)).cast("long").alias(f"n_{kind}") for kind in secrets.FORMATS),
        F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"),
    )


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of documents that share a passage of 50 or more words, exactly or nearly."""
    return passages.shared_passages(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and misspelt notices of every document, with labels and a score."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"))

    def labels(*spans: str) -> F.Column:
        kinds = F.concat(*(F.transform(s, lambda x: x["kind"]) for s in spans))
        return F.array_join(F.array_sort(F.array_distinct(kinds)), ",")

    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        labels("exact").alias("base_labels"), labels("exact", "fuzzy").alias("labels"), "score",
        span_text("fuzzy").alias("fuzzy_spans"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans and a digest of the common kinds."""
    kinds = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"))
    found = found.withColumn("base", _of_kinds("spans", *kinds))
    return found.select(
        "doc_id", *(F.size(_of_kinds("base", kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"),
    )


def unrepeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the strings of 200 bytes that occur more than once."""
    found = substrings.without_repeated_strings(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it and its source pass the rules."""
    return quality.judge_documents(read_table(spark, tables_dir, "documents"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place of the corpus also holds."""
    found = lines.without_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "text", F.coalesce(F.size("removed_runs"), F.lit(0)).alias("n_runs"), "removed_runs")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the words it covers."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_overlaps(docs, benchmark)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again: counts and digests of both."""
    encoded = sentencepieces.encode_texts(read_table(spark, tables_dir, "documents"), piece_model())
    decoded = sentencepieces.decode_ids(encoded, piece_model())
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: where it was cut, and digests of the text made and restored."""
    made = infilling.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
