"""Clean a corpus of documents for training and turn it into token ids.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs, tables_dir)`` whose
result is written and read again as the next one's ``docs``; all but the last return the columns of
``docs``.  ``run`` applies them to the documents table of a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keycount.llm import decontamination, jobs, lines, quality, sentencepieces, simhash
from keycount.session import new_work_dir
from keycount.sources.tables import read_table


def _row_id() -> Column:
    """Stands for a row in stages that judge rows, so that null and repeated ids are no obstacle."""
    digest = F.sha2(F.concat_ws("\n", "source", "text"), 256)
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest"))


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose row id is in ``wanted(wanted_id)``."""
    return docs.join(wanted, _row_id() == F.col("wanted_id"), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, by themselves or with their whole source.

    Every row is judged by itself, whatever its id.
    """
    judged = quality.judge_documents(docs.withColumn("doc_id", _row_id()))
    return _only(docs, judged.where("kept").select(F.col("doc_id").alias("wanted_id")))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines out of all but the first place that holds them whole; drop texts that held nothing else."""
    cut = lines.without_repeated_lines(docs)
    emptied = F.col("removed_runs").isNotNull() & (F.trim("text") == "")
    return cut.where(~emptied).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Rows with one id are compared like any others; a row without id stays only if its whole group has none.
    """
    groups = simhash.near_duplicates(docs.withColumn("doc_id", _row_id())).where("doc_id = component_id")
    kept = _only(docs, groups.select(F.col("doc_id").alias("wanted_id")))
    return kept.withColumn("row_id", _row_id()).dropDuplicates(["row_id"]).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_overlaps(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids, text``: the token ids of every document and the text they decode to."""
    model = jobs.piece_model()
    return sentencepieces.decode_ids(sentencepieces.encode_texts(docs, model), model)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; every stage's result is kept as Parquet
    in the cluster's shared folder, so a lost executor costs no earlier stage."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
