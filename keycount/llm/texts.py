"""Run a per-text function over a table of documents in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycount.session import new_work_dir, shared_dir

#: Texts turned into Python strings at a time; bounds a task's memory whatever the batch size.
ROWS_AT_ONCE = 500

_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
}
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_ARROW[SPANS] = pa.list_(_SPAN)


def texts_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as ''; other columns cannot clash with results."""
    return docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )


def describe_texts(
    texts: DataFrame, prepare: Callable[[], Callable[[str], tuple]], columns: dict[str, str]
) -> DataFrame:
    """One row per text: ``doc_id`` and the ``columns`` that the prepared function returns.

    ``prepare`` runs once per task and returns the function applied to every whole text; use it to
    build automata or compile patterns.  A task holds one Arrow batch at a time.
    """
    names = list(columns)
    kinds = [_ARROW[kind] for kind in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = list(zip(*(describe(text) for text in part.column(1).to_pylist()), strict=True))
                arrays = [pa.array(values, kind) for values, kind in zip(found, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], ["doc_id", *names])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}", *(f"{n} {kind}" for n, kind in columns.items())])
    return texts.select("doc_id", "text").mapInArrow(run, schema)


def span_text(spans: str) -> F.Column:
    """``kind:start:end`` of every span of an array column, comma-joined in the array's order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's shared checkpoint folder and cut its lineage.

    Later steps read the files, so a lost executor costs no recomputation of what came before.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


class Steps:
    """Intermediate tables in the shared folder, each removed when the next ones are complete."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and read it from there."""
        self.paths[name] = new_work_dir(self.spark, name)
        df.write.parquet(self.paths[name])
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def remove(self, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
