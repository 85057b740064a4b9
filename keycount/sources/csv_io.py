"""CSV readers and writers that keep every value as written.

Every column is read as text with an explicit or header-named schema (no type inference), so
``'007'`` stays ``'007'`` and ``'1,5'`` stays ``'1,5'``.  Options shared by reader and writer:

* ``quote`` and ``escape`` are ``"`` (a quote inside a value is doubled), so quotes, commas and
  backslashes survive;
* leading and trailing white space is kept (Spark trims it by default when writing);
* quoted values may hold line breaks.  Such a file can't be split and is read by one task.  Readers find out
  with a quick scan (see :func:`holds_line_breaks`) whether there are any; all other files are read by many tasks;
* an unquoted empty field is null and a quoted empty field ``""`` is the empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A null marker that never occurs in text, so only unquoted empty fields read as null.
_NULL_MARKER = "\u0000"

_COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a value in the CSV files may hold a line break.

    The line that opens such a value has an odd number of quotes, as quotes inside a value are doubled.  A
    carriage return counts as a line break too, wherever it stands.  All lines are scanned, by many tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not lines.where((quotes % 2 == 1) | F.col("value").contains("\r")).isEmpty()


def _reader(spark: SparkSession, multi_line: bool = True):
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", str(multi_line).lower())
        .option("nullValue", _NULL_MARKER)
        .option("mode", "FAILFAST")
    )


def text_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv_positional(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Header-less CSV: the first line is data; columns are named by position, all text."""
    return _reader(spark, holds_line_breaks(spark, path)).option("header", "false").schema(text_schema(names)).csv(path)


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line (planning only reads the first line)."""
    return _reader(spark).option("header", "true").option("inferSchema", "false").csv(path).columns


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line: names come from the header, every column is text."""
    names = header_names(spark, path)
    return _reader(spark, holds_line_breaks(spark, path)).option("header", "true").schema(text_schema(names)).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write CSV into a folder; by default an existing folder is an error and is left untouched."""
    (
        df.write.options(**_COMMON)
        .option("header", "true" if header else "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .mode(mode)
        .csv(path)
    )
