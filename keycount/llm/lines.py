"""Repeated runs of lines across a corpus, found with a suffix array over line numbers.

Everything here is built from Spark's own functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keycount.llm.texts import stored, texts_of

#: Characters that a repeated run of lines needs to be worth removing.
MIN_CHARS = 30
#: Columns that order the lines of a corpus.
PLACE = ("doc_id", "row", "seq")


def _row_id(docs: DataFrame) -> Column:
    """Tells rows apart that have no id or one in common; equal rows may share theirs."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """``doc_id, row, seq, line_no`` and two hashes (96 bits) of every line that is not blank.

    ``ahead`` and ``back`` count the lines of the shortest run that begins or ends there and has at least
    ``min_lines`` lines and ``min_chars`` characters; null if the text is too short.
    """

    def enough(lines: int | Column, chars: Column) -> Column:
        return (F.lit(min_lines) <= lines) & (chars >= min_chars)

    def shortest(lines: Column, i: Column, step: int) -> Column:
        def longer(run: Column, k: Column) -> Column:
            chars = run["chars"] + F.get(lines, i + step * k)["chars"]
            return F.when(enough(run["n"], run["chars"]), run).otherwise(F.struct((run["n"] + 1).alias("n"), chars.alias("chars")))

        most = F.sequence(F.lit(0), F.lit(max(min_lines, min_chars) - 1))  # every line has a character
        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("chars"))
        run = F.aggregate(most, nothing, longer, lambda run: F.when(enough(run["n"], run["chars"]), run["n"]))
        return F.when(enough(1, F.get(lines, i)["chars"]), 1).otherwise(run)

    numbered = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(
            line.alias("line"), i.alias("line_no"), F.length(F.translate(line, " \t\r\v\f", "")).alias("chars")
        )),
        lambda x: x["chars"] > 0,
    )
    described = F.transform(F.array(numbered), lambda lines: F.transform(lines, lambda x, i: F.struct(
        x["line_no"].alias("line_no"), F.xxhash64(x["line"]).alias("a"), F.hash(x["line"]).cast("bigint").alias("b"),
        shortest(lines, i, 1).alias("ahead"), shortest(lines, i, -1).alias("back"),
    )))[0]
    texts = texts_of(docs)
    lines = texts.select("doc_id", _row_id(texts).alias("row"), F.posexplode(described).alias("seq", "x"))
    return lines.select("doc_id", "row", "seq", "x.*").dropDuplicates(["row", "seq"])


def _ranked(suffixes: DataFrame, *by: str) -> DataFrame:
    """Give suffixes that begin alike, by their columns ``by``, one rank; drop those that are unique.

    Ranks follow the order of these columns.  Only their distinct values are sorted, so a line that fills a
    third of the corpus is one row here, and the sort is distributed.  ``first`` is the earliest
    place with that beginning.
    """
    begun = suffixes.groupBy(*by).agg(F.count("*").alias("n_alike"), F.min(F.struct(*PLACE)).alias("first"))
    ranks = begun.where("n_alike > 1").orderBy(*by).select(*by, "first", F.monotonically_increasing_id().alias("rank"))
    return stored(suffixes.join(stored(ranks), list(by)).drop(*by))


def _runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """The ``repeated_runs`` with the ``row`` they are in."""
    lines = stored(_lines(docs, min_lines, min_chars))
    shortest = F.array_distinct(F.array(
        F.struct("seq", F.col("ahead").alias("n")), F.struct((F.col("seq") - F.col("back") + 1).alias("seq"), F.col("back").alias("n"))
    ))
    wanted = lines.select("row", F.explode(shortest).alias("x")).select("row", "x.*").where("n is not null").distinct()
    longest = lines.agg(F.greatest(F.max("ahead"), F.max("back"))).first()[0] or 1

    suffixes, length = _ranked(lines.select("doc_id", "row", "seq", "a", "b"), "a", "b"), 1
    copies = wanted.where("n = 1").join(suffixes, ["row", "seq"]).where(F.struct(*PLACE) != F.col("first")).select("row", "seq", "n")
    while length < longest:
        # A run of up to twice the length is known by the ranks of its beginning and of its end.
        begins = suffixes.select("doc_id", "row", "seq", F.col("rank").alias("a"))
        ends = suffixes.select("row", F.col("seq").alias("end"), F.col("rank").alias("b"))
        due = wanted.where(F.col("n").between(length + 1, 2 * length)).withColumn("end", F.col("seq") + F.col("n") - length)
        runs = due.join(begins, ["row", "seq"]).join(ends, ["row", "end"]).withColumn("lines", F.col("n"))
        later = _ranked(runs.drop("end"), "a", "b", "n").where(F.struct(*PLACE) != F.col("first"))
        copies = copies.unionByName(later.select("row", "seq", F.col("lines").alias("n")))
        if 2 * length < longest:
            twice = begins.join(ends.withColumn("seq", F.col("end") - length).drop("end"), ["row", "seq"])
            suffixes = _ranked(twice, "a", "b")
        length *= 2

    covered = copies.select("row", F.explode(F.sequence("seq", F.col("seq") + F.col("n") - 1)).alias("seq")).distinct()
    place = Window.partitionBy("row").orderBy("seq")
    numbered = covered.join(lines.where("doc_id is not null").select("doc_id", "row", "seq", "line_no"), ["row", "seq"])
    return numbered.withColumn("run", F.col("seq") - F.row_number().over(place)).groupBy("doc_id", "row", "run").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")
    ).drop("run")


def repeated_runs(docs: DataFrame, min_lines: int = 1, min_chars: int = 1) -> DataFrame:
    """``doc_id, first_line, last_line``: runs of lines that an earlier place also holds.

    A run counts if it stands at an earlier place as a whole and has at least ``min_lines`` lines and
    ``min_chars`` characters, white space not counted.  Common short lines that merely follow each other
    are no run.  Every run is covered by the shortest ones inside it that are long enough, one beginning
    and one ending at each line, so these are looked up.

    The lines of all documents form one sequence of line hashes.  Prefix doubling sorts its suffixes
    by their first 1, 2, 4, ... lines, as far as the longest of the shortest runs needs: the rank for twice
    the length comes from the pair of ranks at a place and that many lines on.  Runs with equal
    ranks at their beginning and end are equal.  All but the earliest, by document and line, are later
    copies; those that overlap or touch are given as one run.  Runs end with their document, lines count from
    0, and blank lines are passed over; those inside a run belong to it.  Rows without an id come first and
    keep all lines.
    """
    return _runs(docs, min_lines, min_chars).drop("row")


def _kept_lines(text: Column, runs: Column) -> Column:
    """The lines outside the sorted ``runs``, in one walk over each."""
    return F.transform(  # binds the split text to a name, so that it is split once
        F.array(F.split(text, "\n")),
        lambda lines: F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(runs)),
            lambda k: F.slice(
                lines,
                F.coalesce(F.get(runs, k - 1)["last_line"] + 2, F.lit(1)),
                F.coalesce(F.get(runs, k)["first_line"], F.size(lines)) - F.coalesce(F.get(runs, k - 1)["last_line"] + 1, F.lit(0)),
            ),
        )),
    )[0]


def without_repeated_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with later copies of repeated line runs cut out of ``text``.

    A run goes if an earlier place holds all of it and it has at least ``min_lines`` lines and ``min_chars``
    characters, white space not counted.  So a paragraph on a single line is cut, and so is a notice of many
    short lines, but the braces that close a function, or a short heading, stay in every document.

    All rows and columns are kept, and ``removed_runs`` (``first_line, last_line`` counted in the
    original text) is added in place of any column of that name.  A text whose lines are all copies
    becomes ''; a null text stays null.  Equal rows lose the same lines.
    """
    runs = _runs(docs, min_lines, min_chars).groupBy(F.col("doc_id").alias("run_of"), F.col("row").alias("run_row")).agg(
        F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("found_runs")
    )
    same_row = (docs["doc_id"] == F.col("run_of")) & (_row_id(docs) == F.col("run_row"))
    joined = docs.drop("removed_runs").join(runs, same_row, "left").drop("run_of", "run_row")
    cut = F.array_join(_kept_lines(F.col("text"), F.col("found_runs")), "\n")
    return joined.withColumn("text", F.when(F.col("found_runs").isNull(), F.col("text")).otherwise(cut)).withColumnRenamed(
        "found_runs", "removed_runs"
    )
