"""Quality rules for documents, and verdicts on the hosts they come from."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.llm.texts import describe_texts, stored

MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
}


def _prepare() -> Callable[[str], tuple[int, ...]]:
    symbols = re.compile(r"[#*$%&|<>]+")
    spaces = str.maketrans("", "", " \t\n\v\f\r")

    def measure(text: str) -> tuple[int, ...]:
        words = text.encode().split()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        repeated = 0
        if len(set(windows)) < len(windows):
            times = Counter(windows)
            covered = -1  # last word counted so far
            for i, window in enumerate(windows):
                if times[window] > 1:
                    repeated += i + 2 - max(covered, i - 1)
                    covered = i + 2
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        return (
            len(words),
            len(text.translate(spaces)),
            sum(map(len, symbols.findall(text))),
            len(lines) - len(set(lines)),
            repeated,
        )

    return measure


def measure_texts(texts: DataFrame) -> DataFrame:
    """Per text (null: no words): its words, their characters, symbols, repeated lines and words.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or more in the
    text; ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    return describe_texts(texts, _prepare, MEASURES)


def host_rates(judged: DataFrame, host: str = "host", failed: str = "failed") -> DataFrame:
    """Per host: documents, failed documents and the failure rate shrunk towards that of all hosts.

    The beta prior is fitted to the hosts' own rates by moments, so a host with few documents stays
    close to the common rate and one with many keeps its own.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n")
    common = hosts.agg(
        (F.sum("n_failed") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise")
    ).first()
    # Sampling noise explains part of the spread of the rates; what remains sets the prior's weight.
    mean = common["mean"] or 0.0
    binomial = mean * (1 - mean)
    between = max((common["spread"] or 0.0) - binomial * (common["noise"] or 0.0), binomial / 1000, 1e-9)
    weight = max(binomial / between - 1, 1.0)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n") + weight)
    return hosts.select(host, "n", "n_failed", shrunk.alias("failure_rate"))


def judge_documents(
    docs: DataFrame,
    host_column: str = "source",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_symbols_per_word: float = 0.1,
    max_host_failures: float = 0.5,
) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``host_failure_rate`` and ``kept`` per document.

    A document fails by itself with fewer than ``min_words`` words or more than ``max_repeat_share``
    of them repeated.  Its host is rejected when the shrunk share of its documents that fail any
    rule, the symbol rule included, exceeds ``max_host_failures``; all of its documents go then.
    Documents with a null host form one host.  Only counts per host are shuffled, so a host may hold
    any share of the rows.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(F.col("doc_id").alias("id"), F.col(host_column).cast("string").alias("host")).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    measured = measure_texts(rows).select("doc_id.id", "doc_id.host", *MEASURES)
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    symbols = F.col("n_symbols") > max_symbols_per_word * F.col("n_words")
    judged = stored(measured.withColumn("base_failed", base).withColumn("failed", base | symbols))
    rates = host_rates(judged).select(F.col("host").alias("rated"), "failure_rate")
    return judged.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").select(
        F.col("id").alias("doc_id"), *MEASURES, "base_failed",
        F.col("failure_rate").alias("host_failure_rate"),
        (~F.col("base_failed") & (F.col("failure_rate") <= max_host_failures)).alias("kept"),
    )
