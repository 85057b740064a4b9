"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.llm.components import connected_components
from keycount.llm.texts import describe_texts, stored, texts_of

BITS = 64
SEED = 42
#: Shingles hashed at a time, so that a text of any length needs bounded memory.
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints that may share an index key before its bucket is split by further bits.
BUCKET_ROWS = 1000


def _fingerprinter(width: int) -> Callable[[], Callable[[str], tuple[int]]]:
    def prepare() -> Callable[[str], tuple[int]]:
        digest = xxhash.xxh64_intdigest
        weights = np.uint64(1) << np.arange(BITS, dtype=np.uint64)

        def fingerprint(text: str) -> tuple[int]:
            words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII space splits
            total = max(len(words) - width + 1, min(len(words), 1))
            ones = np.zeros(BITS, np.int64)
            for start in range(0, total, SHINGLES_AT_ONCE):
                stop = min(total, start + SHINGLES_AT_ONCE)
                hashes = np.array(
                    [digest(b" ".join(words[i : i + width]), SEED) for i in range(start, stop)], "<u8"
                )
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones += bits.sum(axis=0, dtype=np.int64)
            return (int(weights[2 * ones > total].sum(dtype=np.uint64).astype(np.int64)),)

        return fingerprint

    return prepare


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) of every whole text.

    Words are separated by ASCII white space and A-Z is lower-cased.  A bit is set when it is set in
    over half of the XXH64 hashes of the text's word shingles, repeats included.  A shorter text is
    one shingle; a text without words (or null) has fingerprint 0.
    """
    return describe_texts(texts_of(docs), _fingerprinter(shingle_words), {"fingerprint": "bigint"})


def _variants(value: F.Column, first_bit: int, width: int, number: int) -> list[F.Column]:
    """Index keys of one segment: the segment itself, and the segment with each bit left out."""
    segment = F.shiftrightunsigned(value, first_bit).bitwiseAND((1 << width) - 1)
    keys = [segment, *(segment.bitwiseAND(((1 << width) - 1) & ~(1 << i)) for i in range(width))]
    return [key + F.lit((number * (width + 1) + i) << width) for i, key in enumerate(keys)]


def _near(indexed: DataFrame, max_distance: int) -> DataFrame:
    """Fingerprints of one ``key`` and ``part`` that differ in few bits.

    Both sides are sorted: Spark judges their size by the fingerprints before each became many index
    rows, and would gather a whole side in the driver to broadcast it.
    """
    a, b = indexed.alias("a"), indexed.alias("b").hint("merge")
    differing = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    near = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.part") == F.col("b.part"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (differing <= max_distance)
    )
    return a.join(b, near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that differ in 1 to ``max_distance`` bits.

    A fingerprint is cut into so few segments that two linked ones differ by at most one bit in one
    of them.  Each segment is indexed as it is and with every single bit left out; an equality join
    on these variants finds the candidates and the bit distance confirms them.  A key with more than
    ``BUCKET_ROWS`` fingerprints is split by the variants of half segments outside its own one, whose
    bits its fingerprints share.  These are enough for the same argument, so no link is lost.
    """
    segments = max(2, max_distance // 2 + 1)
    width = BITS // segments
    value = F.col("fingerprint")
    keys = [k for s in range(segments) for k in _variants(value, s * width, width, s)]
    # A stated number of partitions isn't merged: few distinct fingerprints still give many index rows.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("fingerprint").repartition(tasks, "fingerprint").distinct()
    indexed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    indexed = indexed.withColumn("part", F.lit(0).cast("bigint"))
    hot = indexed.groupBy("key").count().where(F.col("count") > BUCKET_ROWS).select("key")
    hot = stored(hot)
    if not hot.isEmpty():
        half, own = width // 2, F.floor(F.shiftright("key", width) / (width + 1))
        halves = [_variants(value, h // 2 * width + h % 2 * half, half, h) for h in range(2 * segments)]
        others = [F.array(*(k for h, keys in enumerate(halves) if h // 2 != s for k in keys)) for s in range(segments)]
        parts = F.coalesce(*(F.when(own == s, keys) for s, keys in enumerate(others)))
        split = indexed.join(hot, "key", "left_semi").withColumn("part", F.explode(parts))
        indexed = indexed.join(hot, "key", "left_anti").unionByName(split)
    return _near(indexed, max_distance)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over such links, the document's own
    included.  Equal fingerprints are compared once.  Repeated ids keep their rows; an empty table
    gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(prints, max_distance))
    classes = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
