"""Benchmark passages in training documents, found by spaced seeds.

Everything here is built from Spark's own functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keycount.llm.texts import stored, texts_of

#: Word positions that each seed looks at; the others may hold any word.
MASKS = ((0, 1, 3, 4, 6, 9, 10), (0, 2, 3, 5, 8, 9, 10))
SPAN = 1 + max(max(mask) for mask in MASKS)
#: Words compared on either side of a seed.
REACH = 4
#: Seed positions in each piece of a text; bounds the words that travel with a seed.
PIECE = 64
#: Benchmark seeds up to this number are sent to every executor (16 bytes each); more are shuffled.
BROADCAST_SEEDS = 2_000_000


def _word_hashes(text: Column) -> Column:
    """Hashes of a text's words, ignoring case and punctuation."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _pieces(texts: DataFrame) -> DataFrame:
    """``doc_id, origin, first, part``: every text's words in short pieces.

    A piece holds the seeds that start at its next ``PIECE`` words, from position ``first`` on, and
    ``REACH`` words more on either side, so a hit is confirmed without the rest of the text.  ``origin``
    is the piece's place in the text.
    """
    words = texts.select("doc_id", _word_hashes(F.col("text")).alias("words"))
    starts = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN, F.lit(PIECE)))

    def piece(start: Column) -> Column:
        first = F.least(start, F.lit(REACH))
        part = F.slice("words", start - first + 1, first + PIECE - 1 + SPAN + REACH)
        return F.struct((start - first).alias("origin"), first.alias("first"), part.alias("part"))

    # An outer explode keeps Spark from cutting each text a second time to see whether it has pieces.
    return words.select("doc_id", F.explode_outer(F.transform(starts, piece)).alias("p")).select("doc_id", "p.*")


def _seeds(pieces: DataFrame) -> DataFrame:
    """A row with ``at``, its position in the piece, and ``seed`` for every seed of every mask."""
    last = F.least(F.col("first") + PIECE - 1, F.size("part") - SPAN)
    places = pieces.withColumn("at", F.explode_outer(F.when(F.size("part") >= SPAN, F.sequence("first", last))))
    hashes = (F.xxhash64(F.lit(n), *(F.get("part", F.col("at") + p) for p in mask)) for n, mask in enumerate(MASKS))
    return places.withColumn("seed", F.explode(F.array(*hashes))).where("at is not null")


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_equal: float = 0.8) -> DataFrame:
    """``doc_id, item_id, start, end, equal_words``: benchmark passages in documents.

    Seeds hash a few fixed positions of eleven consecutive words, so a passage is still found when
    words at the other positions were replaced.  An equality join of the seeds of ``docs`` and
    ``benchmark(item_id, text)`` finds the hits.  At each hit the words of the seed's span and
    ``REACH`` more on either side, as far as both texts go, are compared in place; a share of at
    least ``min_equal`` must be equal.  ``start`` and ``end`` number the words of the document that
    overlapping confirmed hits of an item cover; ``equal_words`` is the most at one hit.  Separate
    passages have separate rows.

    Items with equal words count as the one with the smallest id.  Texts and items of fewer than
    eleven words, null and empty ones have no seeds and so no overlaps.  Each row's text is searched
    by itself; what is found in rows with one id, null included, is reported under that id.
    """
    items = benchmark.select("item_id", _word_hashes(F.coalesce("text", F.lit(""))).alias("item_words"))
    items = items.where(F.size("item_words") >= SPAN).groupBy("item_words").agg(F.min("item_id").alias("item_id"))
    items = stored(items.select(F.xxhash64("item_words").alias("item"), "item_id", "item_words"))
    places = items.withColumn("item_at", F.explode(F.sequence(F.lit(0), F.size("item_words") - SPAN)))
    hashes = (F.xxhash64(F.lit(n), *(F.get("item_words", F.col("item_at") + p) for p in mask)) for n, mask in enumerate(MASKS))
    wanted = stored(places.select("item", "item_at", F.explode(F.array(*hashes)).alias("seed")))
    pieces = _pieces(texts_of(docs))
    if wanted.count() <= BROADCAST_SEEDS:
        hits = _seeds(pieces).join(F.broadcast(wanted), "seed").join(F.broadcast(items), "item")
    else:
        # Equal pieces have equal hits, so only a piece's hash travels with its seeds.
        pieces = pieces.where("part is not null").withColumn("piece", F.xxhash64("part", "first"))
        near = _seeds(pieces).select("piece", "at", "seed").join(wanted, "seed").drop("seed").distinct()
        hits = pieces.join(near, "piece").join(items, "item")

    before = -F.least("at", "item_at", F.lit(REACH))
    after = F.least(F.size("part") - F.col("at"), F.size("item_words") - F.col("item_at"), F.lit(SPAN + REACH))
    pairs = F.arrays_zip(
        F.slice("part", F.col("at") + F.col("before") + 1, F.col("after") - F.col("before")).alias("a"),
        F.slice("item_words", F.col("item_at") + F.col("before") + 1, F.col("after") - F.col("before")).alias("b"),
    )
    compared = hits.withColumns({"before": before, "after": after}).select(
        "doc_id", "item_id",
        (F.col("origin") + F.col("at") + F.col("before")).cast("bigint").alias("start"),
        (F.col("origin") + F.col("at") + F.col("after")).cast("bigint").alias("end"),
        F.size(F.filter(pairs, lambda p: p["a"] == p["b"])).cast("bigint").alias("equal_words"),
    )
    confirmed = compared.where(F.col("equal_words") >= min_equal * (F.col("end") - F.col("start")))
    spans = confirmed.groupBy("doc_id", "item_id", "start").agg(F.max("end").alias("end"), F.max("equal_words").alias("equal_words"))
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return opens.withColumn("passage", F.sum("opens").over(in_order)).groupBy("doc_id", "item_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.max("equal_words").alias("equal_words")
    ).drop("passage")


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark passage.

    Verdicts are joined on the texts' digests, so null and repeated ids are judged row by row.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = find_overlaps(docs.select(digest.alias("doc_id"), "text"), benchmark)
    return docs.join(found.select(F.col("doc_id").alias("found_id")).distinct(), digest == F.col("found_id"), "left_anti")
