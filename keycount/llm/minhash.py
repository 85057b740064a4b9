"""Near-duplicate documents by the similarity of their word shingle sets, found through MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.llm.components import connected_components
from keycount.llm.texts import Steps, texts_of

#: Coordinates of a signature, and how many of them are posted; the others are only looked up.
COORDINATES, POSTED = 64, 8
#: Sets posted under one coordinate value before its list is split by further coordinates.
LIST_ROWS = 2000
#: Shingles compared in one group, more or less; larger groups of similar sets are cut into blocks.
BLOCK_SHINGLES = 1_000_000
#: Shingles hashed at a time, so that a text of any length needs bounded memory.
SHINGLES_AT_ONCE = 1 << 13
_ODD = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words, or of all words if there are fewer.

    Words are separated by ASCII white space, and A-Z is lower-cased.
    """
    digest = xxhash.xxh3_64_intdigest
    words = np.array([digest(word) for word in text.encode().lower().split()], np.uint64)
    if not len(words):
        return words
    mixed = np.full(max(len(words) - width + 1, 1), min(width, len(words)), np.uint64)
    for i in range(min(width, len(words))):
        mixed = (mixed ^ words[i : i + len(mixed)]) * _ODD[0]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _ODD[1])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``COORDINATES`` hash functions, as 32-bit numbers."""
    factors = np.arange(1, COORDINATES + 1, dtype=np.uint64) * _ODD[2]
    factors = (factors ^ factors >> np.uint64(29)) * _ODD[1] | np.uint64(1)
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[start : start + SHINGLES_AT_ONCE, None] * factors
        least = np.minimum(least, ((part ^ part >> np.uint64(31)) * _ODD[0]).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _set_id(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, posted, marks`` of every whole text.

    Equal sets have equal ids.  ``posted`` holds the values of the first coordinates, ``marks`` one byte of every
    coordinate.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                sizes, ids, posted, marks = [], [], [], []
                for text in part.column(1).to_pylist():
                    shingles = shingle_set(text, shingle_words)
                    values = signature(shingles)
                    sizes.append(len(shingles))
                    ids.append(_set_id(shingles))
                    posted.append(values[:POSTED].astype(np.int64))
                    marks.append(values.astype(np.uint8).tobytes())
                columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(posted, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.array(marks, pa.binary())], names)

    names = ["doc_id", "n_shingles", "set_id", "posted", "marks"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, n_shingles bigint, set_id binary, posted array<bigint>, marks binary")


def colliding(
    keys: np.ndarray, ids: list[bytes], marks: np.ndarray, needed: int, lists: dict
) -> tuple[list[bytes], list[bytes]]:
    """Links between sets that stand in one list and agree on enough coordinates.

    The rows are ordered by key; ``lists`` carries the last list over to the next call.  A list is not compared
    pair by pair, only with its leaders: a set that no leader is close to becomes one.  The number of
    differing coordinates obeys the triangle inequality, so two sets that agree on ``needed`` coordinates are
    both close enough to the leader of the first of them.  Only links that connect two groups of the list are
    returned, so there are never more of them than twice the sets.
    """
    near, far = (COORDINATES - needed) // 2, (COORDINATES - needed) + (COORDINATES - needed) // 2
    a, b = [], []
    edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(keys)]))
    worth = ends - starts > 1
    worth[[0, -1]] = True  # these lists may have begun earlier or go on
    for start, end in zip(starts[worth].tolist(), ends[worth].tolist(), strict=True):
        if lists.get("key") != keys[start]:
            lists.update(key=keys[start], n=0, ids=[], marks=np.empty((16, COORDINATES), np.uint8), group=np.empty(16, np.int64))
        for i in range(start, end):
            n = lists["n"]
            differing = np.count_nonzero(lists["marks"][:n] != marks[i], axis=1)
            close = np.flatnonzero(differing <= far)
            groups, one_each = np.unique(lists["group"][close], return_index=True)
            for leader in close[one_each].tolist():
                a.append(lists["ids"][leader])
                b.append(ids[i])
            if len(groups) > 1:
                lists["group"][:n][np.isin(lists["group"][:n], groups)] = groups[0]
            if not n or differing.min() > near:
                if n == len(lists["marks"]):
                    for name in ("marks", "group"):
                        lists[name] = np.concatenate((lists[name], np.empty_like(lists[name])))
                lists["marks"][n], lists["group"][n] = marks[i], groups[0] if len(groups) else n
                lists["ids"].append(ids[i])
                lists["n"] = n + 1
    return a, b


def candidate_links(sets: DataFrame, needed: int) -> DataFrame:
    """``a, b``: set ids whose connected groups hold every pair of sets that agree on ``needed`` coordinates.

    Every set is posted under its first coordinates, each together with its value, and the sets of one list
    are compared over all coordinates.  The long remaining part of a signature is never posted.  A list of over
    ``LIST_ROWS`` sets, as a very common shingle makes, is split by the values of further coordinates.
    """
    coordinate = F.posexplode("posted").alias("at", "value")
    lists = sets.select("set_id", "marks", coordinate).select(
        "set_id", "marks", (F.col("value") * POSTED + F.col("at")).alias("key")
    )
    hot = Steps(sets.sparkSession).written(lists.groupBy("key").count().where(F.col("count") > LIST_ROWS).select("key"), "lists")
    if not hot.isEmpty():
        further = [F.xxhash64("key", F.lit(i), F.substring("marks", i + 1, 1)) for i in range(POSTED, 2 * POSTED)]
        split = lists.join(hot, "key", "left_semi").select("set_id", "marks", F.explode(F.array(*further)).alias("key"))
        lists = lists.join(hot, "key", "left_anti").unionByName(split)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict = {}
        for batch in batches:
            if batch.num_rows:
                marks = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, COORDINATES)
                found = colliding(batch.column(0).to_numpy(), batch.column(1).to_pylist(), marks, needed, last)
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in found], ["a", "b"])

    ordered = lists.select("key", "set_id", "marks").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "a binary, b binary").distinct()


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of ``percent`` or more, and no others.

    Each set is compared in full with all others, unless it already belongs to the largest group found: a pair
    of different groups has a member outside of that one.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    holders, first = owner[order], np.concatenate(([0], np.cumsum(np.bincount(shingle))))
    own = np.concatenate(([0], np.cumsum(sizes)))
    group, waiting, links = np.arange(len(sets)), np.ones(len(sets), bool), []
    while True:
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(waiting & (group != largest))
        if not len(left):
            return links
        i = int(left[0])
        waiting[i] = False
        mine = shingle[own[i] : own[i + 1]]
        common = np.zeros(len(sets), np.int64)
        for part in range(0, len(mine), SHINGLES_AT_ONCE):
            start, end = first[mine[part : part + SHINGLES_AT_ONCE]], first[mine[part : part + SHINGLES_AT_ONCE] + 1]
            lengths = end - start
            places = np.repeat(start - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
            common += np.bincount(holders[places], minlength=len(sets))
        similar = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(similar).tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]


def confirmed_links(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``a, b``: links between similar sets of each group of ``members(doc_id, set_id, n_shingles, component)``.

    Full sets are made from whole texts.  A group with many shingles is cut into blocks, and every two blocks
    meet in a task of their own, so no task holds more than about two blocks.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "component").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    meeting = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    named = placed.select(F.col("doc_id").alias("member"), "set_id", meeting.alias("meeting"))
    rows = texts.join(named, F.col("doc_id").eqNullSafe(F.col("member"))).select("meeting", "set_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            ids, found = list(sets), similar_sets(list(sets.values()), percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[pair[side]] for pair in found], pa.binary()) for side in (0, 1)], ["a", "b"]
            )

        now, sets = None, {}
        for batch in batches:
            for row in range(batch.num_rows):
                meeting, set_id = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                if meeting != now:
                    yield links()
                    now, sets = meeting, {}
                shingles = shingle_set(batch.column(2)[row].as_py(), shingle_words)
                if _set_id(shingles) == set_id:  # another text may have the same doc_id
                    sets[set_id] = shingles
        yield links()

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a binary, b binary")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked if the Jaccard similarity of their sets of word shingles is at least ``percent``.
    ``component_id`` is the smallest ``doc_id`` reachable over such links, the document's own included.
    A text without words, an empty and a null one are linked with nothing.

    Documents with equal sets, however many, are one set in all comparisons.  Signatures only tell which sets
    to compare; links are confirmed on full sets.  A pair with a similarity of exactly 80 % is missed about
    once in 100,000 times.  Repeated and null ids keep their rows; an empty table gives an empty result.
    """
    steps = Steps(docs.sparkSession)
    texts = texts_of(docs)
    found = steps.written(sketches(texts, shingle_words), "sketches")
    filled = found.where("n_shingles > 0")
    sets = filled.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("posted").alias("posted"), F.first("marks").alias("marks")
    )
    sets = steps.written(sets, "sets")
    expected = percent / 100 * COORDINATES
    needed = int(expected - 4.75 * (expected * (1 - percent / 100)) ** 0.5)
    groups = connected_components(candidate_links(sets, needed)).withColumnRenamed("node", "set_id")
    members = sets.select("set_id", "doc_id", "n_shingles").join(groups, "set_id")
    links = confirmed_links(texts, members, shingle_words, percent)

    classes = connected_components(links).withColumnRenamed("node", "set_id")
    named = sets.join(classes, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = steps.written(named.join(smallest, "component").select("set_id", "component_id"), "classes")
    steps.remove("sets")
    return filled.join(named, "set_id").select("doc_id", "n_shingles", "component_id").unionAll(
        found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )
