"""Long substrings that occur more than once in a corpus, and texts without them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.llm.texts import Steps, texts_of

#: Bytes of the short string by which equal long strings find each other.
ANCHOR = 32
#: Strings of one core start within this many bytes of each other.
STEP = 32
#: Bytes of text looked at together; a longer text is scanned in blocks.
BLOCK = 1 << 20
#: Surroundings of one core that are compared in one task; more are compared string by string.
CORE_ROWS = 10_000
#: Bytes whose Burrows-Wheeler transform is built at a time.
TRANSFORM_BYTES = 2_000_000


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the strings of ``length`` bytes by the anchor that each of them contains.

    A string's anchor is its short substring with the smallest hash, the first of equals, so equal
    strings have equal anchors at equal places.  Returns the first start, the anchor's place and the
    anchor's hash of every group of neighbouring strings.
    """
    words = data.astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] | (words[width:] << np.uint64(8 * width))
    hashes = np.zeros(len(data) - ANCHOR + 1, np.uint64)
    for at in range(0, ANCHOR, 8):
        hashes = (hashes ^ words[at : at + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    place_bits = np.uint64(2 * BLOCK - 1)
    lowest = (hashes & ~place_bits) | np.arange(len(hashes), dtype=np.uint64)
    window, width = length - ANCHOR + 1, 1
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    places = (lowest & place_bits).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return first, places[first], hashes[places[first]].view(np.int64)


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, place, key, around``: neighbouring strings with a common anchor.

    ``place`` holds the first start, the anchor's distance from it and the number of starts in one
    integer (see ``_unpacked``), as there is a row for every hundred bytes or so.  ``key`` is the
    anchor's hash and ``around`` the hash of all bytes the strings cover.
    """
    names = ["place", "key", "around"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                rows, columns = [], [[] for _ in names]
                for i, text in enumerate(part.column(1)):
                    data = text.as_buffer()
                    for block in range(0, max(len(data) - length + 1, 0), BLOCK):
                        view = memoryview(data)[block : block + BLOCK + length - 1]
                        first, anchors, keys = _anchors(np.frombuffer(view, np.uint8), length)
                        ends = np.append(first[1:], len(view) - length + 1)
                        around = [digest(view[a : b + length - 1]) for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
                        rows.append(np.full(len(first), i))
                        place = (first + block << 32) + (anchors - first << 16) + ends - first
                        found = place, keys, np.array(around, np.uint64).view(np.int64)
                        for column, values in zip(columns, found, strict=True):
                            column.append(values)
                if rows:
                    ids = part.column(0).take(pa.array(np.concatenate(rows)))
                    arrays = [pa.array(np.concatenate(column), pa.int64()) for column in columns]
                    yield pa.RecordBatch.from_arrays([ids, *arrays], ["doc_id", *names])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"{n} bigint" for n in names))


def _unpacked() -> list[F.Column]:
    """``start``, ``anchor`` (its distance from the start) and ``starts`` of a packed ``place``."""
    place = F.col("place")
    return [
        F.shiftright(place, 32).alias("start"),
        F.shiftright(place, 16).bitwiseAND(0xFFFF).alias("anchor"),
        place.bitwiseAND(0xFFFF).alias("starts"),
    ]


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For every string, whether the ``length`` bytes from each possible start occur elsewhere too.

    Builds the Burrows-Wheeler transform of the joined strings and extends intervals of it backwards,
    breadth first from the empty string: the intervals of step n are the substrings of n bytes, and a
    border between suffixes that first shows then gives them a common prefix of n - 1 bytes.  The
    common prefixes so appear by increasing length, and the search stops at ``length``: suffixes
    without a border have at least that much in common.
    """
    text = np.zeros(sum(map(len, strings)) + len(strings), np.int64)  # 0 ends each string
    begins, at = [], 0
    for string in strings:
        text[at : at + len(string)] = np.frombuffer(string, np.uint8) + np.int64(1)
        begins.append(at)
        at += len(string) + 1
    n = len(text)
    rank, sorted_by = text, 1  # sort the rotations by ever longer beginnings
    while True:
        order = np.argsort(rank, kind="stable")
        if sorted_by > length:
            break
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.diff(rank[order], prepend=rank[order[0]]) != 0)
        rank = new * n + np.roll(new, -sorted_by)
        sorted_by *= 2
    before = text[order - 1]
    extended = np.empty(n, np.int64)  # where a suffix stands after the byte before it is put in front
    extended[np.argsort(before, kind="stable")] = np.arange(n)

    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        inside = np.arange(len(interval)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        group = interval * 257 + before[inside]
        by_byte = np.argsort(group, kind="stable")
        edges = np.flatnonzero(np.diff(group[by_byte], prepend=-1))
        first = inside[by_byte[edges]]
        last = inside[by_byte[np.append(edges[1:], len(group)) - 1]]
        low, high = extended[first], extended[last] + 1
        fresh = ~border[high]
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
        border[high] = True
    repeated = np.empty(n, bool)
    repeated[order] = ~border[:-1] | ~border[1:]
    return [repeated[b : b + max(len(s) - length + 1, 0)] for b, s in zip(begins, strings, strict=True)]


def _near_strings(touched: DataFrame, length: int) -> DataFrame:
    """``core, around, doc_id, start, data``: the undecided strings with what they all contain.

    Strings whose anchor lies within the same ``STEP`` places of their start share a core of
    ``length - STEP + 1`` bytes; ``data`` covers all of them.
    """
    names = ["core", "around", "start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows, found, data = [], [], []
            for i, (text, places) in enumerate(zip(batch.column(1), batch.column(2).to_pylist(), strict=True)):
                view = memoryview(text.as_buffer())
                for place in places:
                    start, end, anchor = place["start"], place["start"] + place["starts"], place["start"] + place["anchor"]
                    while start < end:
                        core = start + (anchor - start) % STEP  # the last start of this core
                        stop = min(core + 1, end)
                        part = view[start : stop + length - 1]
                        rows.append(i)
                        step = (anchor - core) // STEP
                        found.append((digest(view[core : core + length - STEP + 1], step), digest(part), start))
                        data.append(bytes(part))
                        start = stop
            columns = np.array(found, np.uint64).reshape(-1, 3).view(np.int64)
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            arrays = [pa.array(columns[:, k]) for k in range(3)]
            yield pa.RecordBatch.from_arrays([ids, *arrays, pa.array(data, pa.binary())], ["doc_id", *names, "data"])

    id_type = touched.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{n} bigint" for n in names) + ", data binary"
    return touched.select("doc_id", "text", "places").mapInArrow(run, schema)


def _compared(different: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, starts``: repeated strings among the ``data`` of each core."""
    names = ["doc_id", "start", "starts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple]) -> pa.RecordBatch:
            found = []
            for (doc_id, start, _), repeated in zip(rows, repeated_starts([r[2] for r in rows], length), strict=True):
                edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).tolist()
                found += [(doc_id, start + a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True)]
            columns = zip(*found, strict=True) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        rows, size, last = [], 0, None
        for batch in batches:
            kinds = [batch.column(1).type, pa.int64(), pa.int64()]
            for core, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > TRANSFORM_BYTES and core != last:  # whole cores only
                    yield result(rows)
                    rows, size = [], 0
                rows.append(tuple(row))
                size += len(row[2])
                last = core
        if rows:
            yield result(rows)

    id_type = different.schema["doc_id"].dataType.simpleString()
    ordered = different.select("core", "doc_id", "start", "data").repartition("core").sortWithinPartitions("core")
    return ordered.mapInArrow(run, f"doc_id {id_type}, start bigint, starts bigint")


def repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, start, starts``: starts of strings of ``length`` bytes that occur more than once.

    Texts are taken as UTF-8 bytes; both places may lie in one text and may overlap.  The result is
    exact and holds ``starts`` consecutive starts a row.

    Strings that may be equal are brought together by a short anchor inside them.  Most repeats lie
    inside longer ones, so all their surroundings are equal as well, which a count settles.  What is
    left stands at the border of a repeat; it is regrouped by a longer common core and compared with
    a Burrows-Wheeler transform (see ``repeated_starts``).  Cores with very many different
    surroundings are settled by counting single strings, so no task holds an unbounded group.
    """
    texts = texts_of(docs)
    steps = Steps(docs.sparkSession)
    windows = steps.written(_windows(texts, length), "windows")
    shared = windows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    windows = steps.written(windows.join(shared, "key", "left_semi"), "shared-windows")
    steps.remove("windows")
    times = windows.groupBy("key", "around").agg(
        (F.count("*") > 1).alias("whole"), F.min(F.struct("doc_id", "place")).alias("first")
    )
    # A settled place must still be there, once, for places with other surroundings to be compared with.
    kinds = times.groupBy("key").agg((F.count("*") > 1).alias("differ"))
    is_open = F.col("differ") & (F.struct("doc_id", "place") == F.col("first"))
    places = windows.join(times.join(kinds, "key"), ["key", "around"]).select(
        "doc_id", *_unpacked(), "whole", is_open.alias("open")
    )
    places = steps.written(places, "places")
    steps.remove("shared-windows")

    open_places = places.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "starts", "anchor")).alias("places"))
    near = steps.written(_near_strings(texts.join(open_places, "doc_id"), length), "near-strings")
    kinds = near.groupBy("core", "around").agg(F.count("*").alias("n"))
    cores = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).where("n > 1").select("core", "kinds")
    near = near.join(kinds.select("core", "around", (F.col("n") > 1).alias("whole")), ["core", "around"]).join(cores, "core")
    near = steps.written(near, "shared-strings")
    steps.remove("near-strings")

    starts = (F.length("data") - length + 1).cast("bigint").alias("starts")
    settled = near.where("whole").select("doc_id", "start", starts)
    one = near.groupBy("core", "around").agg(F.min(F.struct("doc_id", "start", "data", "kinds")).alias("r")).select("core", "r.*")
    compared = _compared(one.where((F.col("kinds") > 1) & (F.col("kinds") <= CORE_ROWS)), length)
    singles = near.where(F.col("kinds") > CORE_ROWS).select(
        "doc_id", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("data") - length + 1), lambda i: F.md5(F.substring(F.col("data"), i, F.lit(length))))).alias("i", "string"), "start",
    )
    often = singles.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = singles.join(often, "string", "left_semi").select("doc_id", (F.col("start") + F.col("i")).alias("start"), F.lit(1).cast("bigint").alias("starts"))
    whole = places.where("whole").select("doc_id", "start", "starts")
    return whole.unionAll(settled).unionAll(compared).unionAll(counted)


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, kept, removed``: every text's bytes without those that a repeated string covers.

    All copies go, the first one too, and repeats are judged on the texts as they are.  ``removed``
    lists the maximal removed runs as ``start, end``.  Null and short texts stay whole, as ''
    or as they are.  Rows that share an id and a text count as copies of each other; rows that share
    an id only lose the same places.
    """
    places = repeated_strings(docs, length).groupBy(F.col("doc_id").alias("place_of")).agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("starts") + length - 1).alias("end")))).alias("places")
    )
    joined = texts_of(docs).join(places, F.col("doc_id") == F.col("place_of"), "left")
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                data, runs = memoryview(text.as_buffer()), []
                for place in found or []:
                    start, end = min(place["start"], len(data)), min(place["end"], len(data))
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    elif start < end:
                        runs.append([start, end])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, span)], ["doc_id", "kept", "removed"])

    id_type = joined.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, kept binary, removed array<struct<start:bigint,end:bigint>>"
    return joined.select("doc_id", "text", "places").mapInArrow(run, schema)
