"""Passages that several documents share, word for word or nearly, by compact min-hash windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keycount.llm.components import connected_components
from keycount.llm.texts import Steps, texts_of

#: Places compared together, in whole groups.
GROUPED_ROWS = 8192
#: Places searched together for similar ones that are not linked yet, in whole groups.
PARTED_ROWS = 2048
#: Pairs of places compared at a time.
PAIRS_AT_ONCE = 2048
#: Pairs remembered as compared, so that those with several shingles in common are not compared again for each.
REMEMBERED_PAIRS = 1 << 20
#: Words kept on either side of a place, in whole blocks; similar passages hold a similar stretch of under twice ``min_words``.
BLOCK = 8
#: Missing or added words in a passage that its comparison can step over.
SHIFT = 3
#: Factors of the further min-hash functions that similar places should agree in.
FUNCTIONS = (0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(text: str) -> np.ndarray:
    """Hashes of the words between white space, A-Z lower-cased."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    mixed = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i : i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed


def compact_windows(hashes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``first, lowest, last`` of all windows that group the stretches with a common minimum.

    The nodes of the Cartesian tree over the hashes, from the root down: the lowest hash is the
    minimum of every stretch around it up to the next lower ones.  Together the windows hold every
    stretch of at least ``least`` hashes exactly once, and there are about 2 n / ``least`` of them.
    """
    found, open_parts = [], [(0, len(hashes))]
    while open_parts:
        first, end = open_parts.pop()
        if end - first < least:
            continue
        lowest = first + int(hashes[first:end].argmin())
        places = [lowest]
        if lowest - first < least < (end - first) // 8:  # a repeating text has its minimum again and again
            places = (lowest + np.flatnonzero(hashes[lowest:end] == hashes[lowest])).tolist()
        for lowest in places:
            if end - first >= least:
                found.append((first, lowest, end - 1))
            open_parts.append((first, lowest))
            first = lowest + 1
        open_parts.append((first, end))
    return found


def _signatures(texts: DataFrame, width: int, least: int, run_shingles: int, reach: int) -> DataFrame:
    """``doc_id, at, key, around, after``: the min-hash of every compact window.

    ``around`` is a hash of the words up to ``reach`` before and after the start of the lowest shingle;
    ``after`` counts those after it.  Texts with fewer than ``least`` shingles have no windows.
    """
    names = ["at", "key", "around", "after"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                rows, found = [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    words = _word_hashes(text)
                    shingles = _shingles(words, width)
                    if len(shingles) < least:
                        continue
                    order = shingles * _MIX
                    order ^= order >> np.uint64(32)
                    places = np.array([w[1] for w in compact_windows(order * _MIX, run_shingles)])
                    before, after = np.minimum(places, reach), np.minimum(len(words) - places, reach)
                    view = memoryview(words).cast("B")
                    ends = zip((places - before).tolist(), (places + after).tolist(), before.tolist(), strict=True)
                    around = np.array([digest(view[8 * a : 8 * b], n) for a, b, n in ends], np.uint64)
                    rows.append(np.full(len(places), i))
                    found.append((places, shingles[places].view(np.int64), around.view(np.int64), after))
                if rows:
                    ids = part.column(0).take(pa.array(np.concatenate(rows)))
                    columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *names])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"{n} bigint" for n in names))


def _surroundings(texts: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """``key, doc_id, last, at, words``: 16-bit hashes of the words near every place."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "key", "last")).alias("places"))
    names = ["key", "doc_id", "last", "at", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = _word_hashes(batch.column(1)[row].as_py()).astype("<u2")
                at, keys, last = batch.column(2)[row].values.flatten()
                near = [words[max(p - reach, 0) : p + reach].tobytes() for p in at.to_pylist()]
                ids = batch.column(0).take(pa.array([row] * len(at), pa.int64()))
                yield pa.RecordBatch.from_arrays([keys, ids, last, at, pa.array(near, pa.binary())], names)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(wanted, "doc_id").mapInArrow(run, f"key bigint, doc_id {id_type}, last {id_type}, at bigint, words binary")


def _sketches(shingles: np.ndarray, valid: np.ndarray, reach: int, least: int) -> np.ndarray:
    """``function, row, stretch``: min-hashes of the stretches of about ``least`` shingles around a place.

    The stretches start ``BLOCK`` shingles apart, so each passage around the place nearly fills one.
    """
    found, middle, wide = [], reach // BLOCK, -(-least // BLOCK)
    for factor in FUNCTIONS:
        hashes = shingles * np.uint32(factor)
        hashes ^= hashes >> np.uint32(15)
        hashes *= np.uint32(0x2C1B3C6D)
        hashes[~valid] = 0xFFFFFFFF
        blocks = hashes.reshape(len(hashes), -1, BLOCK).min(axis=2)
        found.append(np.stack([blocks[:, w : w + wide].min(axis=1) for w in range(middle - wide + 1, middle + 1)], axis=1))
    return np.stack(found).astype(np.uint64)


def _may_match(short: np.ndarray, a: np.ndarray, b: np.ndarray, enough: int) -> np.ndarray:
    """Numbers of the pairs of rows with ``enough`` shingles in common, up to ``SHIFT`` places off.

    ``short`` holds 16 bits of every shingle.  Rows are compared as one long line, so a few more may pass, but none
    less: this only spares most pairs the search for a common stretch.
    """
    own, other = short[a].ravel(), short[b].ravel()
    same = own == other
    for by in range(1, SHIFT + 1):
        same[by:] |= own[by:] == other[:-by]
        same[:-by] |= own[:-by] == other[by:]
    counts = np.bitwise_count(np.packbits(same).view(np.uint16)).reshape(len(a), short.shape[1] // 16)
    return np.flatnonzero(counts.sum(axis=1, dtype=np.int32) >= enough)


def _common_stretch(
    shingles: np.ndarray, valid: np.ndarray, a: np.ndarray, b: np.ndarray, least: int, share: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which pairs of rows have ``share`` of a stretch of ``least`` or more shingles in common, its first and its end.

    Words may be missing on one side, so a shingle also counts when it stands up to ``SHIFT`` places off.
    """
    own, other, inside = shingles[a], shingles[b], valid[a]
    same = (own == other) & inside & valid[b]
    good, first, end = np.zeros(len(a), bool), np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    for shifted in (False, True):
        if shifted:
            left = np.flatnonzero(~good)
            own, other, inside, same = own[left], other[left], inside[left], same[left]
            for by in range(1, SHIFT + 1):
                same[:, by:] |= (own[:, by:] == other[:, :-by]) & inside[:, by:]
                same[:, :-by] |= (own[:, :-by] == other[:, by:]) & inside[:, :-by]
        # No stretch of these widths gains enough to reach past the end of its text.
        gain = np.where(inside, same - np.float32(share), np.float32(-30))
        sums = np.zeros((len(left), gain.shape[1] + 1), np.float32)
        np.cumsum(gain, axis=1, out=sums[:, 1:])
        lowest = np.minimum.accumulate(sums[:, : sums.shape[1] - least], axis=1)
        surplus = sums[:, least:] - lowest
        ends = surplus.argmax(axis=1)
        rows = np.flatnonzero(surplus[np.arange(len(left)), ends] > -0.01)
        starts = (sums[rows, : lowest.shape[1]] == lowest[rows, ends[rows]][:, None]).argmax(axis=1)
        good[left[rows]], first[left[rows]], end[left[rows]] = True, starts, ends[rows] + least
    return good, first, end


def _settle(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives all places that links between ``a`` and ``b`` connect the number of the first of them."""
    while True:
        while (group != group[group]).any():
            group[:] = group[group]
        if (group[a] == group[b]).all():
            return
        lowest = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], lowest)
        np.minimum.at(group, group[b], lowest)


def _open_stretches(alone: np.ndarray, outside: np.ndarray, least: int, share: float) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``length, differing, rows, starts`` of stretches around the places that can be similar to one of another group.

    In a similar stretch so many shingles may differ; those that stand ``alone`` in their group always do.
    """
    middle, lengths = alone.shape[1] // 2, np.arange(least, 2 * least)
    may_differ = ((1 - share) * lengths + 0.02).astype(int)
    missing = np.zeros((len(alone), alone.shape[1] + 1), np.int32)
    np.cumsum(np.where(outside, alone.shape[1], alone), axis=1, out=missing[:, 1:])
    for i in np.unique(may_differ, return_index=True)[1]:  # the shortest stretch in which so many may differ
        length, differing = int(lengths[i]), int(may_differ[i])
        starts = np.arange(middle - length + 1, middle + 1)
        rows, first = np.nonzero(missing[:, starts + length] - missing[:, starts] <= differing)
        yield length, differing, rows, starts[first]


def _rarest(ranks: np.ndarray, alone: np.ndarray, outside: np.ndarray, least: int, share: float) -> np.ndarray:
    """Marks the rarest shingles of every open stretch, one more than may differ: a similar place has one of them."""
    marked, ranks = np.zeros(ranks.shape, bool), np.where(alone, 0, ranks).astype(np.int32)
    for length, differing, rows, starts in _open_stretches(alone, outside, least, share):
        stretches = np.lib.stride_tricks.sliding_window_view(ranks, length, axis=1)
        for i in range(0, len(rows), PAIRS_AT_ONCE):
            row, start = rows[i : i + PAIRS_AT_ONCE], starts[i : i + PAIRS_AT_ONCE]
            rarest = np.argpartition(stretches[row, start], differing, axis=1)[:, : differing + 1]
            marked[row[:, None], start[:, None] + rarest] = True
    return marked


def _parted(keys: np.ndarray, docs: np.ndarray, last: np.ndarray, group: np.ndarray) -> list[np.ndarray]:
    """The places of sorted keys that have several groups and documents, in parts of whole keys."""
    _, leader, key, size = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    parted, shared = np.zeros(len(size), bool), np.zeros(len(size), bool)
    parted[key[group != group[leader[key]]]] = True
    shared[key[(docs != docs[leader[key]]) | (docs != last)]] = True
    places = np.flatnonzero((parted & shared & (size > 3))[key])  # up to three are all compared with each other
    part = np.searchsorted(keys[places], keys[places]) // PARTED_ROWS
    return np.split(places, np.flatnonzero(part[1:] != part[:-1]) + 1) if len(places) else []


def _still_apart(
    places: np.ndarray, keys: np.ndarray, docs: np.ndarray, last: np.ndarray, group: np.ndarray,
    shingles: np.ndarray, valid: np.ndarray, compared: np.ndarray, least: int, share: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of ``places`` with one key that can be similar though ``group`` does not connect them, and their turn.

    ``group`` has to be settled after every turn.  Each pair that shares one of the rarest shingles of
    a stretch comes up, unless its places are connected by then, so no similar places stay apart.  Texts that
    have only a short quote in common share no other shingles and form no pairs.  Small turns come together.
    ``compared`` remembers pairs that came up before.
    """
    inside = valid[places]
    cells = np.flatnonzero(inside.T)
    hashes = ((shingles[places].T ^ keys[places].view(np.uint64) * _MIX) * _MIX).ravel()[cells]
    order = np.argsort(hashes, kind="stable")
    hashes, cells = hashes[order], cells[order]
    del order
    again = np.append(False, hashes[1:] == hashes[:-1])
    repeated = again | np.append(again[1:], False)  # the others stand alone
    hashes, (columns, rows) = hashes[repeated], np.divmod(cells[repeated], len(places))
    del cells, again, repeated
    if not len(hashes):
        return
    # A comparison sees equal shingles as such only if they stand up to SHIFT columns off.
    opens = np.append(True, (hashes[1:] != hashes[:-1]) | (columns[1:] - columns[:-1] > SHIFT))
    cells, shingle = rows * inside.shape[1] + columns, np.cumsum(opens) - 1
    members, member = np.unique(shingle * len(places) + rows, return_inverse=True)
    shingles_of, holders = members // len(places), places[members % len(places)]
    sizes = np.bincount(shingles_of)
    starts, ranks = np.cumsum(sizes) - sizes, np.empty(len(sizes), np.int64)
    ranks[np.argsort(sizes, kind="stable")] = np.arange(1, len(sizes) + 1)
    rarity, alone = np.zeros(inside.shape, np.int32), np.ones(inside.shape, bool)
    rarity.flat[cells] = ranks[shingle]

    # Where one word goes on and on, each place has a neighbour like itself: it is enough that the first one looks for others.
    middle = inside.shape[1] // 2
    goes_on = inside[:, middle - 1] & (shingles[places, middle - 1] == shingles[places, middle])
    outside = ~inside | goes_on[:, None]
    distance = 1
    while True:
        single = np.zeros(len(sizes), bool)
        for low, high in ((group, group), (np.minimum(docs, last), np.maximum(docs, last))):
            single |= np.minimum.reduceat(low[holders], starts) == np.maximum.reduceat(high[holders], starts)
        alone.flat[cells] = single[shingle]
        if distance == 1:
            marked = _rarest(rarity, alone, outside, least, share)
        else:
            looking = np.flatnonzero(marked.any(axis=1))
            closed = np.ones(len(looking), bool)
            for *_, rows, _ in _open_stretches(alone[looking], outside[looking], least, share):
                closed[rows] = False
            marked[looking[closed]] = False
        marked &= ~alone
        chosen = np.zeros(len(members), bool)
        chosen[member[marked.flat[cells]]] = True
        held = np.flatnonzero((np.logical_or.reduceat(chosen, starts) & (sizes > distance))[shingles_of])
        if not len(held):
            return
        held = held[np.argsort(-sizes[shingles_of[held]], kind="stable")]  # the longest lists first, as they go on for longest
        chosen, listed, held = chosen[held], shingles_of[held], holders[held]
        steps = np.arange(distance, min(2 * distance, sizes[listed[0]]))
        found, waiting, connected = [], 0, group[held]
        for step, end in zip(steps.tolist(), np.searchsorted(-sizes[listed], -steps).tolist(), strict=True):
            apart = (connected[step:end] != connected[: end - step]) & (listed[step:end] == listed[: end - step])
            pairs = np.flatnonzero(apart & (chosen[step:end] | chosen[: end - step]))
            if len(pairs):
                pairs = held[pairs + step] * len(keys) + held[pairs]
                slots = pairs * 0x9E3779B1 % len(compared)
                fresh = compared[slots] != pairs
                pairs, slots = pairs[fresh], slots[fresh]
                compared[slots] = pairs
                found.append((pairs, np.full(len(pairs), step)))
                waiting += len(pairs)
            if waiting and (waiting >= PAIRS_AT_ONCE or step == steps[-1]):
                pairs, turns = np.concatenate(found, axis=1)
                pairs, once = np.unique(pairs, return_index=True)
                yield *np.divmod(pairs, len(keys)), turns[once]
                found, waiting, connected = [], 0, group[held]
        distance *= 2


def similar_places(
    keys: np.ndarray, docs: np.ndarray, last: np.ndarray, at: np.ndarray, near: list[bytes],
    reach: int, width: int, least: int, share: float,
) -> np.ndarray:
    """``row, other document, start, end`` of places with one key that lie in similar passages.

    A place stands for equal ones in documents from ``docs`` to ``last``, which may be the same.
    The links connect all similar places, directly or over others.  Places that agree in further min-hashes
    of a stretch around them come first: each is compared with the first and the previous one that agree,
    in every combination of functions, from all of them to none.  That connects most places with few
    comparisons.  Those that it leaves apart are compared wherever they can be similar (see ``_still_apart``).
    """
    n, columns = len(keys), 2 * reach
    low = reach - np.minimum(at, reach)
    high = low + np.array([len(x) // 2 for x in near])
    words = np.zeros((n, columns + width - 1), np.uint32)
    for i, x in enumerate(near):
        words[i, low[i] : high[i]] = np.frombuffer(x, "<u2")
    shingles = np.zeros((n, columns), np.uint32)
    for i in range(width):
        shingles = (shingles ^ words[:, i : i + columns]) * np.uint32(0x9E3779B1)
        shingles ^= shingles >> np.uint32(15)
    place = np.arange(columns)
    valid = (place >= low[:, None]) & (place + width <= high[:, None])
    sketches = _sketches(shingles, valid, reach, least)
    # Beyond the ends of its text, each row has a number of its own.
    short, enough = np.where(valid, shingles, np.arange(n, dtype=np.uint32)[:, None]).astype(np.uint16), int(np.ceil(share * least - 0.01))

    found, links, group, tried = [], [], np.arange(n), np.zeros(0, np.int64)

    def add(some: np.ndarray, others: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
        copies = np.where(docs[others] == docs[some], last[others], docs[others])
        rows = np.stack((some, copies, at[some] - reach + first, at[some] - reach + end))
        found.append(rows[:, copies != docs[some]])

    def similar(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
        """``pair, row, other row, first, end`` of the pairs with a common stretch, for some pairs at a time."""
        several = np.flatnonzero((docs[a] != docs[b]) | (docs[a] != last[a]) | (docs[b] != last[b]))
        for i in range(0, len(several), PAIRS_AT_ONCE):
            pair = several[i : i + PAIRS_AT_ONCE]
            pair = pair[_may_match(short, a[pair], b[pair], enough)]
            good, first, end = _common_stretch(shingles, valid, a[pair], b[pair], least, share)
            pair = pair[good]
            yield np.stack((pair, a[pair], b[pair], first[good], end[good] + width - 1))

    def link(some: np.ndarray, others: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
        add(some, others, first, end)
        once = np.unique(others, return_index=True)[1]  # the other side needs a single link
        some, others, first, end = some[once], others[once], first[once], end[once]
        first, end = np.maximum(first, low[others]), np.minimum(end, high[others])
        add(others, some, first, end)

    for agreeing in ((0, 1, 2), (0, 1), (0, 2), (1, 2), (0,), (1,), (2,), ()):
        pairs = []
        for stretch in range(sketches.shape[2] if agreeing else 1):
            hashes = keys.view(np.uint64) * _MIX
            for function in agreeing:
                hashes = (hashes ^ sketches[function, :, stretch]) * _MIX
                hashes ^= hashes >> np.uint64(29)
            order = np.argsort(hashes, kind="stable")
            opens = np.append(True, hashes[order][1:] != hashes[order][:-1])
            leader = order[np.maximum.accumulate(np.where(opens, np.arange(n), 0))]
            pairs += [order[~opens] * n + leader[~opens], order[1:][~opens[1:]] * n + order[:-1][~opens[1:]]]
        fresh = np.sort(np.concatenate(pairs))
        fresh = fresh[np.append(True, fresh[1:] != fresh[:-1])[: len(fresh)]]
        if len(tried):
            fresh = fresh[tried[np.minimum(np.searchsorted(tried, fresh), len(tried) - 1)] != fresh]
        tried = np.sort(np.concatenate((tried, fresh)))
        a, b = fresh // n, fresh % n
        wanted = group[a] != group[b]
        for _, *linked in similar(a[wanted], b[wanted]):
            link(*linked)
            some, others = linked[:2]
            links.append(np.stack((some, others)))
            joined = np.minimum(group[some], group[others])
            np.minimum.at(group, some, joined)
            np.minimum.at(group, others, joined)
    if links:
        _settle(group, *np.concatenate(links, axis=1))
    compared = np.zeros(REMEMBERED_PAIRS, np.int64)
    for places in _parted(keys, docs, last, group):
        for a, b, turns in _still_apart(places, keys, docs, last, group, shingles, valid, compared, least, share):
            pairs = np.concatenate([np.zeros((5, 0), np.int64), *similar(a, b)], axis=1)
            turns = turns[pairs[0]]
            for turn in np.unique(turns):
                _, some, others, first, end = pairs[:, turns == turn]
                apart = group[some] != group[others]
                if apart.any():
                    link(some[apart], others[apart], first[apart], end[apart])
                    _settle(group, some[apart], others[apart])
    return np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)


def _compared(near: DataFrame, reach: int, width: int, least: int, share: float) -> DataFrame:
    """``doc_id, copy_of, start, end`` of the similar places of each key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> pa.RecordBatch:
            ids = pa.concat_arrays([*table.column("doc_id").chunks, *table.column("last").chunks]).dictionary_encode()
            docs, last = ids.indices.to_numpy().reshape(2, -1)
            keys, at = (table.column(c).to_numpy() for c in ("key", "at"))
            rows, others, start, end = similar_places(keys, docs, last, at, table.column("words").to_pylist(), reach, width, least, share)
            copies = [ids.dictionary.take(pa.array(x)) for x in (docs[rows], others)]
            return pa.RecordBatch.from_arrays([*copies, pa.array(start), pa.array(end)], ["doc_id", "copy_of", "start", "end"])

        waiting = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
            if waiting.num_rows >= GROUPED_ROWS:
                keys = waiting.column("key").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if whole:
                    yield result(waiting.slice(0, whole))
                    waiting = waiting.slice(whole)
        if waiting is not None and waiting.num_rows:
            yield result(waiting)

    id_type = near.schema["doc_id"].dataType.simpleString()
    ordered = near.repartition("key").sortWithinPartitions("key", "doc_id", "at")
    return ordered.mapInArrow(run, f"doc_id {id_type}, copy_of {id_type}, start bigint, end bigint")


def shared_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``doc_id, copy_of, start, end, group_id``: passages that a document shares with another one.

    A passage has at least ``min_words`` words, and the sets of its word shingles have a Jaccard
    similarity of at least ``similarity``.  Two such passages have a run of equal words with nearly half
    of the least passage's shingles.  Compact windows group all stretches of that length by their
    min-hash, so both passages have a place with the same one.

    Places with one min-hash are not all paired with each other.  Those with equal surroundings are linked
    to the first of them, that one to the last; one of each kind is then compared with others until links
    connect all similar ones (see ``similar_places``).  So every such passage has a row and its whole group,
    while the links grow with the places.

    ``start`` and ``end`` number the words that a passage covers in ``doc_id``; passages apart from each
    other have rows of their own.  ``copy_of`` is another document with the passage, and ``group_id`` the
    smallest document reachable over such links.  Texts of fewer words, null and empty ones share
    nothing, rows without an id are left out, and rows with one id are not compared with each other.
    """
    texts, steps = texts_of(docs).where("doc_id is not null"), Steps(docs.sparkSession)
    least, reach = min_words - shingle_words + 1, min_words + 1
    # Of two sets of equal size, this share is common at the given Jaccard similarity.
    share = 2 * similarity / (1 + similarity)
    signatures = _signatures(texts, shingle_words, least, (int(np.ceil(least * share)) + 1) // 2, reach)
    by_key, alike = Window.partitionBy("key"), Window.partitionBy("key", "around").orderBy("doc_id", "at")
    all_alike = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = signatures.select(
        "doc_id", "at", "key", "after", F.first("doc_id").over(all_alike).alias("first"), F.last("doc_id").over(all_alike).alias("last"),
        (F.row_number().over(alike) == 1).alias("is_first"), "around",
    ).withColumn("compare", F.col("is_first") & (F.min("around").over(by_key) != F.max("around").over(by_key)))
    places = steps.written(places.where("compare or first != last").drop("around", "is_first"), "places")

    equal = places.where("first != last").select(
        "doc_id", F.when(F.col("doc_id") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("copy_of"),
        F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + F.col("after")).alias("end"),
    )
    wide = -(-2 * min_words // BLOCK) * BLOCK
    near = _surroundings(texts, places.where("compare"), wide)
    links = equal.unionAll(_compared(near, wide, shingle_words, least, share))

    in_order = Window.partitionBy("doc_id", "copy_of").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = links.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    merged = opens.withColumn("passage", F.sum("opens").over(in_order)).groupBy("doc_id", "copy_of", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    merged = steps.written(merged.drop("passage"), "passages")
    groups = connected_components(merged.select(F.col("doc_id").alias("a"), F.col("copy_of").alias("b")))
    return merged.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group_id")), "doc_id")
