"""Encode texts with a SentencePiece BPE model and decode the ids, in linear time per text."""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby, islice, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from keycount.llm.texts import ROWS_AT_ONCE, texts_of

SPACE = "▁"
#: Words whose ids a task remembers before it starts anew, and their greatest length; together they bound its memory.
REMEMBERED_WORDS = 100_000
REMEMBERED_LENGTH = 100
#: Characters of texts whose new words are encoded together, and words whose pieces are merged side by side.
CHARACTERS_AT_ONCE = 500_000
WORDS_AT_ONCE = 4096
_UNKNOWN = -1
_NEVER = np.iinfo(np.int32).max


class PieceTable:
    """A BPE vocabulary arranged for prefix encoding.

    Pieces are numbered by the order in which they can arise: characters first, then merged pieces
    by falling score.  ``halves`` holds the two pieces that the last merge of each piece joins, or
    the piece itself for a character.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("Ａ  b ") != SPACE + "Ａ" + 2 * SPACE + "b" + SPACE:
            raise ValueError("only models that keep the text as it is, with a space put first, are supported")
        ids = range(model.get_piece_size())
        self.bytes = [0] * 256
        self.surface: list[bytes] = [b""] * len(ids)
        scores: dict[str, float] = {}
        self.id_of: dict[str, int] = {}
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = i
                self.surface[i] = bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                scores[piece] = model.get_score(i)
                self.id_of[piece] = i
                self.surface[i] = piece.replace(SPACE, " ").encode()
        self.longest_gap = max(len(p) for p in scores if not p.strip(SPACE))
        gaps = {p for p in scores if len(p) > 1 and not p.strip(SPACE)}
        merged = sorted((p for p in scores if len(p) > 1 and p not in gaps), key=lambda p: -scores[p])
        ties = len({scores[p] for p in merged}) < len(merged) or any(SPACE in p[1:] for p in merged)
        if ties or len({scores[g] for g in gaps}) > 1 or max(map(scores.get, gaps)) >= scores[merged[-1]]:
            raise ValueError("pieces must have scores of their own, and runs of spaces the same lowest one")
        self.gaps = [[]] + [self._joined_spaces(n) for n in range(1, self.longest_gap + 1)]
        names = [*sorted({c for p in scores for c in p}), *merged]
        self.number = {p: n for n, p in enumerate(names)}
        self.names = names
        self.halves: list[tuple[int, int]] = [(n, n) for n in range(len(names))]
        self.joined: dict[tuple[int, int], int] = {}
        for piece in merged:
            if halves := self._last_merge(piece):
                n = self.number[piece]
                self.halves[n] = halves
                self.joined[halves] = n
        self.reachable = {p: n for p, n in self.number.items() if len(p) == 1 or self.halves[n][0] != n}
        self.neighbours = {p[i : i + 2] for p in self.reachable for i in range(len(p) - 1)}
        self.beginnings = {p[:i] for p in self.reachable for i in range(len(p) + 1)}

    def _joined_spaces(self, n: int) -> list[int]:
        """Ids of a run of ``n`` spaces: of equal scores, the leftmost two pieces join first."""
        parts = [SPACE] * n
        while at := next((i for i in range(1, len(parts)) if parts[i - 1] + parts[i] in self.id_of), 0):
            parts[at - 1 : at + 1] = [parts[at - 1] + parts[at]]
        return [self.id_of[p] for p in parts]

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The pair that merging within ``piece`` alone joins last; None if it never becomes one."""
        parts = list(piece)
        while len(parts) > 2:
            options = [(self.number.get(a + b, len(self.names)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            best, i = min(options)
            if best == len(self.names):
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.number[parts[0]], self.number[parts[1]]

    def may_follow(self, left: int, right: int) -> bool:
        """True if merging leaves the two pieces side by side instead of joining parts of them.

        Undoes their merges, latest first; a join across the border that would have come before the
        merge just undone shows that the two pieces never stand together.
        """
        limit = len(self.names)
        while True:
            if self.joined.get((left, right), limit) < limit:
                return False
            if left > right:
                limit, left = left, self.halves[left][1]
                if left == limit:
                    limit, right = right + 1, self.halves[right][0]
                    if right + 1 == limit:
                        return True
            else:
                limit, right = right + 1, self.halves[right][0]
                if right + 1 == limit:
                    limit, left = left, self.halves[left][1]
                    if left == limit:
                        return True


class _State(dict):
    """A state of the automaton that finds all pieces: next states by character, made when needed.

    ``read`` is the longest end of the characters read so far that begins some piece, so every piece
    that ends here is an end of it; ``ending`` lists them, longest first, with their lengths.
    """

    def __init__(self, read: str, table: PieceTable, states: dict[str, _State]):
        super().__init__()
        self.read, self.table, self.states = read, table, states
        ends = (read[i:] for i in range(len(read)))
        self.ending = [(table.reachable[end], len(end)) for end in ends if end in table.reachable]

    def __missing__(self, character: str) -> _State:
        read = self.read + character
        while read not in self.table.beginnings:
            read = read[1:]
        if read not in self.states:
            self.states[read] = _State(read, self.table, self.states)
        self[character] = self.states[read]
        return self[character]


class _Pairs(dict):
    """Whether one piece may follow another, tested once for each pair."""

    def __init__(self, table: PieceTable):
        super().__init__()
        self.table = table

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = fits = self.table.may_follow(*pair)
        return fits


def word_encoder(table: PieceTable) -> Callable[[str], list[int]]:
    """A function from a word, its leading space symbol included, to its ids."""
    first_state = _State("", table, {})
    fits = _Pairs(table)
    ids = [table.id_of.get(name, _UNKNOWN) for name in table.names]
    lengths = [len(name) for name in table.names]

    def encode(word: str) -> list[int]:
        last = [_UNKNOWN]  # last[i]: the last piece of the first i characters' encoding, the only one
        state = first_state
        for end, character in enumerate(word, 1):
            state = state[character]
            for piece, length in state.ending:
                before = last[end - length]
                if before == _UNKNOWN or fits[before, piece]:
                    last.append(piece)
                    break
            else:  # a character outside the vocabulary: nothing joins it
                last.append(_UNKNOWN)
        found: list[int] = []
        end = len(word)
        while end:
            piece = last[end]
            if piece != _UNKNOWN and ids[piece] != _UNKNOWN:
                found.append(ids[piece])
                end -= lengths[piece]
            else:
                found += [table.bytes[b] for b in reversed(word[end - 1].encode())]
                end -= 1
        return found[::-1]

    return encode


class Merges:
    """Merges the pieces of many words side by side, in each word the pair that arises first.

    Pieces count from 1 here; 0 stands for no piece.  All pairs with one left piece lie in one row,
    and the rows are shifted so that they share one array without meeting.
    """

    def __init__(self, table: PieceTable):
        rows: dict[int, list[tuple[int, int]]] = {}
        for (left, right), piece in table.joined.items():
            rows.setdefault(left + 1, []).append((right + 1, piece + 1))
        size = 8 * len(table.names)
        self.shift = np.zeros(len(table.names) + 1, np.int64)
        self.left = np.full(size + len(table.names) + 1, -1, np.int32)
        self.piece = np.zeros(len(self.left), np.int32)
        at = 0
        for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
            rights, pieces = np.array(row).T
            while (self.left[at + rights] >= 0).any():
                at = (at + 7919) % size
            self.shift[left] = at
            self.left[at + rights], self.piece[at + rights] = left, pieces
        characters = {ord(name): n for n, name in enumerate(table.names, 1) if len(name) == 1}
        self.of_character = np.zeros(max(characters) + 2, np.int32)
        self.of_character[list(characters)] = list(characters.values())
        self.ids = np.array([_UNKNOWN, *(table.id_of.get(name, _UNKNOWN) for name in table.names)], np.int32)

    def _order(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The turn of each pair to merge: by the piece it makes, then by its place in the word."""
        at = self.shift.take(left) + right
        return np.where(self.left.take(at) == left, self.piece.take(at) * 128 + place, _NEVER)

    def encode(self, words: list[str]) -> Iterator[bytes | None]:
        """The ids of each word of at most 101 characters; None if some of its characters have none."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        n, height = len(words), int(lengths.max()) + 2
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(n), lengths)
        place = np.arange(1, len(characters) + 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        grid = np.zeros((height, n), np.int32)  # a column for each word, between two empty rows
        grid[place, word] = self.of_character.take(characters, mode="clip")
        known = np.ones(n, bool)
        known[word[grid[place, word] == 0]] = False

        turns = np.full((height, n), _NEVER, np.int32)
        turns[:-1] = self._order(grid[:-1], grid[1:], np.arange(height - 1)[:, None])
        pieces, turn = grid.reshape(-1), turns.reshape(-1)
        after = np.arange(n, (height + 1) * n)
        before = after - 2 * n
        while True:
            first = turns.min(axis=0)
            words_left = np.flatnonzero(first != _NEVER)
            if not len(words_left):
                break
            first = first[words_left]
            left, made = (first & 127) * n + words_left, first >> 7
            right, previous = after[left], before[left]
            following = after[right]
            pieces[left], pieces[right], turn[right] = made, 0, _NEVER
            after[left], before[following] = following, left
            turn[left] = self._order(made, pieces[following], first & 127)
            turn[previous] = self._order(pieces[previous], made, previous // n)

        by_word = np.ascontiguousarray(grid.T)
        there = by_word > 0
        ids = self.ids.take(by_word[there])
        ends = np.cumsum(there.sum(axis=1))
        known[np.searchsorted(ends, np.flatnonzero(ids == _UNKNOWN), "right")] = False
        found = ids.tobytes()
        spans = pairwise([0, *(4 * ends).tolist()])
        return (found[a:b] if whole else None for (a, b), whole in zip(spans, known.tolist(), strict=True))


class _Remembered(dict):
    """The ids of words that follow ``before``, made when needed or, faster, for many words at once."""

    def __init__(self, table: PieceTable, encode: Callable[[str], list[int]], before: str):
        super().__init__()
        self.table, self.encode, self.before = table, encode, before
        self.continued = self if not before else _Remembered(table, encode, "")
        self.lines_apart = not any("\n" in pair for pair in table.neighbours)  # no piece goes on over a line's end
        self.newline = array("i", encode("\n")).tobytes()

    def __missing__(self, word: str) -> bytes:
        if self.lines_apart and "\n" in word:
            first, *others = word.split("\n")
            return self.newline.join([self[first], *map(self.continued.__getitem__, others)])
        stem = word.rstrip(punctuation)
        if stem and stem != word and stem[-1] + word[len(stem)] not in self.table.neighbours:
            # No piece holds both characters, so the word and its punctuation stand apart.
            got = self[stem] + array("i", self.encode(word[len(stem) :])).tobytes()
        else:
            got = array("i", self.encode(self.before + word)).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = got
        return got

    def learn(self, words: set[str], merges: Merges) -> None:
        """Remember the ids of ``words``, as far as there is room; others are made when needed."""
        if self.lines_apart:
            lines = [word.split("\n") for word in words if "\n" in word]
            if lines:
                words = {word for word in words if "\n" not in word}.union(line[0] for line in lines)
                self.continued.learn({part for line in lines for part in line[1:]}, merges)
        new = {word for word in words if word not in self}
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = words
        short = sorted((word for word in islice(new, REMEMBERED_WORDS) if 0 < len(word) <= REMEMBERED_LENGTH), key=len)
        for start in range(0, len(short), WORDS_AT_ONCE):
            some = short[start : start + WORDS_AT_ONCE]
            found = merges.encode([self.before + word for word in some])
            self.update((word, ids) for word, ids in zip(some, found, strict=True) if ids is not None)


def parts_of(text: str) -> list[str]:
    """What stands between the spaces of a text."""
    return text.replace(SPACE, " ").split(" ")


def text_encoder(table: PieceTable, words: _Remembered | None = None) -> Callable[[str], bytes]:
    """A function from a whole text, and its parts if they are known, to its ids as 32-bit integers.

    ``words`` are those it remembers.
    """
    encode = word_encoder(table)
    words = _Remembered(table, encode, SPACE) if words is None else words
    alone = array("i", encode(SPACE)).tobytes()
    gaps = [array("i", ids).tobytes() for ids in table.gaps]

    def gap(n: int) -> bytes:
        """A run of spaces: the longest piece again and again, then the rest."""
        whole, rest = divmod(n, table.longest_gap)
        return gaps[-1] * whole + gaps[rest]

    def whole_text(text: str, parts: list[str] | None = None) -> bytes:
        if not text:
            return b""
        parts = parts or parts_of(text)
        if "" not in parts:
            return b"".join(map(words.__getitem__, parts))
        out, spaces = [], 0
        for part in parts:
            if not part:
                spaces += 1
                continue
            got = words[part]
            if spaces and got.startswith(alone):  # the word left its space to the run before it
                out += [gap(spaces + 1), got[len(alone) :]]
            else:
                out += [gap(spaces), got]
            spaces = 0
        return b"".join([*out, gap(spaces)])

    return whole_text


def batch_encoder(table: PieceTable, merges: Merges) -> Callable[[list[str]], list[bytes]]:
    """A function from many texts to their ids, which encodes the new words of several texts together."""
    words = _Remembered(table, word_encoder(table), SPACE)
    encode = text_encoder(table, words)

    def all_texts(texts: list[str]) -> list[bytes]:
        found: list[bytes] = []
        ends = accumulate(map(len, texts))
        for _, some in groupby(zip(ends, texts, strict=True), lambda item: item[0] // CHARACTERS_AT_ONCE):
            together = [text for _, text in some]
            parts = list(map(parts_of, together))
            words.learn(set().union(*parts), merges)
            found += map(encode, together, parts)
        return found

    return all_texts


def id_decoder(surface: list[bytes]) -> Callable[[pa.ListArray], list[str]]:
    """A function from a batch of id lists to their texts, given the bytes of every id.

    Each byte that is no valid UTF-8 becomes U+FFFD.

    Arrow looks up the bytes of all ids of the batch at once and puts them side by side.
    """
    pieces_of = pa.array(surface, pa.large_binary())
    codecs.register_error("each_byte", lambda error: ("\ufffd", error.start + 1))

    def decode(ids: pa.ListArray) -> list[str]:
        pieces = pieces_of.take(ids.flatten())
        _, offsets, found = pieces.buffers()
        starts, text = np.frombuffer(offsets, np.int64), memoryview(found or b"")
        ends = accumulate(ids.value_lengths().fill_null(0).to_pylist(), initial=pieces.offset)
        return [str(text[a:b], "utf-8", "each_byte").removeprefix(" ") for a, b in pairwise(starts[list(ends)].tolist())]

    return decode


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids``: the ids of every whole text, equal to those of the SentencePiece library.

    Every prefix of a word has one encoding, so it is enough to store its last piece: of the pieces
    that an automaton finds to end there, the one that may follow the last piece of what stands
    before it.  The ids are read backwards from the end.  The work is linear in the text's length.
    Short words that are new to a task are encoded many at a time, by merging their pieces side by side.
    The vocabulary is read where the job is planned and its bounded tables travel with the function.
    No begin or end ids are added; null and empty texts have no ids.
    """
    table = PieceTable(model_file)
    merges = Merges(table)
    texts = texts_of(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = batch_encoder(table, merges)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = encode(part.column(1).to_pylist())
                offsets = array("i", [0])
                for ids in found:
                    offsets.append(offsets[-1] + len(ids) // 4)
                values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(found))])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, text``: the text that the ids stand for; null ids give an empty text."""
    surface = PieceTable(model_file).surface  # all that a task needs of the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = id_decoder(surface)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = pa.array(decode(part.column(1)), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string"
    return encoded.select("doc_id", "ids").mapInArrow(run, schema)
