"""Fill-in-the-middle training texts: documents cut in three, with the middle moved to the end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("character", "word", "line")
#: Positions covered by one container, and the most members that one keeps as a plain array.
SPAN, ARRAY_MEMBERS = 1 << 16, 4096
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Runs:
    """Members of a container in long runs: the first of each run, and how many members come before it."""

    def __init__(self, members: np.ndarray, breaks: np.ndarray):
        self.before = np.concatenate(([0], breaks + 1))
        self.first = members[self.before]

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


class Array:
    """Few members of a container, as they are."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.members[rank])


class Bitmap:
    """Many scattered members of a container: one bit a position, with counts per 512 positions."""

    def __init__(self, mask: np.ndarray):
        self.bits = np.packbits(mask)
        per_part = np.add.reduceat(mask, np.arange(0, len(mask), 512), dtype=np.int64)
        self.before = np.concatenate(([0], np.cumsum(per_part)))

    def select(self, rank: int) -> int:
        part = int(np.searchsorted(self.before, rank, "right")) - 1
        members = np.flatnonzero(np.unpackbits(self.bits[part * 64 : part * 64 + 64]))
        return part * 512 + int(members[rank - int(self.before[part])])


class Boundaries:
    """The byte positions where units of a UTF-8 text begin, and its end, as a compressed ordered set.

    Every 65,536 positions have a container of the kind that suits them: runs (plain ASCII characters), an
    array (lines) or a bitmap (characters of mixed width).  ``before`` holds the cumulative sizes of the
    containers; ``select`` searches them for the container and then selects within it.
    """

    def __init__(self, text: np.ndarray, unit: str):
        self.size = len(text)
        self.containers, sizes = [], []
        for start in range(0, self.size, SPAN):
            mask = self._begins(text, start, min(start + SPAN, self.size), unit)
            members = np.flatnonzero(mask)
            breaks = np.flatnonzero(np.diff(members) != 1)
            if 4 * len(breaks) < len(members):
                self.containers.append(Runs(members, breaks))
            else:
                self.containers.append(Array(members) if len(members) <= ARRAY_MEMBERS else Bitmap(mask))
            sizes.append(len(members))
        self.before = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        self.units = int(self.before[-1])

    @staticmethod
    def _begins(text: np.ndarray, start: int, stop: int, unit: str) -> np.ndarray:
        part = text[start:stop]
        if unit == "character":
            return part & 0xC0 != 0x80
        earlier = text[start - 1 : stop - 1] if start else np.concatenate(([10], part[:-1]))
        mask = earlier == 10 if unit == "line" else _SPACE[earlier] & ~_SPACE[part]
        if not start:
            mask[0] = True  # white space before the first word belongs to it
            if unit == "word" and _SPACE[part[0]]:
                words = np.flatnonzero(mask[1:])
                mask[words[:1] + 1] = False
        return mask

    def select(self, rank: int) -> int:
        """The byte position after ``rank`` units."""
        if rank == self.units:
            return self.size
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return at * SPAN + self.containers[at].select(rank - int(self.before[at]))


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(
    docs: DataFrame, seed: int = 1, infill_percent: int = 90, suffix_first_percent: int = 20, unit: str = "character"
) -> DataFrame:
    """``doc_id, n_units, form, prefix_units, middle_units, output`` for every document.

    A text is cut at two of its units (characters, words or lines), drawn by the seed and the id, so a rerun gives
    the same cuts and another seed others.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain``, the text as it is: for the share of documents that isn't drawn, for empty and null
    texts and for texts that hold a marker themselves.  Rows that share an id are cut alike; a null id counts as ''.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, got {unit!r}")
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def transform(doc_id: object, text: pa.Buffer) -> tuple[int, str, int | None, int | None, bytes]:
        bounds, whole = Boundaries(np.frombuffer(text, np.uint8), unit), text.to_pybytes()
        first, second, infill, order = _draws(seed, doc_id)
        if not whole or infill % 100 >= infill_percent or any(m in whole for m in markers):
            return bounds.units, "plain", None, None, whole
        first, second = sorted((first % (bounds.units + 1), second % (bounds.units + 1)))
        start, end = bounds.select(first), bounds.select(second)
        prefix, middle, suffix = markers[0] + whole[:start], markers[2] + whole[start:end], markers[1] + whole[end:]
        form = "spm" if order % 100 < suffix_first_percent else "psm"
        parts = (suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle)
        return bounds.units, form, first, second - first, b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                made = [transform(i, text.as_buffer()) for i, text in zip(part.column(0).to_pylist(), part.column(1), strict=True)]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*made, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    names = ["doc_id", "n_units", "form", "prefix_units", "middle_units", "output"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_units bigint, form string, prefix_units bigint, middle_units bigint, output string"
    return texts.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text of a document from its ``output`` and ``form``."""

    def part(text: Column, marker: str, number: int) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(number))

    head, middle = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    psm = F.concat(part(part(head, SUFFIX, 1), PREFIX, 2), middle, part(head, SUFFIX, 2))
    spm = F.concat(part(head, PREFIX, 2), middle, part(part(head, PREFIX, 1), SUFFIX, 2))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
