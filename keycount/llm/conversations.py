"""Structure repair of conversations: the cheapest edits that give every one alternating user and assistant turns.

A repaired conversation has no turns, or an optional system turn followed by pairs of a user and an assistant turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.llm.texts import Steps

WHITE = " \t\n\v\f\r"
#: Costs of the edits; an unfinished turn that stays costs UNFINISHED more.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
#: A turn as one character: the kind of its role (system, user, assistant, other) and whether it is complete,
#: unfinished or has to be deleted.
KINDS = "suax"
COMPLETE, UNFINISHED_TURN, UNWANTED = "suax", "SUAX", "0123"
#: Turns of a conversation that are put together before all of its turns are.
PIECE_TURNS = 1024
#: The grammar ends with so many rules, or when the next ones would shorten all sequences by less than a share.
MOST_RULES, LEAST_SAVING = 128, 0.01
#: Repaired sequences that a task remembers, and the length up to which it does.
REMEMBERED, SHORT = 50_000, 64

# What a conversation may look like so far: empty, or ending with a system, user or assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the only user or assistant turn that may follow
_KEPT = {"s": {_EMPTY: _SYSTEM}, "u": {_EMPTY: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}, "x": {}}
_LEGAL = {"su", "ua", "au"}


class Transfer(NamedTuple):
    """What a sequence of turns costs from each state to each other one (min-plus matrix), and by which edits.

    ``edits`` are ropes: a string, or a pair of ropes.  A rule's ropes share those of its parts, so they take
    constant room.  ``order[i][j]`` ranks the edits that start in state ``i``.  Each of these strings has one edit other
    than an insertion for every turn and ends with it, so none is a prefix of another: joined strings compare as
    their first different parts do, and ties are settled without reading a rope.
    """

    cost: list[list[int | None]]
    order: list[list[int]]
    edits: list[list[object]]
    first: str
    last: str
    illegal: int


def _ranked(rows: list[list[tuple | None]]) -> list[list[int]]:
    """Ranks of the comparable values of each row."""
    orders = []
    for row in rows:
        places = sorted((value, j) for j, value in enumerate(row) if value is not None)
        order = [0] * len(row)
        for rank, (_, j) in enumerate(places):
            order[j] = rank
        orders.append(order)
    return orders


def turn_transfer(symbol: str) -> Transfer:
    """The transfer of one turn: up to two inserted turns before it, then the turn kept, given a role or deleted."""
    state = next(s for s in (COMPLETE, UNFINISHED_TURN, UNWANTED) if symbol in s)
    kind, extra = KINDS[state.index(symbol)], UNFINISHED if state == UNFINISHED_TURN else 0
    best: list[list[tuple | None]] = [[None] * 4 for _ in range(4)]
    for start in range(4):
        now, inserted = start, ""
        for _ in range(3):
            ends = [(DELETE, "D", now)]
            if state != UNWANTED:
                ends.append((REROLE + extra, "R", _NEXT[now]))
                if now in _KEPT[kind]:
                    ends.append((KEEP + extra, "K", _KEPT[kind][now]))
            for cost, edit, end in ends:
                found = (INSERT * len(inserted) + cost, inserted + edit)
                if best[start][end] is None or found < best[start][end]:
                    best[start][end] = found
            now, inserted = _NEXT[now], inserted + "I"
    texts = [[b and b[1] for b in row] for row in best]
    return Transfer([[b and b[0] for b in row] for row in best], _ranked(texts), texts, kind, kind, 0)


def joined(a: Transfer, b: Transfer) -> Transfer:
    """The transfer of ``a`` followed by ``b``."""
    cost: list[list[int | None]] = []
    ways: list[list[tuple | None]] = []
    for i in range(4):
        costs: list[int | None] = []
        way: list[tuple | None] = []
        for j in range(4):
            best = min(
                ((a.cost[i][k] + b.cost[k][j], a.order[i][k], k) for k in range(4) if a.cost[i][k] is not None and b.cost[k][j] is not None),
                default=None,
            )
            costs.append(best and best[0])
            way.append(best and (best[1], b.order[best[2]][j], best[2]))
        cost.append(costs)
        ways.append(way)
    edits = [[w and (a.edits[i][w[2]], b.edits[w[2]][j]) for j, w in enumerate(way)] for i, way in enumerate(ways)]
    illegal = a.illegal + b.illegal + (a.last + b.first not in _LEGAL)
    return Transfer(cost, _ranked(ways), edits, a.first, b.last, illegal)


def _flat(rope: object) -> str:
    parts, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            waiting += [part[1], part[0]]
    return "".join(parts)


class Repairer:
    """Repairs sequences of turns by a grammar: one transfer for each rule, made once and used by all of them."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self.transfers = {symbol: turn_transfer(symbol) for symbol in COMPLETE + UNFINISHED_TURN + UNWANTED}
        for pair, symbol in rules:  # bottom-up: a rule only names earlier ones
            self.transfers[symbol] = joined(self.transfers[pair[0]], self.transfers[pair[1]])
        self.known: dict[str, tuple[int, int, str]] = {}

    def repair(self, sequence: str) -> tuple[int, int, str]:
        """Illegal neighbours, cost of the cheapest edits, and these edits: ASCII-least of all that cost as little."""
        if sequence in self.known:
            return self.known[sequence]
        short = sequence
        for pair, symbol in self.rules:
            short = short.replace(pair, symbol)
        whole = self.transfers[short[0]]
        for symbol in short[1:]:
            whole = joined(whole, self.transfers[symbol])
        ends = {_EMPTY: "", _ASSISTANT: "", _USER: "I", _SYSTEM: "II"}
        cost, _, end = min(
            (whole.cost[_EMPTY][e] + INSERT * len(tail), whole.order[_EMPTY][e], e)
            for e, tail in ends.items() if whole.cost[_EMPTY][e] is not None
        )
        found = whole.illegal, cost, _flat(whole.edits[_EMPTY][end]) + ends[end]
        if len(sequence) <= SHORT and len(self.known) < REMEMBERED:
            self.known[sequence] = found
        return found


def with_roles(sequence: str, edits: str) -> list[str]:
    """The edits of every turn, with the role that an edit gives: u or a for an inserted turn, U or A for a new role.

    Insertions stand before the turn that follows them; those at the end stand behind the last turn.
    """
    symbols, now, found, waiting = iter(sequence), _EMPTY, [], ""
    for edit in edits:
        if edit == "I":
            now = _NEXT[now]
            waiting += "ua"[now == _ASSISTANT]
            continue
        symbol = next(symbols)
        if edit == "R":
            now = _NEXT[now]
            edit = "UA"[now == _ASSISTANT]
        elif edit == "K":
            now = _KEPT[symbol.lower()][now]
        found.append(waiting + edit)
        waiting = ""
    found[-1] += waiting
    return found


def grammar(pieces: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair rules ``(pair, symbol)`` for the turn sequences of ``pieces(sequence)``, in the order to apply them.

    Every round counts the neighbouring symbols of all sequences and names the most frequent pairs, as long as
    these share no symbol.  Equal sequences are counted once.  Only counts of pairs reach the Spark driver, at most the
    square of the number of symbols.
    """
    steps = Steps(pieces.sparkSession)
    sequences = steps.written(pieces.groupBy("sequence").agg(F.count("*").alias("n")), "sequences")
    rules: list[tuple[str, str]] = []
    text = F.col("sequence")
    while len(rules) < MOST_RULES:
        now = sequences.select("n", text.alias("s")).where("length(s) > 1")
        pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("s") - 1), lambda i: F.substring("s", i, F.lit(2))))
        counts = now.select("n", pair.alias("pair")).groupBy("pair").agg(F.sum("n").alias("n")).collect()
        counts.sort(key=lambda r: (-r.n, r.pair))
        used: set[str] = set()
        saved, fresh = 0, []
        for r in counts:
            if r.n > 1 and not used & set(r.pair) and len(rules) + len(fresh) < MOST_RULES:
                used |= set(r.pair)
                saved += r.n
                fresh.append((r.pair, chr(0x4E00 + len(rules) + len(fresh))))
        if saved <= LEAST_SAVING * sum(r.n for r in counts):
            break
        for found, symbol in fresh:
            text = F.replace(text, F.lit(found), F.lit(symbol))
        rules += fresh
    steps.remove("sequences")
    return rules


class Repair(NamedTuple):
    """``turns``: conv_id, place, part, turn, role, text of the repaired conversations, in the order of place and part.
    ``conversations``: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit of every conversation."""

    turns: DataFrame
    conversations: DataFrame


def _ordered(rows: DataFrame, steps: Steps) -> DataFrame:
    """All turns with their ``place``, a number that grows along each conversation.

    The table is sorted as a whole, so turns of a long conversation are spread over many tasks.
    """
    turns = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    start = F.substring("text", 1, 100)  # keeps the sampled sort keys short
    dealt = turns.repartitionByRange("conv_id", "turn", "role", start)
    ordered = dealt.sortWithinPartitions("conv_id", "turn", "role", "text")
    return steps.written(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def _marked(turns: DataFrame, steps: Steps) -> DataFrame:
    """``conv_id, place, turn, fault, symbol`` of every turn, without its text."""
    trimmed = F.rtrim("text", F.lit(WHITE))
    seen = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    checked = turns.select(
        "conv_id", "place", "turn", seen.alias("content"), (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("cut"), F.substring("role", 1, 1).alias("kind"),
    )
    # Joined on the place, not on the content, of which a conversation may have any number of copies.
    firsts = checked.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated").otherwise("")
    )
    kind = F.when(F.col("kind").isin("s", "u", "a"), F.col("kind")).otherwise("x")
    symbol = F.when(F.col("fault") == "truncated", F.upper(kind)).when(F.col("fault") == "", kind).otherwise(
        F.translate(kind, KINDS, UNWANTED)
    )
    marked = checked.join(firsts, "place", "left").withColumn("fault", fault).withColumn("symbol", symbol)
    return steps.written(marked.select("conv_id", "place", "turn", "fault", "symbol"), "marks")


def _edits(pieces: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``conv_id, illegal, cost, audit`` and the edits of every turn by piece.

    The turns of a conversation meet in one row, as one character each, as they do in its audit.
    """
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "sequence"))).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer = Repairer(rules)
        for batch in batches:
            rows = []
            for sequences in batch.column(1).to_pylist():
                sequence = "".join(sequences)
                illegal, cost, audit = repairer.repair(sequence)
                edits, done, by_piece = with_roles(sequence, audit), 0, []
                for piece in sequences:
                    by_piece.append(",".join(edits[done : done + len(piece)]))
                    done += len(piece)
                rows.append((illegal, cost, audit, by_piece))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(2)], names)

    names = ["conv_id", "illegal", "cost", "audit", "edits", "starts"]
    id_type = pieces.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, illegal bigint, cost bigint, audit string, edits array<string>, starts array<bigint>"
    return whole.select("conv_id", "pieces.sequence", F.col("pieces.start").alias("starts")).mapInArrow(run, schema)


def repair(rows: DataFrame) -> Repair:
    """Find the faults of conversations ``conv_id, turn, role, text`` and repair them by the cheapest edits.

    Turns are ordered by ``turn`` (null first), then role and text.  The first fault of a turn counts: ``blank``, a
    ``duplicate`` of an earlier turn of the conversation, or ``truncated``, if it doesn't end with ``.``, ``!`` or ``?``.
    ``gaps`` counts turn numbers that are missing between the smallest and the largest; ``illegal`` counts neighbours
    that may not follow each other.  Roles count by their first letter.

    ``audit`` lists the edits in order: K keeps a turn, R gives it the role user or assistant, D deletes it (blank and
    duplicate turns always), I inserts a turn without text.  A null role or text counts as empty, rows with a null
    ``conv_id`` are one conversation, and a table without rows gives no conversations.
    """
    steps = Steps(rows.sparkSession)
    turns = _ordered(rows, steps)
    marks = _marked(turns, steps)
    pieces = marks.groupBy("conv_id", F.floor(F.col("place") / PIECE_TURNS).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", "symbol"))).alias("turns")
    ).select("conv_id", F.col("turns")[0]["place"].alias("start"), F.array_join("turns.symbol", "").alias("sequence"))
    pieces = steps.written(pieces, "pieces")
    repaired = steps.written(_edits(pieces, grammar(pieces)), "repairs")

    faults = marks.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
    ).withColumnRenamed("conv_id", "faulty")
    conversations = repaired.join(faults, F.col("conv_id").eqNullSafe(F.col("faulty"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    by_piece = repaired.select(F.explode(F.arrays_zip("starts", "edits")).alias("p")).select("p.starts", "p.edits")
    by_turn = by_piece.select("starts", F.posexplode(F.split("edits", ",")).alias("i", "edits"))
    edits = by_turn.select((F.col("starts") + F.col("i")).alias("place"), "edits").where("edits != 'D'")
    made = turns.join(edits, "place").select("*", F.posexplode(F.split("edits", "")).alias("part", "edit")).where("edit not in ('D', '')")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    inserted = F.col("edit").isin("u", "a")
    return Repair(
        made.select(
            "conv_id", "place", "part", F.when(~inserted, F.col("turn")).alias("turn"), role.alias("role"),
            F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        ),
        conversations,
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's transcript: ``role:text`` of all turns, joined by line breaks.

    Turns stream through their task in order, so a conversation of any length needs little memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if digest is None or conv_id != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield result(done)
        yield result([] if digest is None else [(now, digest.hexdigest())])

    def result(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    lines = ordered.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(run, f"conv_id {id_type}, sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost and audit of every conversation, with the digest of its repaired transcript.

    ``conversations`` may name further ones by ``conv_id``; without turns they have zeros, an empty audit and
    the digest of an empty transcript.
    """
    found = repair(rows)
    parts = found.conversations.unionByName(
        transcript_digests(found.turns).withColumnRenamed("sha256", "repaired_sha256"), allowMissingColumns=True
    )
    if conversations is not None:
        parts = parts.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return parts.groupBy("conv_id").agg(
        *(F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts),
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
