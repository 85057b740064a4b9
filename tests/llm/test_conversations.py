import hashlib
import itertools
import random
import re

import pytest

from keycount.llm import conversations as c

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, edits bigint"


def cheapest_by_trying_all(sequence):
    """Cost and audit of the best of all edits with up to two insertions at each place."""
    inserts = [i for n in range(3) for i in itertools.product("ua", repeat=n)]
    per_turn = []
    for symbol in sequence:
        kind, edits = symbol.lower(), [(3, "D", "")]
        if symbol not in c.UNWANTED:
            extra = symbol.isupper()
            edits += [(extra, "K", kind), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        per_turn.append([(2 * len(i) + cost, "I" * len(i) + e, "".join(i) + role) for i in inserts for cost, e, role in edits])
    per_turn.append([(2 * len(i), "I" * len(i), "".join(i)) for i in inserts])
    valid = re.compile("(s?(ua)+)?")
    return min(
        (sum(p[0] for p in parts), "".join(p[1] for p in parts))
        for parts in itertools.product(*per_turn) if valid.fullmatch("".join(p[2] for p in parts))
    )


def cheapest_turn_by_turn(sequence):
    """The same for long sequences, one turn after the other."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}
    for symbol in [*sequence, None]:
        for _ in range(2):
            for last, (cost, audit) in list(best.items()):
                new = follows[last][-1]
                best[new] = min(best.get(new, (10**9, "")), (cost + 2, audit + "I"))
        if symbol is None:
            break
        fresh = {}
        for last, (cost, audit) in best.items():
            ways = [(last, 3, "D")]
            if symbol not in c.UNWANTED:
                ways.append((follows[last][-1], 2 + symbol.isupper(), "R"))
                if symbol.lower() in follows[last]:
                    ways.append((symbol.lower(), int(symbol.isupper()), "K"))
            for new, more, edit in ways:
                fresh[new] = min(fresh.get(new, (10**9, "")), (cost + more, audit + edit))
        best = fresh
    return min(best[e] for e in ("", "a") if e in best)


def test_edits_are_the_cheapest_and_least():
    repairer, rng = c.Repairer([]), random.Random(1)
    for sequence in ["s", "x", "0", "su", "as", "uu", *("".join(rng.choices("suaxSUAX12", k=rng.choice([2, 3]))) for _ in range(12))]:
        assert repairer.repair(sequence)[1:] == cheapest_by_trying_all(sequence) == cheapest_turn_by_turn(sequence), sequence


def test_a_grammar_changes_no_result():
    rules = [("ua", "一"), ("一一", "丁"), ("su", "丂"), ("丁丁", "七"), ("aa", "丄"), ("0U", "丅")]
    repairer, rng = c.Repairer(rules), random.Random(2)
    for _ in range(150):
        sequence = "".join(rng.choice(["ua", "ua", "uaua", *"suaxSUAX0123"]) for _ in range(rng.randrange(1, 60)))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(sequence.lower().translate(str.maketrans("0123", "suax"))))
        found = repairer.repair(sequence)
        assert found == (illegal, *cheapest_turn_by_turn(sequence))
    long = repairer.repair("s" + "ua" * 50_000 + "u")
    assert long == (0, 2, "K" * 100_002 + "I")


def by_definition(rows):
    """The report, from the turns of one conversation."""
    rows = sorted(((t is not None, t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0], r[1] or 0, r[2], r[3].encode()))
    turns, symbols, seen, faults = [r[1] for r in rows if r[0]], "", set(), []
    for _, _, role, text in rows:
        trimmed = text.rstrip(c.WHITE)
        fault = "blank" if not trimmed else "duplicate" if (role, text) in seen else "truncated" if trimmed[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        kind = "suax".index(role[:1]) if role[:1] in ("s", "u", "a") else 3
        symbols += {"": c.COMPLETE, "truncated": c.UNFINISHED_TURN}.get(fault, c.UNWANTED)[kind]
    kinds = symbols.lower().translate(str.maketrans("0123", "suax"))
    cost, audit = cheapest_turn_by_turn(symbols)
    lines, last, left = [], "", iter(rows)
    for edit in audit:
        row = None if edit == "I" else next(left)
        if edit == "D":
            continue
        new = "assistant" if last == "u" else "user"
        role, text = (new, "") if edit == "I" else (new, row[3]) if edit == "R" else row[2:]
        lines.append(f"{role}:{text}")
        last = role[0]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(kinds)), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


# Made-up chat turns, many of them faulty on purpose.
TEXTS = [None, "", " \n", "Hi.", "Hi. ", "Why?", "no end", "é!", "end.\n\t", "。", "a\nb."]
ROLES = [None, "", "system", "user", "user", "assistant", "assistant", "tool", "User"]


@pytest.mark.parametrize("piece", [1024, 2])
def test_report_matches_its_definition(spark, monkeypatch, piece):
    monkeypatch.setattr(c, "PIECE_TURNS", piece)
    rng, data = random.Random(piece), {}
    for conv_id in [None, *range(60)]:
        data[conv_id] = [(rng.choice([None, *range(9)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 9))]
    data[5] = [(i, ("user", "assistant")[i % 2], f"turn {i}.") for i in range(300)]  # a long one
    data[6] = [(4, "user", "Again.")] * 40
    rows = [(conv_id, *turn, "x", 1) for conv_id, turns in data.items() for turn in turns]
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    more = spark.createDataFrame([(None,), (3,), (777,)], "conv_id bigint")
    found = {r[0]: tuple(r)[1:] for r in c.repair_report(df, more).collect()}
    assert found.pop(777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {conv_id: by_definition(turns) for conv_id, turns in data.items()}


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert c.repair_report(nothing).collect() == []
    assert c.repair_report(nothing, spark.range(1).selectExpr("id as conv_id")).count() == 1


def test_grammar_names_frequent_pairs(spark):
    pieces = spark.createDataFrame([("uauaua",)] * 5 + [("suaua",), ("x",)], "sequence string")
    rules = c.grammar(pieces)
    assert rules[0][0] in ("ua", "au") and len({symbol for _, symbol in rules}) == len(rules)
