import random
from collections import Counter

import pytest

from keycount.llm import substrings


def cut_by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    results = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone |= set(range(i, i + length))
        edges = sum((i in gone) and (i - 1 not in gone) for i in range(len(d)))
        results.append((bytes(b for i, b in enumerate(d) if i not in gone), edges))
    return results


def made_up_texts(rng):
    """Prose with copied passages, near copies, periodic stretches and multi-byte characters."""
    prose = lambda n: "".join(rng.choices(["the ", "é", "an", "or\n", "s ", "字", "q", "x. "], k=n))
    passages = [prose(n) for n in (60, 100, 101, 150, 300)]
    texts = [None, "", "short", "ab" * 300, "a" * 199, "a" * 200, "a" * 201, "b" * 200, prose(900)]
    for _ in range(50):
        texts.append("".join(rng.choice([prose(rng.randint(0, 150)), rng.choice(passages)]) for _ in range(4)))
    copy = list(texts[8])
    for _ in range(6):
        copy[rng.randrange(len(copy))] = "Z"
        texts.append("".join(copy))
    return [*texts, texts[8]]


@pytest.mark.parametrize("core_rows,block", [(10_000, 1 << 20), (3, 256)])
def test_matches_brute_force(documents, monkeypatch, core_rows, block):
    monkeypatch.setattr(substrings, "CORE_ROWS", core_rows)
    monkeypatch.setattr(substrings, "BLOCK", block)
    texts = made_up_texts(random.Random(13))
    found = {r.doc_id: r for r in substrings.without_repeated_strings(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, (kept, runs) in enumerate(cut_by_brute_force(texts, 200)):
        assert bytes(found[i].kept) == kept, i
        assert len(found[i].removed) == runs


def test_intervals_find_all_repeats():
    rng = random.Random(14)
    for length in (1, 2, 5, 16):
        strings = ["".join(rng.choices("ab", k=rng.randint(0, 60))).encode() for _ in range(6)] + [b"\x00\xff" * 9, b""]
        times = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
        for s, repeated in zip(strings, substrings.repeated_starts(strings, length), strict=True):
            assert repeated.tolist() == [times[s[i : i + length]] > 1 for i in range(len(s) - length + 1)]


def test_empty_table(documents):
    assert substrings.without_repeated_strings(documents(["x"]).limit(0)).collect() == []
