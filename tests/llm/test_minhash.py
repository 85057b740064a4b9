import random

import numpy as np
import pytest

from keycount.llm import minhash


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def by_brute_force(texts, width, percent=80):
    """Size of the set and smallest reachable id of every text, comparing all pairs."""
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def some_texts(seed, groups=25):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "À B", "İ"]
    texts = [None, "", " \n", "one", "ONE", "one two", "one\ttwo one two", "two one"]
    for _ in range(groups):
        base = [rng.choice(words) for _ in range(rng.choice([2, 5, 9, 30, 120, 400]))]
        for changes in (0, 0, 1, 2, 3, len(base) // 12, len(base) // 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rng.shuffle(texts)
    return texts


def found(df, **options):
    return sorted(map(tuple, minhash.near_duplicates(df, **options).collect()))


@pytest.mark.parametrize("width", [2, 5])
def test_matches_brute_force(documents, width):
    texts = some_texts(width)
    assert found(documents(texts), shingle_words=width) == by_brute_force(texts, width)


def test_long_lists_and_large_groups_are_split(documents, monkeypatch):
    monkeypatch.setattr(minhash, "LIST_ROWS", 3)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 300)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = some_texts(9, 8)
    for _ in range(70):  # a large group of texts that differ from each other, some too much
        texts.append(" ".join(f"x{rng.random()}" if rng.random() < 0.05 else w for w in base))
    assert found(documents(texts), shingle_words=2) == by_brute_force(texts, 2)


def test_confirmed_links_connect_the_same_groups():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 40, rng.integers(20, 60))).astype(np.uint64) for _ in range(60)]
    group = list(range(60))
    for i, j in minhash.similar_sets(sets, 70):
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
        assert 100 * len(np.intersect1d(sets[i], sets[j])) >= 70 * len(np.union1d(sets[i], sets[j]))
    for i in range(60):
        for j in range(i):
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 70 * len(np.union1d(sets[i], sets[j])):
                assert group[i] == group[j]


def test_null_and_repeated_ids_and_no_rows(documents):
    text = "a b c d e f g h"
    rows = found(documents([text, text, text + " i", "other words", None], ids=[7, 7, 9, 7, 4]), shingle_words=2)
    assert rows == [(4, 0, 4), (7, 1, 7), (7, 7, 7), (7, 7, 7), (9, 8, 7)]
    rows = minhash.near_duplicates(documents([text, text + " i"], ids=[None, 3]), shingle_words=2).collect()
    assert sorted(map(tuple, rows), key=str) == [(3, 8, 3), (None, 7, 3)]
    assert found(documents(["x"]).limit(0)) == []
