import random

import xxhash

from keycount.llm import simhash
from keycount.llm.components import connected_components


def fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(prints, distance):
    """Smallest reachable id per id, comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= distance:
                    group[i] = group[j]
                    changed = True
    return group


def test_matches_brute_force(spark, documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÀB", "x y"]
    texts = [None, "", "  \n", "one", "One", "one two", "one\ttwo", "a b c", "İ ß ẞ"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(3, 400))]
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == groups_by_brute_force(prints, 3)


def _links(spark, values, distance):
    prints = spark.createDataFrame([(v - 2**64 * (v >> 63),) for v in values], "fingerprint bigint")
    rows = simhash.link_fingerprints(prints, distance).collect()
    found = [frozenset((r.a % 2**64, r.b % 2**64)) for r in rows]
    assert len(found) == len(set(found))
    return set(found)


def test_links_lose_nothing(spark, monkeypatch):
    rng = random.Random(5)
    values = {0, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
            values.add(value)
    for distance in (1, 3, 5):
        expected = {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance}
        assert _links(spark, values, distance) == expected
    expected = {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 2)  # nearly every bucket is split
    assert _links(spark, values, 3) == expected


def test_fingerprints_that_share_half_of_their_bits_fall_into_small_parts(spark, monkeypatch):
    rng = random.Random(9)
    values = {0x1234ABCD << 32 | rng.getrandbits(32) for _ in range(3000)}
    planted = {v ^ 0b10000000010000000000000001 for v in list(values)[:50]}
    parts = []
    monkeypatch.setattr(simhash, "_near", lambda indexed, *_, real=simhash._near: parts.append(indexed) or real(indexed, *_))
    found = _links(spark, values | planted, 3)
    ordered = sorted(values | planted)
    assert found == {frozenset((a, b)) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if (a ^ b).bit_count() <= 3}
    assert parts[0].groupBy("key", "part").count().agg({"count": "max"}).first()[0] < 100


def test_index_rows_are_not_gathered_for_a_broadcast(spark):
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in (1, 3, 2**40 - 1)], "fingerprint bigint"))
    assert [tuple(r) for r in links.collect()] == [(1, 3)]
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(30)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, 2), (3, 2)], "a bigint, b bigint")
    got = sorted(map(tuple, connected_components(links).collect()))
    assert got == sorted([(i, 0) for i in range(41)] + [(100 + i, 100) for i in range(30)])
    assert connected_components(links.limit(0)).count() == 0


def test_empty_table(documents):
    assert simhash.near_duplicates(documents(["x"]).limit(0)).collect() == []
