import random

from keycount.operators.people import person_map
from tests.conftest import rows

SCHEMA = "user_key string, account_id bigint"


def by_union_find(pairs):
    """Expected rows from a union-find over keys and accounts."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key, account in pairs:
        if key:
            root(("key", key))
            if account is not None:
                parent[root(("key", key))] = root(("account", account))
    people = {}
    for kind, name in list(parent):
        people.setdefault(root((kind, name)), {"key": [], "account": []})[kind].append(name)
    return sorted(
        (key, min(p["key"], key=str.encode), len(p["key"]), len(p["account"])) for p in people.values() for key in p["key"]
    )


def found(spark, pairs, parts=5):
    return sorted(map(tuple, person_map(spark.createDataFrame(pairs, SCHEMA).repartition(parts), "user_key", "account_id").collect()))


def test_random_graphs_match_union_find(spark):
    rng = random.Random(11)
    for keys, accounts, edges in ((60, 60, 50), (80, 40, 90)):
        names = [rng.choice(["u", "U", " u", "é", "𝒰", "￿"]) + str(i) for i in range(keys)]
        pairs = [(rng.choice(names), rng.choice([None, *range(accounts)])) for _ in range(edges)]
        pairs += [(None, 1), ("", 1), ("", 2), (None, None), *pairs[:9]]
        assert found(spark, pairs) == by_union_find(pairs)


def test_long_chain_and_an_account_shared_by_most_keys(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    chain = [(f"c{order[i]:03}", i + d) for i in range(300) for d in (0, 1)]
    shared = [(f"s{i}", 9_000) for i in range(2_000)] + [("alone", None)]
    assert found(spark, chain + shared) == by_union_find(chain + shared)


def test_row_order_and_repeats_change_nothing(spark):
    pairs = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", None)]
    assert found(spark, pairs * 3, parts=2) == found(spark, pairs[::-1], parts=1)


def test_an_added_row_joins_people_and_splits_none(spark):
    pairs = [("a", 1), ("b", 2), ("c", 3)]
    assert [r[1] for r in found(spark, pairs)] == ["a", "b", "c"]
    assert [r[1] for r in found(spark, [*pairs, ("c", 1)])] == ["a", "b", "a"]


def test_no_links_and_no_rows(spark):
    assert found(spark, [("b", None), ("", 5), (None, 5)]) == [("b", "b", 1, 0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert rows(person_map(empty, "user_key", "account_id")) == []
