"""People behind keys: keys that occur with the same accounts belong to one person.

Keys and accounts form a graph with an edge for every pair seen together; a person is one of its
connected components.  Only distinct pairs enter it, and an account shared by most keys costs one row
per key: every key of an account is linked to the account's smallest key, never to every other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.session import WorkTables


def _towards_smallest(links: DataFrame, tables: WorkTables, both_ways: bool) -> DataFrame:
    """Relink the neighbours of every node to the smallest node among them and itself.

    ``links(a, b)`` has ``a > b``.  With ``both_ways`` a node passes on its larger neighbours, otherwise
    itself and its smaller ones.  Alternating the two turns every component into a star around its
    smallest node in a number of rounds that grows with the logarithm of its size.  The files of
    ``links`` are removed.
    """
    ends = links
    if both_ways:
        ends = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = tables.write(ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    joined = ends.join(smallest, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            smallest.select("a", F.col("m").alias("b"))
        )
    relinked = tables.write(moved.where("a > b").distinct())
    tables.remove(links, smallest)
    return relinked


def connected(links: DataFrame, tables: WorkTables) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)`` but the roots, the smallest nodes of their components.

    Repeated links, links in both directions and links from a node to itself are harmless.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = tables.write(ordered.where("a > b").distinct()), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = _towards_smallest(links, tables, both_ways=True)
        links, seen = _towards_smallest(links, tables, both_ways=False), now


def person_map(df: DataFrame, key: str, account: str) -> DataFrame:
    """``key, person, person_keys, person_accounts``: one row per distinct key except null and ``''``.

    Keys seen with one account, directly or through further keys and accounts, are one person, named
    by the smallest of the keys (by UTF-8 bytes).  Rows without a key or account link nothing; a key never
    seen with an account is a person without accounts.
    """
    tables = WorkTables(df.sparkSession, "people")
    pairs = tables.write(
        df.where(F.col(key) != "").select(F.col(key).alias("node"), F.col(account).alias("account")).distinct()
    )
    linked = pairs.where("account is not null")
    accounts = tables.write(linked.groupBy("account").agg(F.min("node").alias("first")))
    links = linked.join(accounts, "account").select(F.col("node").alias("a"), F.col("first").alias("b"))
    roots = connected(links, tables)

    keys = tables.write(
        pairs.select("node").distinct().join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("person"))
    )
    owners = accounts.join(roots, F.col("first") == F.col("node"), "left").select(F.coalesce("root", "first").alias("person"))
    members = keys.select("person", F.lit(1).alias("k"), F.lit(0).alias("a")).unionAll(
        owners.select("person", F.lit(0).alias("k"), F.lit(1).alias("a"))
    )
    people = tables.write(
        members.groupBy("person").agg(F.sum("k").alias("person_keys"), F.sum("a").alias("person_accounts"))
    )
    return keys.join(people, "person").select(F.col("node").alias(key), "person", "person_keys", "person_accounts")
