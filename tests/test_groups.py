"""Retention cohorts and group overlap against their definitions, on small generated logs."""

import datetime as dt
import random

from keycount.operators.cohorts import weekly_retention
from keycount.operators.overlap import group_overlap
from tests.conftest import rows

UTC = dt.timezone.utc
SCHEMA = "tenant string, user_key string, event_time timestamp"


def log(seed, size=300):
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)  # a Sunday
    return [
        (rng.choice("abcd"), rng.choice([None, "", "u", "U", *map(str, range(30))]),
         start + dt.timedelta(hours=rng.choice([rng.randrange(200), 1200 + rng.randrange(300)])))
        for _ in range(size)
    ]


def monday(time):
    return time.date() - dt.timedelta(days=time.weekday())


def test_retention_matches_its_definition(spark):
    data = log(1)
    # The last row of the table has no user, but its week still ends the grid.
    data += [("e", None, dt.datetime(2026, 6, 1, tzinfo=UTC)), ("f", "x", dt.datetime(2026, 3, 1, 23, 59, 59, tzinfo=UTC))]
    weeks = {}
    for tenant, user, time in data:
        if user is not None:
            weeks.setdefault((tenant, user), set()).add(monday(time))
    last, expected = monday(max(time for _, _, time in data)), []
    for tenant, cohort in {(tenant, min(w)) for (tenant, _), w in weeks.items()}:
        users = [w for (t, _), w in weeks.items() if t == tenant and min(w) == cohort]
        for later in range((last - cohort).days // 7 + 1):
            active = sum(cohort + dt.timedelta(weeks=later) in w for w in users)
            expected.append((tenant, cohort, later, len(users), active, active / len(users)))
    df = spark.createDataFrame(data * 2, SCHEMA).repartition(4)
    found = [tuple(r) for r in weekly_retention(df, "user_key", "event_time", ["tenant"]).collect()]
    assert sorted(found) == sorted(expected)
    assert all(r[5] == 1 for r in found if r[2] == 0)
    assert any(r[4] == 0 for r in found)


def test_retention_of_the_whole_table_and_of_nothing(spark):
    df = spark.createDataFrame(log(2), SCHEMA)
    found = weekly_retention(df, "user_key", "event_time").where("weeks_later = 0").collect()
    assert sum(r.cohort_users for r in found) == df.select("user_key").dropna().distinct().count()
    assert rows(weekly_retention(df.limit(0), "user_key", "event_time", ["tenant"])) == []


def test_overlap_matches_sets(spark):
    data = log(3, 60) + [("nobody", None, None), ("noone", None, None), (None, "u", None), ("é", "u", None)]
    users = {t: {u for g, u, _ in data if g == t and u is not None} for t, _, _ in data if t is not None}
    expected = []
    for a in users:
        for b in users:
            if a.encode() < b.encode():
                shared, total = len(users[a] & users[b]), len(users[a] | users[b])
                expected.append((a, b, shared, total, shared / total if total else None))
    df = spark.createDataFrame(data * 2, SCHEMA).repartition(4)
    found = [tuple(r) for r in group_overlap(df, "user_key", "tenant").collect()]
    assert sorted(found) == sorted(expected)
    assert len(found) == len(users) * (len(users) - 1) // 2
    assert group_overlap(df.limit(0), "user_key", "tenant").count() == 0
