"""Answers from stored summaries against exact counts of the rows behind them."""

from collections import Counter, defaultdict

import pytest

from keycount.operators import summaries
from keycount.plans import summaries as jobs
from keycount.sources.tables import activity


@pytest.fixture(scope="module")
def log(spark, sf001):
    """Tenant, user, day, Monday and channel of every row."""
    rows = activity(spark, sf001).selectExpr(
        "tenant", "user_key", "to_date(event_time) d", "date_trunc('week', event_time)::date w", "lower(trim(BOTH ' \t\r\n' FROM channel)) c"
    )
    return [tuple(r) for r in rows.collect()]


def test_weekly_users_by_channel(spark, sf001, log):
    users = defaultdict(set)
    for tenant, user, _, week, channel in log:
        users[tenant, channel, week] |= {user} - {None}
    found = {tuple(r)[:3]: r.distinct_estimate for r in jobs.users_weekly_by_channel(spark, sf001).collect()}
    assert found.keys() == users.keys()
    assert all(abs(found[g] - len(users[g])) <= max(2, 0.04 * len(users[g])) for g in users)


def test_weekly_overlap(spark, sf001, log):
    users = defaultdict(lambda: defaultdict(set))
    for tenant, user, _, week, _ in log:
        users[week][tenant] |= {user} - {None}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.tenant_overlap_weekly(spark, sf001).collect()}
    expected = {(w, a, b): (x & y, x - y, y - x) for w, t in users.items() for a, x in t.items() for b, y in t.items() if a < b}
    assert found.keys() == expected.keys()
    for pair, sets in expected.items():
        bound = max(2, 0.05 * len(set.union(*sets)))
        assert all(n >= 0 and abs(n - len(s)) <= bound for n, s in zip(found[pair], sets, strict=True))


def test_overlap_of_large_and_keyless_groups(spark):
    df = spark.range(120_000).selectExpr("explode(array('a', 'b')) g", "id").where("g = 'a' or id >= 40000").selectExpr(
        "g", "if(g = 'b', id + 20000, id)::string k"
    ).unionByName(spark.createDataFrame([("c", None), ("d", "")], "g string, k string"))
    found = {(r.g_a, r.g_b): r for r in summaries.overlap_from_sketches(summaries.theta_sketches(df, "k", ["g"]), "g").collect()}
    large = found["a", "b"]
    for estimate, exact in ((large.shared_users, 60_000), (large.only_a, 60_000), (large.only_b, 20_000)):
        assert abs(estimate - exact) <= 0.03 * 140_000
    assert tuple(found["c", "d"])[2:] == (0, 0, 1) and len(found) == 6


def test_frequency_quantiles(spark, sf001, log):
    by_tenant = defaultdict(list)
    for (tenant, _), n in Counter(r[:2] for r in log).items():
        by_tenant[tenant].append(n)
        by_tenant[None].append(n)
    found = jobs.key_frequency_quantiles(spark, sf001).collect()
    assert {(r.tenant, r.percentile) for r in found} == {(t, p) for t in by_tenant for p in jobs.PERCENTILES}
    for r in found:
        all_of = by_tenant[r.tenant]
        assert r.keys == len(all_of) and r.frequency in all_of
        assert sum(n <= r.frequency for n in all_of) >= (r.percentile - 3) / 100 * len(all_of)
        assert sum(n < r.frequency for n in all_of) <= (r.percentile + 3) / 100 * len(all_of)
        if r.percentile in (0, 100):
            assert r.frequency == (max if r.percentile else min)(all_of)
    empty = summaries.frequency_sketches(activity(spark, sf001).limit(0), "user_key", "tenant")
    assert summaries.frequency_quantiles(empty, "tenant", [50]).collect() == []


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_frequent_users(spark, sf001, log, share):
    rows, exact = Counter(r[0] for r in log), Counter(r[:2] for r in log)
    found = {tuple(r)[:2]: r for r in jobs.frequent_users(spark, sf001, share).collect()}
    for (tenant, user), n in exact.items():
        if n >= share * rows[tenant]:
            assert (tenant, user) in found
        if n < share / 2 * rows[tenant]:
            assert (tenant, user) not in found
    for (tenant, user), r in found.items():
        assert r.tenant_rows == rows[tenant]
        assert 0 <= exact[tenant, user] - r.rows_estimate <= share / 4 * rows[tenant]


def test_a_key_spread_thinly_over_many_days_is_listed(spark):
    days = spark.range(40).selectExpr("'t' t", "id d", "explode(sequence(1, 100)) i").selectExpr("t", "d", "if(i <= 2, null, d * 100 + i)::string k")
    stored = summaries.frequent_key_summaries(days, "k", ["t", "d"], 0.015)
    assert stored.selectExpr("max(size(frequent))").first()[0] <= 1 / 0.015
    assert [tuple(r) for r in summaries.frequent_keys(stored, "k", "t", 0.02, 0.015).collect()] == [("t", None, 80, 4000)]
