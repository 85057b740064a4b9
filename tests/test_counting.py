"""Every counting method against the exact count of the same rows."""

import pytest

from keycount.operators import counting
from keycount.plans import activity, requests
from keycount.sources.generate import gen_dataset, parse_requests
from keycount.sources.tables import read_table

# Three standard errors of each estimate: 1.6 % at precision 12, 0.8 % at precision 14 and for classic registers, 5 % for approx.
BOUNDS = {"observed": 0.05, "sketch": 0.025, "classic": 0.025, "approx": 0.15, "exact": 0, "frequencies": 0}


def close(estimate, exact, method):
    return abs(estimate - exact) <= max(BOUNDS[method] * exact, 2 if BOUNDS[method] else 0)


@pytest.mark.parametrize("technique", counting.TECHNIQUES)
def test_each_technique_counts_the_activity_log(spark, sf001, technique):
    rows = activity.activity(spark, sf001)
    users = rows.select("user_key").distinct().count()  # null is a key for the exact techniques only
    found = activity.count_uniques_activity(spark, sf001, technique).collect()
    assert len(found) == 1 and found[0].technique == technique
    assert close(found[0].result, users if BOUNDS[technique] == 0 else users - 1, technique)


def test_report_shows_the_truth_beside_each_estimate(spark, sf001):
    users = activity.activity(spark, sf001).groupBy("tenant").agg({"user_key": "count"}).count()
    by_tenant = activity.method_comparison_by_tenant(spark, sf001).collect()
    overall = activity.accuracy_report(spark, sf001).collect()
    assert len(by_tenant) == 4 * users and {r.method for r in overall} == {"exact", "approx", "sketch", "classic"}
    exact = {r[0]: r[1] for r in activity.activity(spark, sf001).selectExpr("tenant", "user_key").dropna().distinct().groupBy("tenant").count().collect()}
    total = activity.count_distinct_exact(spark, sf001).first()[0]
    for r in [*by_tenant, *overall]:
        assert r.exact == (exact[r.tenant] if "tenant" in r else total)
        assert close(r.estimate, r.exact, r.method)
        assert r.rel_error == pytest.approx((r.estimate - r.exact) / r.exact)


def test_requests_are_counted_by_the_technique_they_ask_for(spark, sf0001):
    found = {r.request_id: r for r in requests.count_uniques_requests(spark, sf0001).collect()}
    asked = parse_requests(read_table(spark, sf0001, "count_requests"))
    assert len(found) == asked.count() and {r.status for r in found.values()} == {"ok", "rejected"}
    valid = asked.where("kind is not null and n_rows is not null and n_cols is not null").select(
        "request_id", "category", "rows", "cols", "technique", "flag", "salt"
    )
    truth = dict(gen_dataset(valid).select("request_id", "value").distinct().groupBy("request_id").count().collect())
    counted = [r for r in found.values() if r.status == "ok"]
    assert {r.method for r in counted} >= {"observed", "sketch", "approx"}
    assert all(close(r.result, truth.get(r.request_id, 0), r.method) for r in counted)
    assert all(r.result is None and r.method is None for r in found.values() if r.status == "rejected")
