"""Plan shapes that matter at scale: pruned scans, partial aggregation, separate distinct counts."""

from keycount.plans import activity, stores
from keycount.sources.tables import activity as activity_table


def executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_key_column(spark, sf0001):
    plan = activity.count_distinct_exact(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_key:string>" in plan or "struct<user_key:string>" in plan
    assert "detail" not in plan


def test_frequencies_aggregate_before_the_shuffle(spark, sf0001):
    plan = executed(activity.key_frequencies(spark, sf0001))
    assert "partial_count" in plan or "partial_sum" in plan


def test_sketches_never_share_an_aggregate_with_a_distinct_count(spark, sf0001):
    for job in (activity.event_type_user_summary, activity.accuracy_report, activity.sketch_precision_sweep):
        plan = executed(job(spark, sf0001))
        assert "hll_sketch_agg" in plan
        for line in plan.splitlines():
            assert not ("hll_sketch_agg" in line and "count(distinct" in line), line


def test_batch_filter_reaches_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    rows = activity_table(spark, sf0001).where(stores.ingest_day_range()("2026-03-05")).select("tenant")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(ingest_time" in plan and "LessThan(ingest_time" in plan
