"""Properties over generated key lists, checked against plain Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keycount.operators import exact, frequencies, registers

keys = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aA b\t0é")), max_size=3)),
    max_size=40,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, values, parts=3):
    return spark.createDataFrame([(v,) for v in values], "k string").repartition(parts)


@SETTINGS
@given(keys)
def test_exact_counts_ignore_repeats_and_partitioning(spark, values):
    once = frame(spark, values, 2)
    twice = frame(spark, values + values, 5)
    non_null = {v for v in values if v is not None}
    with_null = non_null | ({None} if None in values else set())
    for df in (once, twice):
        assert exact.count_distinct_exact(df, "k").first()[0] == len(non_null)
        assert exact.distinct_key_count(df, "k").first()[0] == len(with_null)


@SETTINGS
@given(keys)
def test_frequencies_add_up_and_halves_merge(spark, values):
    df = frame(spark, values)
    got = dict(frequencies.key_frequencies(df, "k").collect())
    assert got == dict(Counter(values))
    assert sum(got.values()) == len(values)
    half = len(values) // 2
    merged = frequencies.add_frequency_tables(
        frequencies.key_frequencies(frame(spark, values[:half]), "k").withColumnRenamed("k", "key"),
        frequencies.key_frequencies(frame(spark, values[half:]), "k").withColumnRenamed("k", "key"),
    )
    assert dict(merged.collect()) == got


@SETTINGS
@given(keys)
def test_masking_keeps_the_multiset_of_counts(spark, values):
    masked = frequencies.key_frequencies_masked(frame(spark, values), "k").collect()
    assert sorted(r["n"] for r in masked) == sorted(Counter(values).values())
    assert {r["masked_key"] for r in masked} <= {"*" * 11}


@SETTINGS
@given(keys, keys)
def test_registers_of_a_union_are_the_maximum(spark, a, b):
    union = registers.classic_registers(frame(spark, a + b + a), "k")
    merged = registers.merge_registers(registers.classic_registers(frame(spark, a), "k"),
                                       registers.classic_registers(frame(spark, b), "k"))
    real = sorted(tuple(r) for r in union.collect() if r["idx"] is not None)
    assert real == sorted(tuple(r) for r in merged.collect())
