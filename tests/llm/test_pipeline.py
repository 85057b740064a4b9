import random

import corpus_pipeline


def _texts(n):
    rng = random.Random(23)
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(n)]


def test_quality_stage_judges_rows_with_null_and_repeated_ids(spark, documents):
    good = _texts(12)
    docs = documents([*good, "too short", None], ids=[None, None, 3, 3, *range(4, 12), 3, None])
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted(good) and kept.columns == docs.columns


def test_near_dedup_stage_keeps_one_row_of_each_group(spark, documents):
    a, b, c, d = _texts(4)
    docs = documents([a, a, b, b, c, c, d, a], ids=[None, 5, None, None, 7, 7, 7, 6])
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 5), (b, None), (c, 7), (d, 7)])
    assert kept.columns == docs.columns


def test_line_dedup_stage_cuts_runs_that_repeat_as_a_whole(spark, documents):
    short = [f"step {i};" for i in range(8)]
    docs = documents([*short, "\n".join(short), "\n".join(reversed(short)), "\n".join(["x", *short[1:7], "y"])])
    kept = corpus_pipeline.line_dedup(spark, docs, "")
    texts = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    assert texts[9] == ("\n".join(reversed(short)), 63) and texts[10] == ("x\ny", 3) and len(texts) == 11
