import random
import re
import string

import pytest
from pyspark.sql import functions as F

from keycount.llm import secrets

# All keys and passwords here are made up for the tests.


def base_spans(text):
    text = text or ""
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_known_formats_match_plain_patterns(documents):
    rng = random.Random(9)
    tokens = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", '"', "'", " ", "abc", "AKIA", "AKIAAKIA7777",
              "0123456789ab", "deadbeef", "é", "😀", "\n", "x", "...", "Zz9/+", "KEY1234567890"]
    texts = [None, "", "token=token=abcdef", 'secret=token:"abcdefgh"', "deadbeef" * 3, "0" * 23, "ab12" * 2000]
    texts += ["deadbeef" * 3 + " " + "AKIA" + "Q" * 16 + "😀 " for _ in range(2)] + ["0123456789abcdef01234567 " * 700]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 30))) for _ in range(1500)]
    rows = secrets.find_secrets(documents(texts), [0.0] * 68**2).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.spans] == base_spans(texts[r.doc_id]), repr(texts[r.doc_id])[:300]


@pytest.fixture(scope="module")
def strings():
    """Random keys, and identifiers put together from syllables."""
    rng = random.Random(10)
    syllables = ["get", "set", "user", "name", "list", "data", "er", "ing", "tion", "con", "file", "_", "index", "2", "View"]
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40)))
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(5, 9)))
    return [(key(), True) for _ in range(1200)] + [(word(), False) for _ in range(1200)]


def test_held_out_accuracy(spark, strings, documents):
    train = spark.createDataFrame(strings[::2], "value string, is_secret boolean")
    model = secrets.train(train)
    held_out = spark.createDataFrame([s for s in strings[1::2] if len(s[0]) > 15], "value string, is_secret boolean")
    judged = held_out.withColumn("ratio", secrets.log_likelihood_ratio(F.col("value"), model)).collect()
    right = sum((r.ratio > 0) == r.is_secret for r in judged)
    assert right / len(judged) > 0.99
    key = next(s for s, is_secret in strings[1::2] if is_secret)
    word = next(s for s, is_secret in strings[1::2] if not is_secret and len(s) > 20)
    found = secrets.find_secrets(documents([f"é {key} and {word}"]), model).first()
    assert [tuple(s) for s in found.spans] == [("random", 2, 2 + len(key))]


def test_training_needs_both_labels(spark, documents):
    one = spark.createDataFrame([("abcdefgh", False), ("", True), (None, True)], "value string, is_secret boolean")
    assert set(secrets.train(one)) == {0.0}
    assert secrets.labelled_strings(documents(["x"]).limit(0)).collect() == []
    assert secrets.find_secrets(documents(["x"]).limit(0), [0.0] * 68**2).collect() == []
