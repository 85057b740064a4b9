import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from keycount.llm import infilling


def expected(doc_id, text, pattern="(?s)."):
    """The transformation by its definition, over a list of units."""
    units = re.findall(pattern, text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or h[2] % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text or ""
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def some_texts():
    rng = random.Random(6)
    texts = [None, "", "a", "é", "𝒳y", "<P>", "a <M> b", "<", "<S", "\n\n", " \t", "  lead in\n and out \n", "<P<S<M", "x" * 70_000]
    for alphabet in ("abc \n", "aé漢𝒳 \n", "漢字仮名", "<PSM>"):
        texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(300))) for _ in range(12)]
        texts.append("".join(rng.choice(alphabet[:-1]) for _ in range(150_000)))
    return texts


@pytest.mark.parametrize(
    "unit, pattern", [("character", "(?s)."), ("word", r"\s*\S+\s*|\s+"), ("line", r"[^\n]*\n|[^\n]+")]
)
def test_equals_its_definition_and_restores(documents, unit, pattern):
    texts = some_texts()
    made = infilling.fill_in_middle(documents(texts), unit=unit)
    rows = made.withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    forms = set()
    for r in rows:
        assert (r.n_units, r.form, r.prefix_units, r.middle_units, r.output) == expected(r.doc_id, texts[r.doc_id], pattern)
        assert r.restored == (texts[r.doc_id] or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_every_kind_of_container_selects_right():
    rng = random.Random(2)
    mixed = "".join(rng.choice("aé漢") for _ in range(100_000))
    kinds = set()
    for text, unit in (("a" * 140_000, "character"), (mixed, "character"), ("one line\n" * 9_000, "line")):
        raw = np.frombuffer(text.encode(), np.uint8)
        bounds = infilling.Boundaries(raw, unit)
        kinds |= {type(c) for c in bounds.containers}
        units = text if unit == "character" else text.splitlines(keepends=True)
        ends = np.cumsum([0, *(len(u.encode()) for u in units)])
        assert bounds.units == len(units)
        for rank in {0, 1, 511, 512, 513, len(units) - 1, len(units), *(rng.randrange(len(units)) for _ in range(300))}:
            assert bounds.select(rank) == ends[rank]
    assert kinds == {infilling.Runs, infilling.Array, infilling.Bitmap}


def test_repeated_and_null_ids_and_no_rows(documents):
    rows = infilling.fill_in_middle(documents(["same text here"] * 3, ids=[5, 5, None])).collect()
    assert len(rows) == 3 and len({tuple(r) for r in rows if r.doc_id == 5}) == 1
    assert infilling.fill_in_middle(documents(["x"]).limit(0)).collect() == []
    with pytest.raises(ValueError, match="unit"):
        infilling.fill_in_middle(documents(["x"]), unit="token")
