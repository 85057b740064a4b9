import random

import pytest

from keycount.llm import decontamination


@pytest.fixture()
def corpus():
    rng = random.Random(11)
    vocabulary = [f"word{i}" for i in range(400)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {i: text(rng.randint(15, 50)) for i in range(30)}
    docs, expected = [], set()
    for i, item in items.items():
        for change in range(4):
            passage = list(item)
            if change == 1:
                passage = [w.upper() + "," for w in passage]
            if change == 2:  # a replaced word in every stretch of 12
                for at in range(rng.randrange(12), len(passage), 12):
                    passage[at] = "replaced"
            if change == 3:
                passage.insert(len(passage) // 2, "inserted")
                if len(item) < 30:
                    continue
            expected.add((len(docs), i))
            docs.append(" ".join(text(rng.randint(0, 60)) + passage + text(rng.randint(0, 60))))
    clean = [" ".join(text(200)) for _ in range(60)]
    clean += [" ".join(item[:8] + text(20) + item[8:15]) for item in items.values()]
    return items, docs + clean, expected


@pytest.mark.parametrize("limit", [decontamination.BROADCAST_SEEDS, 0])
def test_finds_changed_passages_and_nothing_else(spark, documents, corpus, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", limit)
    items, texts, expected = corpus
    rows = [(i, " ".join(words), None) for i, words in items.items()]
    rows += [(90, " ".join(items[0]), None), (91, None, None), (92, "", "x"), (93, "too short", None)]
    benchmark = spark.createDataFrame(rows, "item_id bigint, text string, seed string")
    found = decontamination.find_overlaps(documents([*texts, None, "", "a b"]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    for r in found:
        covered = texts[r.doc_id].lower().replace(",", "").split()[r.start : r.end]
        assert len(set(covered) & set(items[r.item_id])) >= 0.7 * len(set(items[r.item_id])) and r.equal_words >= 10
    kept = decontamination.without_overlaps(documents([*texts, None]), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts) + 1)) - {d for d, _ in expected}
    assert kept.columns == documents([None]).columns


@pytest.mark.parametrize("limit", [decontamination.BROADCAST_SEEDS, 0])
def test_null_and_repeated_ids_and_separate_passages(spark, documents, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", limit)
    words = [f"w{i}" for i in range(40)]
    other = " ".join(f"o{i}" for i in range(300))
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    twice = " ".join([*words[:20], other, *words[20:]])
    docs = documents([twice, other, " ".join(words), other, "o " + " ".join(words), other + " x", None], ids=[5, 5, None, None, 6, 7, 8])
    found = sorted((r.doc_id or 0, r.start, r.end) for r in decontamination.find_overlaps(docs, benchmark).collect())
    assert found == [(0, 0, 40), (5, 0, 23), (5, 317, 340), (6, 1, 41)]
    kept = decontamination.without_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text) == [(0, other), (5, other), (7, other + " x")]
    assert len(kept) == 4


def _seed_overlaps(text, item):
    """Every seed position of both texts compared directly: the words that confirmed hits cover."""
    covered = set()
    for mask in decontamination.MASKS:
        for i in range(len(text) - decontamination.SPAN + 1):
            for j in range(len(item) - decontamination.SPAN + 1):
                if all(text[i + p] == item[j + p] for p in mask):
                    first = -min(i, j, decontamination.REACH)
                    last = min(len(text) - i, len(item) - j, decontamination.SPAN + decontamination.REACH)
                    if sum(text[i + k] == item[j + k] for k in range(first, last)) >= 0.8 * (last - first):
                        covered.update(range(i + first, i + last))
    return covered


def test_equals_comparing_every_position(spark, documents):
    rng = random.Random(3)
    items = [[rng.choice("abcdefgh") for _ in range(30)] for _ in range(4)]
    texts = []
    for i in range(30):
        text = [rng.choice("abcdefgh") for _ in range(rng.choice([5, 11, 70, 150]))]
        at = rng.randrange(len(text))
        text[at:at] = [rng.choice("abcdefgh") if rng.random() < 0.1 else w for w in items[i % 4][rng.randrange(10):]]
        texts.append(text)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    covered = {}
    for r in decontamination.find_overlaps(documents([" ".join(t) for t in texts]), benchmark).collect():
        covered.setdefault((r.doc_id, r.item_id), set()).update(range(r.start, r.end))
    expected = {(i, j): _seed_overlaps(t, item) for i, t in enumerate(texts) for j, item in enumerate(items)}
    assert covered == {pair: words for pair, words in expected.items() if words}


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, " ".join(map(str, range(20))))], "item_id bigint, text string")
    docs = documents([" ".join(map(str, range(20)))])
    assert decontamination.find_overlaps(docs.limit(0), benchmark).collect() == []
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).collect() == []
