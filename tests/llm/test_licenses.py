import random
import re

from keycount.llm import licenses


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = []
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(places)


def test_phrases_match_brute_force(documents):
    rng = random.Random(4)
    tokens = ["gnu", "General", "PUBLIC", "license", "apache", "cc", "by", "mit", "x", "é", "9", "K"]
    texts = [None, "", "The MIT License.", "GNU General\nPublic-License", "mit licenses", "summit license", "cc-by", "cc by cc by"]
    texts += ["".join(w + rng.choice([" ", "-", "\n", ", ", "", "é"]) for w in rng.choices(tokens, k=30)) for _ in range(1500)]
    texts += ["gnu general public license apache license cc by"] * 3
    rows = licenses.find_licenses(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, places = base(texts[r.doc_id])
        starts = [p for p, _ in places]
        assert (r.n_words, r.n_base) == (n_words, len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None)), texts[r.doc_id]
        assert sorted(s.kind for s in r.exact) == sorted(label for _, label in places)
        assert r.score == 1 if places else 0 <= r.score <= 1


def test_misspelt_notices_are_found_and_others_are_not(documents):
    rng = random.Random(8)
    texts, expected = [], []
    for notice, label in licenses.NOTICES.items():
        for _ in range(12):
            chars = list(notice)
            for _ in range(len(notice) // 10):  # as many errors as are allowed
                at, what = rng.randrange(len(chars)), rng.random()
                chars[at] = "" if what < 0.3 else rng.choice("qxz") + (chars[at] if what < 0.6 else "")
            texts.append("Lorem ipsum " * rng.randint(0, 4) + "".join(chars).capitalize() + " dolor sit amet")
            expected.append(label)
    texts.append("the general licensed public of many gnus grants rights by permission")
    expected.append(None)
    for r in licenses.find_licenses(documents(texts)).collect():
        labels = {s.kind for s in r.fuzzy}
        assert (expected[r.doc_id] in labels) if expected[r.doc_id] else not labels, texts[r.doc_id]


def test_misspelt_notices_side_by_side_are_all_found(documents):
    notice = "gnu genral public license"
    (row,) = licenses.find_licenses(documents([" ".join([notice] * 3)])).collect()
    assert [(s.kind, s.start, s.end) for s in row.fuzzy if s.kind == "gpl"] == [("gpl", 26 * i, 26 * i + 25) for i in range(3)]


def test_empty_table(documents):
    assert licenses.find_licenses(documents(["x"]).limit(0)).collect() == []
