import random

import numpy as np

from keycount.llm import passages


def test_windows_hold_every_stretch_once():
    rng = random.Random(15)
    for n in (0, 1, 5, 6, 40):
        hashes = np.array([rng.randrange(12) for _ in range(n)], np.uint64)
        windows = passages.compact_windows(hashes, 6)
        for i in range(n):
            for j in range(i + 5, n):
                around = [w for w in windows if w[0] <= i <= w[1] <= j <= w[2]]
                assert len(around) == 1 and hashes[around[0][1]] == hashes[i : j + 1].min()


def test_finds_shared_passages_and_leaves_others(documents):
    rng = random.Random(16)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts, expected = [None, "", "too short"], []
    for length in range(55, 200, 6):
        passage = prose(length)
        members = []
        for copy in range(5):
            own = list(passage)
            if copy > 2 and length > 100:  # one replaced word in about sixty
                for at in range(rng.randrange(60), length, 60):
                    own[at] = "replaced"
            members.append(len(texts))
            texts.append(" ".join(prose(rng.randint(0, 150)) + own + prose(rng.randint(0, 150))).upper())
        expected.append((members, length))
    clean = len(texts)
    quote = prose(25)  # too short to count
    texts += [" ".join(prose(80) + quote + prose(80)) for _ in range(40)]
    rows = passages.shared_passages(documents(texts)).collect()
    pairs = {frozenset((r.doc_id, r.copy_of)) for r in rows}
    group = {m: members for members, _ in expected for m in members}
    assert all(a in group and b in group[a] for a, b in map(tuple, pairs))
    found = set().union(*pairs)
    assert found == set(range(3, clean))
    for r in rows:
        assert 50 <= r.end - r.start <= len(texts[r.doc_id].split())


def _linked(rows):
    return {frozenset((r.doc_id, r.copy_of)) for r in rows}


def test_finds_passages_after_a_common_header(documents):
    rng = random.Random(17)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts, pairs = [], set()
    for header_words in range(28, 42):
        header, passage = prose(header_words), prose(55)
        pairs.add(frozenset((len(texts), len(texts) + 1)))
        texts += [" ".join(header + prose(35) + passage + prose(20)) for _ in range(2)]
    assert _linked(passages.shared_passages(documents(texts)).collect()) == pairs


def test_finds_short_passages_with_one_changed_word(documents):
    rng = random.Random(18)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts, pairs = [], set()
    for at in range(50):
        for new, left_out in ((["other"], 1), (["other"], 0), ([], 1)):
            passage = prose(50 + (not new))
            changed = passage[:at] + new + passage[at + left_out :]
            pairs.add(frozenset((len(texts), len(texts) + 1)))
            texts += [" ".join(prose(30) + own + prose(30)) for own in (passage, changed)]
    assert _linked(passages.shared_passages(documents(texts)).collect()) >= pairs


def test_an_earlier_partial_quote_hides_no_passage(documents):
    rng = random.Random(19)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts, pairs = [], set()
    for k in range(40):
        passage = prose(50)
        quote = passage[:40] if k % 2 else passage[10:]
        pairs.add(frozenset((len(texts) + 1, len(texts) + 2)))
        texts += [" ".join(prose(30) + own + prose(30)) for own in (quote, passage, passage)]
    assert _linked(passages.shared_passages(documents(texts)).collect()) == pairs


def test_finds_longer_passages_with_two_changed_words_at_every_place(documents):
    rng = random.Random(20)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts, pairs = [], set()
    for length in (60, 66, 75, 88, 95):
        for at in range(0, length - 1, 3):
            passage = prose(length)
            changed = [*passage[:at], "new", "words", *passage[at + 2 :]]
            pairs.add(frozenset((len(texts), len(texts) + 1)))
            texts += [" ".join(prose(30) + own + prose(30)) for own in (passage, changed)]
    assert _linked(passages.shared_passages(documents(texts)).collect()) == pairs


def test_finds_pairs_among_many_texts_with_one_quote(documents):
    rng = random.Random(21)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    quote, texts, pairs = prose(27), [], set()
    for k in range(300):
        own = quote + prose(40)
        changed = [*own[:45], "other", *own[46:]]
        if k % 3 == 0:
            pairs.add(frozenset((len(texts), len(texts) + 1)))
            texts.append(" ".join(prose(30) + changed + prose(30)))
        texts.append(" ".join(prose(30) + own + prose(30)))
    assert _linked(passages.shared_passages(documents(texts)).collect()) == pairs


def test_groups_hold_all_similar_texts_with_one_quote(documents):
    rng = random.Random(23)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    quote, texts, family = prose(26), [], {}
    for _ in range(60):
        one, two, three, first = prose(30), prose(30), prose(30), len(texts)
        changed = [*two[:-12], "other", *two[-11:]]
        # Each is similar to the next one, on the left or on the right of the quote.
        for before, after in ((one, prose(30)), (one, three), (two, three), (changed, prose(30))):
            family[len(texts)] = first
            texts.append(" ".join(prose(60) + before + quote + after + prose(60)))
    order = rng.sample(range(len(texts)), len(texts))
    rows = passages.shared_passages(documents([texts[i] for i in order])).collect()
    smallest = {}
    for i, text in enumerate(order):
        smallest.setdefault(family[text], i)
    assert {r.doc_id: r.group_id for r in rows} == {i: smallest[family[text]] for i, text in enumerate(order)}


def test_finds_a_changed_repeat_beside_the_passage_that_another_text_holds(documents):
    rng = random.Random(24)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = prose(200)
    repeat = [*passage[70:100], "other", *passage[101:130]]
    texts = [" ".join(passage + prose(200) + repeat + prose(60)), " ".join(prose(60) + passage)]
    rows = passages.shared_passages(documents(texts)).collect()
    assert any(r.start <= 400 and r.end >= 460 for r in rows if r.doc_id == 0)


def test_separate_passages_have_separate_rows_and_one_group(documents):
    rng = random.Random(22)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    first, second = prose(60), prose(60)
    texts = [" ".join(first + prose(300) + second) for _ in range(2)] + [" ".join(prose(20) + second)]
    rows = passages.shared_passages(documents([*texts, texts[0]], ids=[4, 5, 6, None])).collect()
    assert {(r.start, r.end) for r in rows if r.doc_id == 4} >= {(0, 60)}
    assert all(r.end - r.start <= 62 for r in rows)
    assert {r.doc_id: r.group_id for r in rows} == {4: 4, 5: 4, 6: 4}


def test_texts_with_half_a_passage_in_common_are_not_searched_in_full(monkeypatch):
    rng = np.random.default_rng(25)
    quote, n = rng.integers(0, 2**16, 30), 120
    near = [np.concatenate((rng.integers(0, 2**16, 104), quote, rng.integers(0, 2**16, 74))).astype("<u2") for _ in range(n)]
    near[70] = near[20].copy()
    near[70][:60] = 7
    searched, search = [], passages._common_stretch

    def counted(shingles, valid, a, b, least, share):
        searched.extend(zip(a.tolist(), b.tolist(), strict=True))
        return search(shingles, valid, a, b, least, share)

    monkeypatch.setattr(passages, "_common_stretch", counted)
    docs = np.arange(n)
    found = passages.similar_places(np.full(n, 5), docs, docs, np.full(n, 500), [x.tobytes() for x in near], 104, 5, 46, 8 / 9)
    assert {tuple(sorted(pair)) for pair in found[:2].T.tolist()} == {(20, 70)}
    assert len(searched) < 10


def test_windows_of_a_repeated_word_take_linear_time():
    assert len(passages.compact_windows(np.zeros(10**6, np.uint64), 21)) == 10**6 - 20


def test_empty_table(documents):
    assert passages.shared_passages(documents(["x"]).limit(0)).collect() == []
