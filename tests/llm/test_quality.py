import random
import re
from collections import Counter

from keycount.llm import quality


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated)


def test_measures_match_brute_force(documents):
    rng = random.Random(1)
    tokens = ["a", "b", "c", "é#", "😀", "\n", "\n", "\r", "\t", "**", " ", "\x1c", "\x85", "x y"]
    texts = [None, "", "\n\n", "a a a a", "a b c a b c", "one line\none line\n one line"]
    texts += [" ".join(rng.choices(tokens, k=rng.randint(0, 60))) for _ in range(150)]
    found = quality.judge_documents(documents(texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        n_words, chars, symbols, dup, repeated = measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            n_words, chars, symbols, dup, repeated), repr(texts[row.doc_id])
        assert row.base_failed == (n_words < 50 or 2 * repeated > n_words)
        assert not (row.base_failed and row.kept)


def test_hosts_with_mostly_failing_documents_are_rejected(documents):
    good = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(220)]
    hosts = ["good"] * 100 + ["bad"] * 100 + ["tiny", None] * 10
    texts = [*good[:100], *(["too short"] * 90 + good[100:110]), *good[110:130]]
    texts[-2] = "too short"  # one failure says little about a small host
    found = {r.doc_id: r for r in quality.judge_documents(documents(texts, hosts)).collect()}
    assert all(found[i].kept for i in range(100))
    assert not any(found[i].kept for i in range(100, 200))
    assert all(found[i].kept for i in range(200, 218)) and found[219].kept and not found[218].kept
    assert found[0].host_failure_rate < 0.1 < 0.8 < found[100].host_failure_rate


def test_one_host_and_empty_table(documents):
    assert quality.judge_documents(documents(["x"]).limit(0)).collect() == []
    assert [r.kept for r in quality.judge_documents(documents([" ".join(f"a{i}" for i in range(50))])).collect()] == [True]
