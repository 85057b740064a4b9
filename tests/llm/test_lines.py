import random

import pytest

import corpus_pipeline
from keycount.llm import lines


def cut_by_brute_force(texts, length):
    """Remove every line in a run of ``length`` lines that also begins at an earlier place.

    Blank lines between two removed lines go with them.
    """
    numbered = [[(k, x) for k, x in enumerate((t or "").split("\n")) if x.strip(" \t\r\v\f")] for t in texts]
    seen, results = set(), []
    for text, own in zip(texts, numbered, strict=True):
        gone = set()
        for i in range(len(own) - length + 1):
            run = tuple(x for _, x in own[i : i + length])
            if run in seen:
                gone |= {k for k, _ in own[i : i + length]}
            seen.add(run)
        for (a, _), (b, _) in zip(own, own[1:], strict=False):
            if {a, b} <= gone:
                gone |= set(range(a, b))
        results.append(None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone))
    return results


@pytest.mark.parametrize("length", [1, 2, 3, 5])
def test_cut_texts_match_brute_force(documents, length):
    rng = random.Random(12 + length)
    texts = [None, "", "\n\n", "a\nb\nc\nd\ne\nf", "a\nb\nc\nd\ne\nf", "same\n" * 40, "x\n\n\ny\nz\n \nq", "x\ny\n\nz\nq\nx y"]
    texts += ["\n".join(rng.choices(["a", "b", "c", "dé", "", " ", "\t", "e e"], k=rng.randint(0, 25))) for _ in range(120)]
    found = lines.without_repeated_lines(documents(texts), length, min_chars=1)
    assert "removed_runs" in found.columns
    got = {r.doc_id: r.text for r in found.collect()}
    expected = cut_by_brute_force(texts, length)
    for i, text in enumerate(expected):
        assert got[i] == text, repr(texts[i])


def test_runs_are_maximal(documents):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny\nc\nd"]
    got = sorted(map(tuple, lines.repeated_runs(documents(texts)).collect()))
    assert got == [(1, 1, 4), (1, 6, 7)]


def test_single_lines_are_cut_whatever_their_neighbours(documents):
    paragraph = " ".join(f"word{i}" for i in range(60))
    texts = [f"a\n{paragraph}\nb", f"c\n{paragraph}\nd", paragraph, "e"]
    docs = documents(texts)
    assert {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()} == {0: texts[0], 1: "c\nd", 2: "", 3: "e"}
    kept = corpus_pipeline.line_dedup(docs.sparkSession, docs, "").collect()
    assert {r.doc_id: r.text for r in kept} == {0: texts[0], 1: "c\nd", 3: "e"}


def test_short_lines_of_code_stay(documents):
    code = ["int one() {\n    return 1;\n}\n\n}\n}", "int two() {\n    return 2;\n}\n\n}\n}"]
    licence = "// Permission is granted to copy\n// and to change this file."
    texts = [*code, f"{licence}\n{code[0]}x", f"{licence}\n{code[1]}y"]
    found = {r.doc_id: (r.text, r.removed_runs) for r in lines.without_repeated_lines(documents(texts)).collect()}
    assert found[0] == (texts[0], None) and found[1] == (texts[1], None)
    assert found[2][0] == texts[2] and found[3][0].endswith("y") and "Permission" not in found[3][0]
    assert found[3][0] == f"{code[1]}y"  # the code after the notice stands elsewhere, but not after it


def test_common_short_lines_are_cut_only_where_their_order_repeats(documents):
    short = [f"step {i};" for i in range(8)]
    texts = [*short, "\n".join(short), "\n".join(reversed(short)), "\n".join(["x", *short[1:7], "y"]), "\n".join(["x", *short[:4], "y"])]
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(documents(texts)).collect()}
    assert found == dict(enumerate(texts)) | {10: "x\ny"}


def test_rows_with_one_id_lose_their_own_copies_only(documents):
    long = "a line of more than thirty characters in all, white space not counted"
    docs = documents([long, f"x\n{long}", "other\nwords"], ids=[1, 2, 2])
    assert {r.text for r in lines.without_repeated_lines(docs).collect()} == {long, "x", "other\nwords"}


def test_repeated_rows_and_empty_table(documents):
    docs = documents(["a\nb", "a\nb", "c"], ids=[1, 1, 2])
    assert sorted((r.doc_id, r.text) for r in lines.without_repeated_lines(docs).collect()) == [(1, "a\nb"), (1, "a\nb"), (2, "c")]
    assert lines.without_repeated_lines(docs.limit(0)).collect() == []
