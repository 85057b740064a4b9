import random
import re

from keycount.llm import pii

# All addresses and numbers here are made up for the tests.


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def base_spans(text):
    """The common kinds by plain leftmost matching over the whole text."""
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m)]


def found_in(documents, texts):
    rows = pii.find_personal_data(documents(texts)).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: [tuple(s) for s in r.spans] for r in rows}


def test_common_kinds_match_plain_patterns(documents):
    rng = random.Random(2)
    tokens = ["a", "@", "@", ".", ".", "-", "+", "(", ")", " ", "1", "23", "255", "256", "0007", "x.y", "é", "😀",
              "4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.1", "+49 30 1234567", "me@ex.org", "٣", "%"]
    texts = [None, "", "a@b@c.d", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "4111111111111111", "+1 (555) 010-9999.", "@x.y"]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 30))) for _ in range(3000)]
    found = found_in(documents, texts)
    for i, text in enumerate(texts):
        common = [s for s in found[i] if s[0] in ("email", "ip", "card", "phone")]
        assert common == base_spans(text), repr(text)


def test_cues_and_schemes(documents):
    texts = ["see ftp://anna:pw@host/x and http://host/a@b", "IBAN: DE89 3704 0044 0532 0130 00.", "my account no 12-345678 is", "account number unknown"]
    found = found_in(documents, texts)
    assert [texts[0][a:b] for k, a, b in found[0] if k == "url_user"] == ["anna:pw"]
    assert [texts[1][a:b] for k, a, b in found[1] if k == "account"] == ["DE89 3704 0044 0532 0130 00"]
    assert [texts[2][a:b] for k, a, b in found[2] if k == "account"] == ["12-345678"]
    assert found[3] == []


def test_masking_and_empty_table(documents):
    docs = documents(["write me@ex.org or +49 30 1234567!", None, "nothing"])
    masked = {r.doc_id: r.text for r in pii.masked_texts(docs, pii.find_personal_data(docs), "[x]").collect()}
    assert masked == {0: "write [x] or [x]!", 1: "", 2: "nothing"}
    assert pii.find_personal_data(docs.limit(0)).collect() == []


def test_addresses_with_endless_zeros(documents):
    zeros = "0" * 5000  # more digits than Python turns into a number
    texts = [f"{zeros}.1.1.1", f"{zeros}7.{zeros}255.1.1", f"{zeros}256.1.1.1"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in pii.find_personal_data(documents(texts)).collect()}
    assert [("ip" in found[i]) for i in range(3)] == [True, True, False]
