"""Licence notices in texts, spelled exactly or with a few errors."""

from __future__ import annotations

from collections.abc import Callable

import regex
from pyspark.sql import DataFrame

from keycount.llm.texts import SPANS, describe_texts, texts_of

#: Phrases whose words must stand consecutively, with the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices that are also found with errors, with their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license": "apache",
    "apache license version": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}

COLUMNS = {
    "n_words": "bigint",
    "n_base": "bigint",
    "first_word": "bigint",
    "last_word": "bigint",
    "exact": SPANS,
    "fuzzy": SPANS,
    "score": "double",
}

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _pieces(notice: str, number: int) -> list[str]:
    """Cut a notice into ``number`` pieces of about equal length."""
    cuts = [round(i * len(notice) / number) for i in range(number + 1)]
    return [notice[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _prepare(phrases: dict[str, str], notices: dict[str, str], errors_per_char: float):
    def prepare() -> Callable[[str], tuple]:
        word = regex.compile(f"{WORD}+")
        exact = [
            (label, phrase.split()[-1], regex.compile(f"(?<!{WORD})" + f"{GAP}+".join(map(regex.escape, phrase.split())) + f"(?!{WORD})"))
            for phrase, label in phrases.items()
        ]
        fuzzy = []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, label) in enumerate(notices.items()):
            errors = max(1, int(len(notice) * errors_per_char))
            fuzzy.append((label, len(notice), errors, regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")))
            at = 0
            for piece in _pieces(notice, errors + 1):  # some piece survives that many errors
                seeds.setdefault(piece, []).append((k, at))
                at += len(piece)

        def scan(text: str) -> tuple:
            low = text.encode(errors="surrogatepass").lower().decode(errors="surrogatepass")  # A-Z alone
            found = []
            for label, last, pattern in exact:
                if last in low:
                    found += [(label, *m.span()) for m in pattern.finditer(low)]
            found.sort(key=lambda s: (s[1], s[0]))
            n_words = len(word.findall(low))
            first = last_word = None
            if found:
                first = len(word.findall(low, 0, found[0][1]))
                last_word = first + len(word.findall(low, found[0][1], found[-1][1]))

            windows: dict[int, list[tuple[int, int]]] = {}
            for piece, uses in seeds.items():
                hit = low.find(piece)
                while hit >= 0:
                    for k, offset in uses:
                        _, length, errors, _ = fuzzy[k]
                        a, b = max(0, hit - offset - errors), hit - offset + length + errors
                        spans = windows.setdefault(k, [])
                        spans.append((a, b))
                    hit = low.find(piece, hit + 1)
            near = []
            score = 1.0 if found else 0.0
            for k, spans in windows.items():
                label, length, _, pattern = fuzzy[k]
                done = 0  # the next notice may begin right here, inside a window that began earlier
                for a, b in sorted(set(spans)):
                    if b <= done or not (m := pattern.search(low, max(a, done), b)):
                        continue
                    near.append((label, *m.span()))
                    score = max(score, 1 - sum(m.fuzzy_counts) / length)
                    done = m.end()
            near.sort(key=lambda s: (s[1], s[0]))
            return n_words, len(found), first, last_word, found, near, score

        return scan

    return prepare


def find_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    errors_per_char: float = 0.1,
) -> DataFrame:
    """Licence notices of every whole text, with A-Z lower-cased.

    ``exact`` holds the places where the words of a phrase stand consecutively, ``first_word`` and
    ``last_word`` the word numbers of the first and last of them.  ``fuzzy`` holds the spans of
    short notices with at most ``errors_per_char`` inserted, deleted or replaced characters: a
    notice cut into one piece more than the errors allowed keeps one piece intact, so exact hits of
    the pieces locate all candidates and only their surroundings are matched with errors.  ``score``
    is 1 for an exact phrase, else the best match's share of right characters, else 0.  Null and
    empty texts have no words and no notices.
    """
    return describe_texts(texts_of(docs), _prepare(phrases, notices, errors_per_char), COLUMNS)
