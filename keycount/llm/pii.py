"""Personal data in texts, found at anchors and delimited by small local parsers."""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycount.llm.texts import SPANS, describe_texts, texts_of

KINDS = ("email", "ip", "card", "phone", "url_user", "account")

#: Cues, in any letter case, that announce an account or identity number.
ACCOUNT_CUES = ("iban", "account no", "account number", "passport no", "ssn", "kontonummer", "compte no", "cuenta no")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _prepare() -> Callable[[str], tuple[list[tuple[str, int, int]]]]:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, "digit")
    anchors.add_word("@", "at")
    anchors.add_word("+", "plus")
    anchors.add_word("://", "scheme")
    for cue in ACCOUNT_CUES:
        for spelling in (cue, cue.upper(), cue.title(), cue.capitalize()):
            anchors.add_word(spelling, "cue")
    anchors.make_automaton()

    digits = re.compile(r"[0-9]+")
    domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
    card = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    user = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?(?=@)")
    account = re.compile(r"[\s.:#=]*((?:[A-Z]{2})?[0-9](?:[\x20-]?[A-Z0-9]){5,33})\b")

    def find(text: str) -> tuple[list[tuple[str, int, int]]]:
        spans: list[tuple[str, int, int]] = []
        email_end = address_end = card_end = phone_end = 0

        def keep(kind: str, start: int, end: int) -> None:
            spans.append((kind, start, end))

        for at, what in anchors.iter(text):
            if what == "digit":
                if at >= address_end:
                    if match := address.match(text, at):
                        address_end = match.end()
                        parts = (part.lstrip("0") for part in match[0].split("."))
                        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                            keep("ip", at, address_end)
                    else:  # the rest of these digits starts no address either
                        address_end = digits.match(text, at).end()
                if at >= card_end and (match := card.match(text, at)):
                    card_end = match.end()
                    number = match[0].replace(" ", "").replace("-", "")
                    if 13 <= len(number) <= 19 and _luhn(number):
                        keep("card", at, card_end)
            elif what == "at":
                start = at
                while start > email_end and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at and (match := domain.match(text, at + 1)):
                    email_end = match.end()
                    keep("email", start, email_end)
            elif what == "plus":
                if at >= phone_end and (match := phone.match(text, at)):
                    phone_end = match.end()
                    if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                        keep("phone", at, phone_end)
            elif what == "scheme":
                if match := user.match(text, at + 1):
                    keep("url_user", *match.span())
            elif match := account.match(text, at + 1):
                keep("account", *match.span(1))
        return (sorted(set(spans), key=lambda s: (KINDS.index(s[0]), s[1], s[2])),)

    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: every span of personal data, ordered by kind and start.

    One automaton pass finds the anchors: at-signs, plus signs, digits, URL schemes and account
    cues.  A parser for each kind then expands from the anchor to the span's boundaries and checks
    it: e-mail addresses, IPv4 addresses (parts up to 255), card numbers (13 to 19 digits with a
    valid check digit), phone numbers in international form, user names in URLs, and numbers that
    follow an account cue.  Offsets count code points and the end is exclusive.  Null and empty
    texts have no spans.
    """
    return describe_texts(texts_of(docs), _prepare, {"spans": SPANS})


def masked_texts(docs: DataFrame, found: DataFrame, mask: str = "*") -> DataFrame:
    """``doc_id, text`` with every found span replaced by ``mask``; ``doc_id`` must be unique."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def cut(state: F.Column, span: F.Column) -> F.Column:
        gap = F.substring(F.col("text"), state["at"].cast("int") + 1, F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["done"], gap, F.lit(mask))).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    joined = texts_of(docs).join(found, "doc_id", "left")
    state = F.aggregate(F.coalesce(ordered, F.array().cast("array<struct<start:bigint,end:bigint>>")), start, cut)
    rest = F.substring(F.col("text"), F.col("s.at").cast("int") + 1, F.length("text"))
    return joined.select("doc_id", "text", state.alias("s")).select("doc_id", F.concat("s.done", rest).alias("text"))
