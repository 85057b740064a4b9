"""Secrets in texts: known formats, and strings that a character model takes for random.

Everything here is built from Spark's own functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycount.llm.texts import texts_of

#: Known formats: pattern, the group whose length counts, and the length it needs.
FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: A text without such a match has no span of the kind; much cheaper than listing all matches.
_HINTS = {"assign": FORMATS["assign"][0], "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}

#: Strings that the character model judges.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODES = len(ALPHABET) + 1  # 0 stands for any other character

#: Matches whose places are added up at a time; keeps long lists of matches from being copied whole.
_BLOCK = 256


def _spans(text: Column, pattern: str, group: int) -> Column:
    """All leftmost matches as (start, end, value): places follow from the lengths between them."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = [gaps.alias("gap"), F.transform(whole, F.length).alias("size")]
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    matches = F.filter(F.arrays_zip(*pieces, value.alias("value")), lambda m: m["size"].isNotNull())
    span = "array<struct<start:bigint,end:bigint,value:string>>"

    def one(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["size"]
        made = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(made)).alias("spans"))

    def block(state: Column, part: Column) -> Column:
        empty = F.struct(state["at"].alias("at"), F.array().cast(span).alias("spans"))
        done = F.aggregate(part, empty, one)
        return F.aggregate(  # binds the block's result to a name, so that it is computed once
            F.array(done), state,
            lambda s, d: F.struct(d["at"].alias("at"), F.concat(s["blocks"], F.array(d["spans"])).alias("blocks")),
        )

    blocks = F.transform(  # the list of matches is bound to a name for the same reason
        F.array(matches),
        lambda all_of: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(all_of), F.lit(1)), F.lit(_BLOCK)), lambda i: F.slice(all_of, i, _BLOCK)
        ),
    )[0]
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{span}>").alias("blocks"))
    return F.aggregate(blocks, start, block, lambda s: F.flatten(s["blocks"]))


def _of_kind(spans: Column, kind: str, size_of: str, least: int) -> Column:
    long_enough = F.filter(spans, lambda s: F.length(s[size_of]) >= least)
    return F.transform(long_enough, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


_NO_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def known_formats(text: Column) -> Column:
    """Spans of all known formats in a text, by format and start; matches that are too short go."""
    found = []
    for kind, (pattern, group, least) in FORMATS.items():
        spans = _of_kind(_spans(text, pattern, group), kind, "value", least)
        found.append(F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array().cast(_NO_SPANS)))
    return F.concat(*found)


def labelled_strings(docs: DataFrame, sample_documents: int = 20_000) -> DataFrame:
    """``value, is_secret``: strings of about ``sample_documents`` documents, labelled by the formats.

    Values in a known format are secrets; the words of eight or more letters, digits and joining
    characters in documents without any are ordinary.  The sample is bounded so that the model costs
    the same for any corpus.
    """
    texts = texts_of(docs)
    share = max(1, round(1e6 * sample_documents / max(texts.count(), 1)))
    sampled = texts.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < share)
    found = sampled.select("text", known_formats(F.col("text")).alias("known"))
    secrets = found.select(F.explode("known.value").alias("value"), F.lit(True).alias("is_secret"))
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9_-]{8,}"), F.lit(0))
    ordinary = found.where(F.size("known") == 0).select(F.explode(words).alias("value"), F.lit(False).alias("is_secret"))
    return secrets.unionAll(ordinary)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, from ``value, is_secret`` rows.

    Two first-order Markov models give the chance of each character after another among secrets and
    among ordinary strings; the ratio of both, by pair of alphabet positions, is the whole model.  It
    has a fixed size, whatever the number of samples.  Without samples of both labels it is all 0.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    pairs = samples.where(F.length("value") > 1).select(
        F.col("is_secret").cast("int").alias("label"), codes.alias("codes")
    ).select("label", F.explode(F.transform(
        F.arrays_zip(F.col("codes").alias("a"), F.slice("codes", F.lit(2), F.size("codes")).alias("b")),
        lambda p: F.when(p["b"].isNotNull(), p["a"] * _CODES + p["b"]),
    )).alias("pair")).where("pair is not null")
    counted = pairs.groupBy("label", "pair").count().collect()  # at most two rows a pair
    times = [[0.5] * _CODES**2 for _ in range(2)]  # unseen pairs count half
    for label, pair, n in counted:
        times[label][pair] += n
    if len({row["label"] for row in counted}) < 2:
        return [0.0] * _CODES**2
    from math import log

    totals = [[sum(t[a * _CODES : (a + 1) * _CODES]) for a in range(_CODES)] for t in times]
    return [
        round(log(times[1][p] / totals[1][p // _CODES]) - log(times[0][p] / totals[0][p // _CODES]), 4)
        for p in range(_CODES**2)
    ]


def log_likelihood_ratio(value: Column, model: list[float]) -> Column:
    """How much likelier a string is among secrets than among ordinary strings, as a natural log."""
    weights = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")  # folded to a constant
    start = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("ratio"))

    def add(state: Column, character: Column) -> Column:
        code = F.instr(F.lit(ALPHABET), character)
        ratio = F.get(weights, state["before"] * _CODES + code)
        return F.struct(code.alias("before"), (state["ratio"] + F.when(state["before"] < 0, 0.0).otherwise(ratio)).alias("ratio"))

    characters = F.filter(F.split(value, ""), lambda c: c != "")
    return F.aggregate(characters, start, add, lambda s: s["ratio"])


def find_secrets(docs: DataFrame, model: list[float], min_ratio: float = 12.0) -> DataFrame:
    """``doc_id, spans``: secrets of every whole text, by start and then kind.

    Spans of known formats (see ``FORMATS``) are kept as they are.  Other strings of 16 or more
    alphabet characters become ``random`` spans when the character model finds them at least
    ``exp(min_ratio)`` times likelier among secrets than among ordinary strings.  Offsets count code
    points and the end is exclusive.  Null and empty texts have no spans.
    """
    text = F.col("text")
    order = F.lit(",".join([*FORMATS, "random"]))
    candidates = F.filter(
        _of_kind(_spans(text, CANDIDATE, 0), "random", "value", 0),
        lambda s: log_likelihood_ratio(s["value"], model) >= min_ratio,
    )
    random = F.when(text.rlike(CANDIDATE), candidates).otherwise(F.array().cast(_NO_SPANS))
    known = texts_of(docs).select("doc_id", F.concat(known_formats(text), random).alias("spans"))
    ranked = F.transform("spans", lambda s: F.struct(s["start"], F.instr(order, s["kind"]), s["kind"].alias("kind"), s["end"].alias("end")))
    return known.select("doc_id", F.transform(
        F.array_sort(ranked), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    ).alias("spans"))
