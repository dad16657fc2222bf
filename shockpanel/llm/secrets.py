"""Finding secrets: fixed patterns, and random-looking strings by character Markov models.

Two models give the probability of a character after the one before it: one
for random strings such as keys, one for ordinary words and identifiers. A
long string whose characters are likelier under the first is reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the least length of the match, or of the value for assignments.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
_LONG = r"[A-Za-z0-9+/_=-]{20,}"
_KINDS = ("assign", "access", "hex", "random")
_CODES = 128


def _places(text: Column, pattern: str, kind: int, keep) -> Column:
    """Leftmost matches of a pattern that do not overlap, as structs ``start, end, kind, value``.

    Positions are code points. They follow from the lengths of the matches and
    of the pieces between them, as Spark returns no positions itself.
    """
    shape = "array<struct<start: int, end: int, kind: int, value: string>>"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("out"))

    def add(state, pair):
        first = state["at"] + F.length(pair["b"])
        end = first + F.length(pair["m"])
        one = F.struct(first.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["m"].alias("value"))
        return F.struct(end.alias("at"), F.when(keep(pair["m"]), F.concat(state["out"], F.array(one))).otherwise(state["out"]).alias("out"))

    pairs = F.zip_with(found, between, lambda m, b: F.struct(m.alias("m"), b.alias("b")))
    # The last piece follows the last match and has no partner.
    walked = F.aggregate(F.slice(pairs, 1, F.size(found)), start, add)["out"]
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(F.array().cast(shape))


def base_spans(text: Column) -> Column:
    """Assignments of 8 or more characters, access keys of 16 or more and hex runs of 32 or more."""
    value = lambda m: F.regexp_extract(m, ASSIGN, 2)
    return F.concat(
        _places(text, ASSIGN, 0, lambda m: F.length(value(m)) >= 8),
        _places(text, ACCESS, 1, lambda m: F.length(m) >= 16),
        _places(text, HEX, 2, lambda m: F.lit(True)),
    )


def _codes(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.ascii(c))


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, random against ordinary.

    ``labelled`` has ``token`` and ``secret`` (boolean); other characters than
    ASCII are left out. The counts per pair, at most 128 times 128 of them, are
    all that reaches the driver. One is added to every count, so pairs that no
    sample holds decide little, and without samples all ratios are 0.
    """
    codes = labelled.where("token is not null and secret is not null").select("secret", _codes(F.col("token")).alias("c"))
    steps = codes.where(F.size("c") > 1).select(
        "secret", F.explode(F.zip_with(F.slice("c", 1, F.size("c") - 1), F.slice("c", 2, F.size("c")), lambda a, b: a * _CODES + b)).alias("pair")
    )
    counts = {True: {}, False: {}}
    for row in steps.where(F.col("pair") < _CODES * _CODES).groupBy("secret", "pair").count().collect():
        counts[row["secret"]][row["pair"]] = row["count"]
    alphabet = 66
    totals = {k: [alphabet + sum(c.get(a * _CODES + b, 0) for b in range(_CODES)) for a in range(_CODES)] for k, c in counts.items()}
    chance = lambda k, p: (counts[k].get(p, 0) + 1) / totals[k][p // _CODES]
    return [math.log(chance(True, p) / chance(False, p)) for p in range(_CODES * _CODES)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of an ASCII token; above 0 speaks for a random string."""
    # One string, turned into an array while the query is planned.
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum"))

    def add(state, code):
        step = F.coalesce(F.get(table, state["last"] * _CODES + code), F.lit(0.0))
        return F.struct(code.alias("last"), (state["sum"] + step).alias("sum"))

    codes = _codes(token)
    return F.aggregate(codes, start, add)["sum"] / F.greatest(F.size(codes) - 1, F.lit(1))


def weak_labels(docs: DataFrame, max_docs: int = 20_000) -> DataFrame:
    """Training tokens from documents: matches of the fixed patterns, and words of letters as ordinary ones.

    Takes all documents up to ``max_docs``, and a hash-chosen sample of about
    that many beyond. Every hit of the access and hex patterns and the value of
    every assignment with a digit is a secret.
    """
    share = min(1.0, max_docs / max(1, docs.count()))
    sample = docs.where(F.xxhash64("text") / F.lit(2.0**64) + 0.5 <= share)
    value = lambda s: F.coalesce(F.nullif(F.regexp_extract(s["value"], ASSIGN, 2), F.lit("")), s["value"])
    secret = sample.select(F.explode(F.transform(base_spans(F.col("text")), value)).alias("token"), F.lit(True).alias("secret"))
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z_]{5,}"), F.lit(0))
    return secret.where("token rlike '[0-9]'").union(sample.select(F.explode(words), F.lit(False)))


def scan_secrets(docs: DataFrame, ratios: list[float] | None = None, least: float = 0.5) -> DataFrame:
    """Secrets per document.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (of the fixed patterns' spans) and ``spans``,
    all spans as ``kind:start:end`` joined by commas, by start and then kind.
    Strings of 20 or more characters whose mean log-likelihood ratio is at
    least ``least`` are added as kind ``random`` where no other span overlaps.
    Without ``ratios`` the models are trained on the documents themselves. A
    null text counts as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ratios = ratios or train(weak_labels(docs))
    found = docs.select("doc_id", base_spans(F.col("text")).alias("base"), _places(F.col("text"), _LONG, 3, lambda m: F.lit(True)).alias("long"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    random = F.filter("long", lambda s: apart(s) & (randomness(s["value"], ratios) >= least))
    name = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, _KINDS)), s["kind"] + 1), s["start"], s["end"])
    listed = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))), name), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", random)).alias("spans"),
    )
