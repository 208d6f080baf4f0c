"""Secrets in texts: known patterns, and strings that look random.

Assignments to password-like names, access key ids and long hexadecimal runs
are found by pattern. Other long tokens are judged by two character Markov
models, one of random strings and one of ordinary identifiers, through their
log-likelihood ratio. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z][A-Za-z_-]{7,}"
KINDS = ["assign", "access", "hex", "random"]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET) + 1
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
MARK = "[SECRET]"


def _codes(token: Column) -> Column:
    """The place of each character in the alphabet, from 1; 0 for others."""
    return F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _spans(text: Column, kind: str, pattern: str, holds) -> Column:
    """Start and end of the matches of a pattern for which ``holds`` is true.

    The text between the matches gives their places: it is split at them.
    """
    rank = KINDS.index(kind)
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind")))
        found = F.when(piece["hit"].isNotNull() & holds(piece["hit"]), F.concat(done["spans"], span.cast(SPANS))).otherwise(done["spans"])
        return F.struct(end.cast("long").alias("at"), found.alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step)["spans"]).otherwise(none)


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each character after another, from
    ``value, random`` (true for random strings, false for identifiers).

    Null values count for nothing; without samples all ratios are 0.
    """
    codes = samples.where("value is not null and random is not null").select("random", F.concat(F.array(F.lit(0)), _codes(F.col("value"))).alias("codes"))
    pairs = F.transform(F.slice("codes", 2, F.size("codes")), lambda c, i: F.get("codes", i) * STATES + c)
    counted = codes.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect()
    tables = {True: [0] * STATES**2, False: [0] * STATES**2}
    for r in counted:
        tables[r["random"]][r["pair"]] = r["count"]
    chances = {k: _chances(t) for k, t in tables.items()}
    return [math.log(x) - math.log(y) for x, y in zip(chances[True], chances[False])]


def _chances(counts: list[int], weight: float = 8.0) -> list[float]:
    """The probability of each character after each other one; pairs without
    counts follow the frequency of the second character."""
    total = sum(counts)
    single = [(sum(counts[c::STATES]) + 0.5) / (total + 0.5 * STATES) for c in range(STATES)]
    out = []
    for i in range(0, STATES**2, STATES):
        row = counts[i : i + STATES]
        out += [(n + weight * single[c]) / (sum(row) + weight) for c, n in enumerate(row)]
    return out


def samples(docs: DataFrame, most_rows: int = 2000) -> DataFrame:
    """Labelled samples: words of about ``most_rows`` documents, drawn by
    hash, as identifiers; digests in base 64 and base 16 as random strings."""
    share = min(1.0, most_rows / max(1, docs.count()))
    drawn = docs.select(F.col("text").cast("string").alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    words = drawn.select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("value"), F.lit(False).alias("random"))
    strings = F.array(digest, F.upper(digest), F.base64(F.unhex(digest)), F.base64(F.unhex(F.sha2(digest, 512))))
    return words.union(drawn.select(F.explode(strings), F.lit(True)))


def secret_spans(text: Column, ratios: list[float], least: float = 0.7) -> Column:
    """All spans of a text by start, then kind: ``start, rank, end, kind``, in
    code points with the end exclusive. A null text has none.

    A token is random if its mean log-likelihood ratio is at least ``least``;
    tokens that the patterns' matches cover completely are left to those.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    known = F.concat(
        _spans(text, "assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 12),
        _spans(text, "access", ACCESS, lambda m: F.lit(True)), _spans(text, "hex", HEX, lambda m: F.lit(True)),
    )
    table = F.lit(ratios)

    def is_random(token: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
        total = F.aggregate(_codes(token), start, lambda a, c: F.struct(c.alias("last"), (a["sum"] + F.get(table, a["last"] * STATES + c)).alias("sum")))
        return total["sum"] >= F.length(token) * least

    guessed = _spans(text, "random", CANDIDATE, is_random)
    ordered = F.array_sort(known)

    def covered(g: Column) -> Column:
        reached = F.aggregate(ordered, g["start"], lambda at, k: F.when(k["start"] <= at, F.greatest(at, k["end"])).otherwise(at))
        return reached >= g["end"]

    return F.array_sort(F.concat(known, F.filter(guessed, lambda g: ~covered(g))))


def with_spans(docs: DataFrame, ratios: list[float], name: str = "secrets") -> DataFrame:
    """``docs`` with the spans of its ``text`` in a new column ``name``."""
    return docs.withColumn(name, secret_spans(F.col("text"), ratios))


def redact(text: Column, spans: Column) -> Column:
    """The text with a mark in place of each span; overlapping ones get one."""

    def step(done: Column, span: Column) -> Column:
        before = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(MARK))
        out = F.when(span["start"] >= done["at"], before).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"].cast("int")).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step)
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)
