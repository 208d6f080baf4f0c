"""Phrases whose words occur together far more often than apart.

All phrases of up to three words are counted through suffix trees, cut at that
depth, that are never built as a whole:

1. A first scan counts the words. Suffixes (a word and the two after it) are
   dealt to groups by their first word, so that a group fits a memory budget.
2. A word with too many suffixes for that is a longer prefix: its suffixes are
   dealt by two words, and by all three where a pair is still too frequent. A
   second scan, of frequent words alone, finds those pairs.
3. A third scan sends the suffixes to their groups, equal ones of a task as one
   with a count. Each group builds the subtrees of its prefixes by itself: its
   suffixes are sorted, equal ones are a leaf, and the total of a phrase is the
   sum over the leaves below it.

Words are 64-bit hashes of the language and the lower-cased word on the way,
and the table of word counts turns them back into text. Two words of one hash
would count as one.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.words import Words, mix, slices, words_of
from cardpulse.operators.scan import top_k
from cardpulse.session import materialize

UNKNOWN_LANGUAGE = "und"
GROUP_SUFFIXES = 1 << 20  # suffixes that one subtree group holds in memory
MOST_PREFIXES = 1 << 20  # longer prefixes that are sent to every task: 8 MB

BREAK = 10
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\x0a\x0b\x0c\x0d")] = BREAK


@dataclass
class _Tokens:
    """The words of a batch with their ids; ``follows`` tells whether the next
    word stands in the same piece of text."""

    words: Words
    text: np.ndarray
    ids: np.ndarray
    follows: np.ndarray


def _tokens(batch: pa.RecordBatch) -> _Tokens:
    column = batch.column("text").cast(pa.large_binary()).fill_null(b"")
    _, offsets, raw = column.buffers()
    plain = _PLAIN[np.frombuffer(raw, np.uint8)] if raw is not None else np.empty(0, np.uint8)
    words = words_of(pa.Array.from_buffers(pa.large_binary(), len(column), [None, offsets, pa.py_buffer(plain)], offset=column.offset))
    text = np.repeat(np.arange(len(column)), np.diff(words.first))
    langs = batch.column("lang").dictionary_encode()
    salts = [hashlib.blake2b(x.encode(), digest_size=8).digest() for x in langs.dictionary.to_pylist()]
    salt = np.frombuffer(b"".join(salts), np.uint64)[langs.indices.to_numpy()]
    ids = mix(words.hashes(lower=False) ^ salt[text])
    breaks = np.cumsum(words.data == BREAK)[words.start]
    follows = np.zeros(len(ids), bool)
    follows[:-1] = (text[1:] == text[:-1]) & (breaks[1:] == breaks[:-1])
    return _Tokens(words, text, ids, follows)


def _texts_of(words: Words, which: np.ndarray) -> pa.Array:
    """Some of the words as strings."""
    start, size = words.start[which], words.end[which] - words.start[which]
    offsets = np.zeros(len(which) + 1, np.int64)
    np.cumsum(size, out=offsets[1:])
    data = words.data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def _word_counts(texts: DataFrame) -> DataFrame:
    """id, lang, word and n of every word."""

    def count(batches):
        for batch in slices(batches, "text"):
            found = _tokens(batch)
            ids, first, n = np.unique(found.ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids.astype(np.int64)), "lang": batch.column("lang").take(pa.array(found.text[first])),
                "word": _texts_of(found.words, first), "n": pa.array(n.astype(np.int64)),
            })

    counted = texts.mapInArrow(count, "id long, lang string, word string, n long")
    return materialize(counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))


def _pair_counts(texts: DataFrame, among: np.ndarray) -> DataFrame:
    """w1, w2 and n of every pair of neighbours that are both in ``among``."""
    shared = texts.sparkSession.sparkContext.broadcast(among)

    def count(batches):
        among = shared.value
        for batch in slices(batches, "text"):
            found = _tokens(batch)
            at = np.minimum(np.searchsorted(among, found.ids), len(among) - 1)
            known = among[at] == found.ids
            i = np.flatnonzero(found.follows[:-1] & known[:-1] & known[1:]) if len(at) else at
            pairs, n = np.unique(at[i] * len(among) + at[i + 1], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "w1": pa.array(among[pairs // len(among)].astype(np.int64)),
                "w2": pa.array(among[pairs % len(among)].astype(np.int64)), "n": pa.array(n.astype(np.int64)),
            })

    return texts.mapInArrow(count, "w1 long, w2 long, n long").groupBy("w1", "w2").agg(F.sum("n").alias("n"))


def _pair(w1: np.ndarray, w2: np.ndarray) -> np.ndarray:
    return mix(w1 * np.uint64(3) + w2)


def _is_in(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``some``."""
    if not len(some):
        return np.zeros(len(values), bool)
    return some[np.minimum(np.searchsorted(some, values), len(some) - 1)] == values


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for x in columns:
        new[1:] |= x[1:] != x[:-1]
    return new


def _dealt(found: _Tokens, bits: int, words: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
    """The suffixes of a batch for each group, sorted and packed: a word is
    written only where it differs from that of the suffix before."""
    i = np.flatnonzero(found.follows)
    w1, w2, w3 = found.ids[i], found.ids[i + 1], np.zeros(len(i), np.uint64)
    longer = found.follows[i + 1]
    w3[longer] = found.ids[i[longer] + 2]
    prefix, often = w1.copy(), _is_in(w1, words)
    prefix[often] = _pair(w1[often], w2[often])
    often[often] = _is_in(prefix[often], pairs)
    prefix[often] = _pair(prefix[often], w3[often])
    group = (prefix >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(i), np.int64)

    order = np.lexsort((w3, w2, w1, group))
    group, w1, w2, w3 = group[order], w1[order], w2[order], w3[order]
    leaf = np.flatnonzero(_changes(group, w1, w2, w3))
    n = np.diff(np.r_[leaf, len(group)]).astype(np.int32)
    group, w1, w2, w3 = group[leaf], w1[leaf], w2[leaf], w3[leaf]
    new1, new2 = _changes(group, w1), _changes(group, w1, w2)
    cuts = np.flatnonzero(_changes(group))
    spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(group)]))
    return pa.RecordBatch.from_pydict({
        "group": pa.array(group[cuts]),
        "new": pa.array([(new1[a:b] + 2 * new2[a:b]).astype(np.uint8).tobytes() for a, b in spans], pa.binary()),
        "w1": pa.array([w1[a:b][new1[a:b]].tobytes() for a, b in spans], pa.binary()),
        "w2": pa.array([w2[a:b][new2[a:b]].tobytes() for a, b in spans], pa.binary()),
        "w3": pa.array([w3[a:b].tobytes() for a, b in spans], pa.binary()),
        "n": pa.array([n[a:b].tobytes() for a, b in spans], pa.binary()),
    })


def _subtrees(table: pa.Table, least: int, pairs: np.ndarray) -> pa.Table:
    """Phrases of two and three words with ``least`` occurrences or more, from
    the suffixes of one group. Pairs that are spread over groups are left out."""

    def joined(name, kind):
        return np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)

    new, w3, n = joined("new", np.uint8), joined("w3", np.uint64), joined("n", np.int32).astype(np.int64)
    w1 = joined("w1", np.uint64)[np.cumsum(new & 1) - 1]
    w2 = joined("w2", np.uint64)[np.cumsum(new >> 1) - 1]
    order = np.lexsort((w3, w2, w1))
    w1, w2, w3, n = w1[order], w2[order], w3[order], n[order]
    leaf = np.flatnonzero(_changes(w1, w2, w3))
    total = np.add.reduceat(n, leaf)
    w1, w2, w3 = w1[leaf], w2[leaf], w3[leaf]
    node = np.flatnonzero(_changes(w1, w2))
    below = np.add.reduceat(total, node)
    long = (total >= least) & (w3 != 0)
    node = node[below >= least]
    below = below[below >= least]
    whole = ~_is_in(_pair(w1[node], w2[node]), pairs)
    node, below = node[whole], below[whole]
    return pa.table({
        "w1": np.r_[w1[node], w1[long]].astype(np.int64), "w2": np.r_[w2[node], w2[long]].astype(np.int64),
        "w3": pa.array(np.r_[np.zeros(len(node), np.uint64), w3[long]].astype(np.int64)),
        "n": np.r_[below, total[long]],
    })


def _phrases(texts: DataFrame, counts: DataFrame, least: int, group_suffixes: int) -> tuple[DataFrame, DataFrame]:
    """Frequent pairs (w1, w2, n) and triples (w1, w2, w3, n)."""
    spark = texts.sparkSession
    amount = counts.agg(F.sum("n")).first()[0] or 0
    bits = (4 * amount // group_suffixes).bit_length()
    limit = max(group_suffixes // 4, amount // MOST_PREFIXES)
    words = counts.where(F.col("n") > limit).select("id").toArrow().column("id").to_numpy().astype(np.uint64)
    words = np.sort(words)
    spread = None
    pairs = np.empty(0, np.uint64)
    if len(words):
        spread = materialize(_pair_counts(texts, words).where(F.col("n") > limit))
        found = spread.select("w1", "w2").toArrow()
        pairs = np.sort(_pair(*[found.column(c).to_numpy().astype(np.uint64) for c in ("w1", "w2")]))
    shared = spark.sparkContext.broadcast((words, pairs))

    def deal(batches):
        for batch in slices(batches, "text", 1 << 23):
            yield _dealt(_tokens(batch), bits, *shared.value)

    dealt = texts.mapInArrow(deal, "group long, new binary, w1 binary, w2 binary, w3 binary, n binary")
    nodes = materialize(dealt.groupBy("group").applyInArrow(
        lambda table: _subtrees(table, least, shared.value[1]), "w1 long, w2 long, w3 long, n long"
    ))
    two = nodes.where("w3 = 0").select("w1", "w2", "n")
    return (two if spread is None else two.union(spread)), nodes.where("w3 <> 0")


def _score(a: str, left: str, right: str) -> Column:
    """A millionfold a² / (left * right), rounded down."""
    a, left, right = (f"cast({x} as decimal(16, 0))" for x in (a, left, right))
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({a} * {a})) div ({left} * {right})")


def collocations(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", *,
    least: int = 10, covered: int = 50, most: int = 2000, group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    A-Z count as a-z. Texts are split at ``.,;:!?`` and line ends into pieces,
    and these at spaces and tabs into words; a phrase lies within a piece. A
    phrase of two or three words with ``least`` occurrences or more is scored
    by its weakest cut: a million times the square of its occurrences, divided
    by those of both parts. It is left out if a longer one that contains it has
    ``covered`` percent of its occurrences.

    Returns for each language its ``most`` first phrases by score, occurrences
    and text: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences),
    ``l`` and ``r`` (those of its parts), ``n`` (all words of the language) and
    ``score``. Counts are exact up to 10^16 words. Null texts are empty, a null
    language is ``und``, repeated rows count each time, further columns are
    ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    counts = _word_counts(texts)
    pairs, triples = _phrases(texts, counts, least, group_suffixes)
    known = counts.where(F.col("n") >= least)

    def word(k: int, *more: str) -> DataFrame:
        return known.select(F.col("id").alias(f"w{k}"), F.col("n").alias(f"n{k}"), F.col("word").alias(f"word{k}"), *more)

    first = word(1, "lang")
    inside = triples.select("w1", "w2", "n").union(triples.select("w2", "w3", "n")).groupBy("w1", "w2").agg(F.max("n").alias("longer"))
    two = (
        pairs.join(inside, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
        .join(first, "w1").join(word(2), "w2")
        .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"),
                F.col("n1").alias("l"), F.col("n2").alias("r"), _score("n", "n1", "n2").alias("score"))
    )
    scored = (
        triples.join(pairs.select("w1", "w2", F.col("n").alias("n12")), ["w1", "w2"])
        .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23")), ["w2", "w3"])
        .join(first, "w1").join(word(2), "w2").join(word(3), "w3")
        .withColumn("early", _score("n", "n1", "n23")).withColumn("late", _score("n", "n12", "n3"))
    )
    later = F.col("late") < F.col("early")
    three = scored.select(
        "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("n").alias("a"),
        F.when(later, F.col("n12")).otherwise(F.col("n1")).alias("l"),
        F.when(later, F.col("n3")).otherwise(F.col("n23")).alias("r"), F.least("early", "late").alias("score"),
    )
    best = top_k(two.union(three), ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], most)
    total = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
