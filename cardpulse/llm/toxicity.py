"""Toxic documents, found in spite of disguised spelling.

A disguised word ("1d1ot", "i d i o t", "idiooot") is read as the output of a
noisy channel: every character may stand for some letters, repeat the last one
or be mere filling. A Viterbi search over this lattice finds the letters that
are likeliest under a character model of the corpus. The restored words are
then scored by how often each one occurs in toxic and in clean documents.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.words import slices
from cardpulse.session import materialize

# what a character may stand for besides itself
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "*": "aeiou", "#": "aeiou",
}
FILLING = "-_.*~^'`,:;/\\# "
LETTERS = "abcdefghijklmnopqrstuvwxyz"
LEET, REPEAT, FILL, NEVER = 1.0, 1.5, 0.5, 1e9
_SEPARATOR = r"[ \t.\-_*~]"
#: single characters in a row, or a run with disguising characters inside
TOKEN = regex.compile(
    rf"(?<![^\s])[\p{{L}}\d@$!|+](?:{_SEPARATOR}{{1,3}}[\p{{L}}\d@$!|+]){{2,}}(?![^\s.,!?])|[^\s]+"
)
#: a token that can be part of single characters in a row
SINGLE = regex.compile(rf"{_SEPARATOR}*(?:[\p{{L}}\d@$!|+](?:[.,!?\-_*~]|$)|$)")
SEPARATORS = regex.compile(_SEPARATOR)
PLAIN = regex.compile(r"\p{L}+")
DOUBLED = regex.compile(r"(.)\1+")
EDGE = regex.compile(r"^[^\p{L}\d@$]+|[^\p{L}\d]+$")
TRIPLE = re.compile(r"(.)\1\1")  # all that can be suspect in a token of letters alone
SUSPECT = regex.compile(r"(\p{L})\1\1|[a-z][^\p{L}\s]+[a-z]|^[\d@$]+[a-z]{2}|[a-z]{2}[\d]+$")


class Channel:
    """The decoder for a 27 by 27 table of log probabilities of a letter after
    a letter; the last row and column stand for the edge of a word."""

    def __init__(self, model: np.ndarray):
        self.model = model

    @staticmethod
    @lru_cache(maxsize=4096)
    def costs(c: str) -> tuple[np.ndarray, float]:
        """Cost of each letter for a character, and of skipping it."""
        out = np.full(26, NEVER)
        for x in DISGUISES.get(c, ""):
            out[LETTERS.index(x)] = LEET
        if c in LETTERS:
            out[LETTERS.index(c)] = 0.0
        return out, FILL if c in FILLING else NEVER

    def restore(self, words: list[str]) -> list[str]:
        """The likeliest letters of each word; a word with characters that
        stand for no letter is returned as it is."""
        out = list(words)
        readable = [i for i, w in enumerate(words) if w and all(c in LETTERS or c in DISGUISES or c in FILLING for c in w)]
        readable.sort(key=lambda i: len(words[i]))
        i = 0
        while i < len(readable):  # words of like length together, in blocks of bounded size
            n = max(1, min(4096, (1 << 18) // len(words[readable[i]])))
            block = readable[i : i + n]
            while len(block) > 1 and len(words[block[-1]]) > 2 * len(words[block[0]]) + 8:
                block = block[: len(block) // 2]
            for k, text in zip(block, self._decode([words[k] for k in block])):
                out[k] = text or words[k]
            i += len(block)
        return out

    def _decode(self, words: list[str]) -> list[str]:
        size = np.array([len(w) for w in words])
        n, longest = len(words), int(size.max())
        best = np.full((n, 27), NEVER)
        best[:, 26] = 0.0
        back = np.full((longest, n, 26), -1, np.int8)
        cost_of_next = -self.model
        for t in range(longest):
            live = np.flatnonzero(size > t)
            pairs = [self.costs(words[k][t]) for k in live]
            emit, skip = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
            moved = best[live][:, :, None] + cost_of_next[None, :, :26]
            source = moved.argmin(1)
            move = np.take_along_axis(moved, source[:, None], 1)[:, 0] + emit
            stay = best[live]
            stay[:, :26] += np.minimum(np.where(emit < NEVER, REPEAT + emit, NEVER), skip[:, None])
            stay[:, 26] += skip
            step = np.where(move < stay[:, :26], source, -1)
            back[t, live] = step
            best[live] = np.c_[np.minimum(move, stay[:, :26]), stay[:, 26]]
        at = (best[:, :26] + cost_of_next[:26, 26]).argmin(1)
        out = []
        for k in range(n):
            letters, y = [], int(at[k])
            for t in range(int(size[k]) - 1, -1, -1):
                if y == 26:
                    break
                before = int(back[t, k, y])
                if before >= 0:
                    letters.append(LETTERS[y])
                    y = before
            out.append("".join(reversed(letters)))
        return out


def _spaced(tokens: list[str], single: dict[str, int]) -> bool:
    """Whether three or more single characters stand in a row, in several of
    ``tokens``; ``single`` has the characters of each token that can be part."""
    last, length = -2, 0
    for i in [i for i, token in enumerate(tokens) if token in single]:
        length = single[tokens[i]] + (length if i == last + 1 else 0)
        if length >= 3 and i == last + 1:
            return True
        last = i
    return False


def _tokens(texts: list[str | None]) -> list[list[str]]:
    """The tokens of each text in lower case, single characters in a row as one."""
    lowered = [(text or "").lower() for text in texts]
    found = [text.split() for text in lowered]
    # of several letters and nothing else, none is a single character
    short = [token for token in set().union(*found) if len(token) == 1 or not token.isalpha()]
    single = {token: len(SEPARATORS.sub("", token)) for token in short if SINGLE.match(token)}
    return [TOKEN.findall(text) if _spaced(tokens, single) else tokens for text, tokens in zip(lowered, found)]


def _readings(tokens: set[str], channel: Channel) -> dict[str, list[str]]:
    """The words of each token, disguised ones restored."""
    read: dict[str, list[str]] = {}
    suspects: dict[str, list[tuple[list[str], int]]] = {}
    for token in tokens:
        words = read[token] = []
        for part in [token] if token.isalpha() else TOKEN.findall(token):
            plain = part.isalpha()
            core = part if plain else EDGE.sub("", part)
            if TRIPLE.search(core) if plain else SUSPECT.search(core) or " " in core:
                suspects.setdefault(core, []).append((words, len(words)))
                words.append(core)
            else:
                words += [part] if plain else PLAIN.findall(core)
    for places, word in zip(suspects.values(), channel.restore(list(suspects))):
        for words, i in places:
            words[i] = word
    return read


def restored_words(texts: list[str | None], channel: Channel) -> list[list[str]]:
    """The words of each text in lower case, disguised ones restored. Each
    distinct token is read once."""
    found = _tokens(texts)
    read = _readings(set().union(*found), channel)
    return [list(chain.from_iterable(map(read.__getitem__, tokens))) for tokens in found]


def character_model(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log probabilities of a letter after a letter, from all plain words."""

    def counted(batches):
        total = np.zeros(27 * 27, np.int64)
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                if text:
                    raw = np.frombuffer(text.lower().encode(), np.uint8).astype(np.int64) - 97
                    code = np.r_[26, np.where((raw >= 0) & (raw < 26), raw, 26), 26]
                    total += np.bincount(code[:-1] * 27 + code[1:], minlength=27 * 27)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(np.arange(27 * 27), pa.int32()), "n": pa.array(total)})

    rows = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(counted, "pair int, n long")
    table = np.zeros(27 * 27)
    for r in rows.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[r["pair"]] = r["n"]
    table = table.reshape(27, 27) + 0.5
    table[26, 26] = 0.5
    return np.log(table / table.sum(1, keepdims=True))


MOST_LABELLED = 40_000  # documents that the word risks are learned from


def word_risks(labelled: DataFrame, model: np.ndarray, most_rows: int = MOST_LABELLED, prior: float = 10.0) -> dict[str, float]:
    """For each telling word, the share of toxic documents among those with it.

    ``labelled`` has ``id, text, toxic``. At most about ``most_rows`` rows are
    used, drawn by a hash. A word counts once for each word that it follows,
    so that copies of a document count once. Every share starts from the
    overall one with the weight of ``prior`` occurrences, which keeps words
    with little evidence low.
    """
    rows = labelled.where("toxic is not null")
    total = rows.count()
    if total > most_rows:
        rows = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < (most_rows << 20) // total)

    def contexts(batches):
        channel = Channel(model)
        for batch in slices(batches, "text"):
            toxic = batch.column("toxic").to_pylist()
            seen = {
                (before, word, label)
                for label, words in zip(toxic, restored_words(batch.column("text").to_pylist(), channel))
                for before, word in zip(["", *words], words)
            }
            if seen:
                before, word, label = zip(*seen)
                yield pa.RecordBatch.from_pydict({"before": pa.array(before), "word": pa.array(word), "toxic": pa.array(label, pa.int32())})

    pairs = rows.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(contexts, "before string, word string, toxic int").distinct()
    counts = materialize(pairs.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    sums = counts.agg(F.sum("bad"), F.sum("n")).first()
    base = (sums[0] or 0) / max(1, sums[1] or 0)
    share = (F.col("bad") + F.lit(prior * base)) / (F.col("n") + F.lit(prior))
    risks = {r["word"]: r["share"] for r in counts.select("word", share.alias("share")).where("share >= 0.2").collect()}
    # the channel may take a doubled letter for a repeated one
    for word, risk in list(risks.items()):
        single = DOUBLED.sub(r"\1", word)
        risks[single] = max(risk, risks.get(single, 0.0))
    # "1" may be an i or an l: what the channel reads in a disguised word counts like the word
    signs = {x: sign for sign, letters in reversed(DISGUISES.items()) if len(letters) < 5 for x in letters}
    forms = {}
    for word, risk in risks.items():
        if risk >= 0.5 and len(word) > 3:
            changed = [word.replace(x, signs[x]) for x in set(word) & set(signs)]
            forms |= dict.fromkeys([*changed, "".join(signs.get(x, x) for x in word)], risk)
    for reading, risk in zip(Channel(model).restore(list(forms)), forms.values()):
        risks.setdefault(reading, risk)
    return risks


class Scorer:
    """The largest risk among the restored words of each text. Tokens met
    before are not read again, up to ``MOST_KEPT`` of them."""

    MOST_KEPT = 1 << 18

    def __init__(self, model: np.ndarray, risks: dict[str, float]):
        self.channel, self.risks = Channel(model), risks
        self.known: dict[str, float] = {}

    def worst(self, texts: list[str | None]) -> pa.Array:
        found = _tokens(texts)
        new = _readings(set().union(*found) - self.known.keys(), self.channel)
        for token, words in new.items():
            self.known[token] = max([self.risks.get(w, 0.0) for w in words], default=0.0)
        out = pa.array([max(map(self.known.__getitem__, tokens), default=0.0) for tokens in found], pa.float64())
        if len(self.known) > self.MOST_KEPT:
            for token in new:
                del self.known[token]
        return out


def without_toxic(docs: DataFrame, model: np.ndarray, risks: dict[str, float], least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, whose ``text`` scores below ``least``."""
    sent = docs.sparkSession.sparkContext.broadcast((model, risks))

    def kept(batches):
        scorer = Scorer(*sent.value)
        for batch in slices(batches, "text"):
            yield batch.filter(pa.compute.less(scorer.worst(batch.column("text").to_pylist()), least))

    return docs.mapInArrow(kept, docs.schema)


def score(docs: DataFrame, model: np.ndarray, risks: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score`` for each row: the largest risk of its restored words.

    Null and empty texts, and texts without a telling word, score 0. Repeated
    rows and null ids are scored like any others; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model, risks))

    def scored(batches):
        scorer = Scorer(*sent.value)
        for batch in slices(batches, "text"):
            worst = scorer.worst(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), worst], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double")


def fitted(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELLED) -> tuple[np.ndarray, dict[str, float]]:
    """The character model of ``docs`` and the word risks from ``labels``
    (``doc_id, toxic``).

    At most about ``most_labels`` labelled ids are used, drawn by a hash before
    any text is read. So few can be sent to every task, and no text is moved.
    """
    model = character_model(docs)
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    total = marks.count()
    if total > most_labels:
        marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (most_labels << 20) // total)
    marks = F.broadcast(marks.withColumnRenamed("doc_id", "id"))
    return model, word_risks(docs.select(F.col("doc_id").alias("id"), "text").join(marks, "id"), model)
