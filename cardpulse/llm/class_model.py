"""Perplexity of texts under a class-based bigram model.

Every word has a class. The most frequent words get theirs by exchange: in every
round each word moves to the class whose neighbours on both sides fit its own
best. Then each other word is put into a class by the same rule. The end of a
text is a class of its own. A token's probability is that of its class after the
last one, times that of the word in its class.

Words, counts and classes stay in a Spark table. A bounded number of frequent
words is also sent to all tasks, so that only rarer ones have to be joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.words import slices, words_of
from cardpulse.session import materialize

END = 1  # stands for the end of a text among the hashes of words
MOST_FREQUENT = 4096  # words whose classes are settled first
MOST_SENT = 1 << 18  # words that are sent to every task: 6 MB
CLASSES = 32
# OTHER: words without a class, which are those not put into one yet, and later those never seen
ENDS, OTHER, STATES = CLASSES, CLASSES + 1, CLASSES + 2
JOINED = 255  # the state of a word that is looked up in the table


@dataclass
class ClassModel:
    """words, counts, classes: the words sent to tasks, by hash; moves: log10
    probability of a class after a class; sizes: tokens of each class; words of
    the corpus and different ones: tokens, types."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    moves: np.ndarray
    sizes: np.ndarray
    tokens: int
    types: int

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Where each token is among the sent words, or -1."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, -1)

    def states(self, tokens: np.ndarray, places: np.ndarray, other: int = OTHER) -> np.ndarray:
        known = self.classes[places] if len(self.words) else np.full(len(tokens), other)
        return np.where(tokens == END, ENDS, np.where(places >= 0, known, other))

    def logs(self, count: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of words by their counts: among all words,
        smoothed, and in their class. One never seen is one of many."""
        inside = np.log10(np.maximum(count, 1) / np.maximum(self.sizes[states], 1))
        return np.log10(count + 1) - np.log10(self.tokens + self.types + 1), np.where(count > 0, inside, -np.log10(self.types + 1))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, each text with its end, and where texts start."""
    found = words_of(column)
    tokens = np.insert(found.hashes(lower=True).astype(np.int64), found.first[1:], END)
    return tokens, found.first + np.arange(len(found.first))


def _sums(texts: DataFrame, model: ClassModel, cells: int, count) -> np.ndarray:
    """Counts of a bounded number of cells, over all texts."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def counted(batches):
        total = np.zeros(cells, np.int64)
        for batch in slices(batches, "text"):
            tokens, _ = _tokens(batch.column("text"))
            if len(tokens):
                places = sent.value.places(tokens)
                total += np.bincount(count(places, sent.value.states(tokens, places)), minlength=cells + 1)[:cells]
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cell, pa.int64()), "n": total[cell]})

    table = texts.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(cells)
    out[table.column("cell").to_numpy()] = table.column("n").to_numpy()
    return out


def _fitting(contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Log probability of each neighbour, on either side, for each class."""
    totals = np.full((CLASSES, contexts.shape[1]), 0.1)
    np.add.at(totals, classes, contexts)
    return np.log(totals / totals.sum(1, keepdims=True))


def exchange(contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move each word to the class under which its neighbours are likeliest."""
    return (contexts @ _fitting(contexts, classes).T).argmax(1)


def _placed(texts: DataFrame, model: ClassModel, fitting: np.ndarray) -> DataFrame:
    """``word, count, class`` of all words that ``model`` does not hold: the
    class under which the neighbours of all their occurrences are likeliest."""
    sent = texts.sparkSession.sparkContext.broadcast(model)
    bits = (model.tokens >> 20).bit_length()  # about a million occurrences in a range of hashes

    def occurrences(batches):
        for batch in slices(batches, "text", 1 << 24):
            tokens, _ = _tokens(batch.column("text"))
            states = sent.value.states(tokens, sent.value.places(tokens)).astype(np.uint8)
            at = np.flatnonzero(states == OTHER)
            bucket = tokens[at] & ((1 << bits) - 1)
            order = np.argsort(bucket, kind="stable")
            at, bucket = at[order], bucket[order]
            cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(at) else np.zeros(1, np.int64)
            columns = {"word": tokens[at], "before": np.r_[np.uint8(ENDS), states][at], "after": np.r_[states, np.uint8(ENDS)][at + 1]}
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[cuts[:-1]], pa.int64())} | {
                name: pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for name, x in columns.items()
            })

    def best(table: pa.Table) -> pa.Table:
        word, before, after = [
            np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
            for name, kind in (("word", np.int64), ("before", np.uint8), ("after", np.uint8))
        ]
        order = np.argsort(word)
        word, before, after = word[order], before[order], after[order]
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        fits = [np.add.reduceat(x[:STATES][before] + x[STATES:][after], first) for x in fitting]
        return pa.table({"word": word[first], "count": np.diff(np.r_[first, len(word)]), "class": np.argmax(fits, axis=0)})

    found = texts.mapInArrow(occurrences, "bucket long, word binary, before binary, after binary")
    return found.groupBy("bucket").applyInArrow(best, "word long, count long, class long")


def _most_frequent(vocabulary: DataFrame, most: int) -> DataFrame:
    """The words above the least power of two that at most ``most`` words reach."""
    level = F.floor(F.log2("count"))
    least, total = 64, 0
    for r in vocabulary.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        total += r["n"]
        if total > most:
            break
        least = r["level"]
    return vocabulary.where(level >= least)


def _read(rows: DataFrame, model: ClassModel, vocabulary: DataFrame) -> DataFrame:
    """The tokens of each text of ``rows`` (``doc_id, text``): their states, sums
    over the sent words, and ``found``, the class and count of each other word in
    order. Rows are numbered, so null and repeated ids do no harm."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def read(batches):
        model = sent.value
        for batch in slices(batches, "text"):
            tokens, first = _tokens(batch.column("text"))
            places = model.places(tokens)
            states = model.states(tokens, places, JOINED)
            here = states != JOINED
            count = np.where(tokens == END, int(model.sizes[ENDS]), model.counts[places] if len(model.words) else 0)
            sums = [np.add.reduceat(np.where(here, x, 0), first[:-1]) for x in (count > 0, *model.logs(count, states * here))]
            spans = list(zip(first[:-1].tolist(), first[1:].tolist()))
            yield pa.RecordBatch.from_pydict({
                "number": batch.column("number"), "doc_id": batch.column("doc_id"), "n_tokens": np.diff(first),
                "known": sums[0].astype(np.int64), "single": sums[1], "inside": sums[2],
                "states": pa.array([states[a:b].astype(np.uint8).tobytes() for a, b in spans], pa.binary()),
                "words": pa.array([tokens[a:b][~here[a:b]] for a, b in spans], pa.list_(pa.int64())),
            })

    numbered = rows.select(F.monotonically_increasing_id().alias("number"), "doc_id", "text")
    texts = materialize(numbered.mapInArrow(
        read, "number long, doc_id long, n_tokens long, known long, single double, inside double, states binary, words array<long>"
    ))
    words = texts.select("number", F.posexplode("words").alias("at", "word")).join(vocabulary, "word", "left")
    entry = F.struct("at", F.coalesce("class", F.lit(OTHER)).cast("int").alias("class"), F.coalesce("count", F.lit(0)).alias("count"))
    found = words.groupBy("number").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    return texts.drop("words").join(found, "number", "left")


def _states(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The states of all tokens, which of them were joined, and their counts."""
    states = np.frombuffer(b"".join(batch.column("states").to_pylist()), np.uint8).astype(np.int64)
    joined, found = states == JOINED, batch.column("found").flatten()
    states[joined] = found.field("class").to_numpy()
    return states, joined, found.field("count").to_numpy()


def fit(texts: DataFrame, rounds: int = 3, frequent: int = MOST_FREQUENT, most_sent: int = MOST_SENT) -> tuple[ClassModel, DataFrame]:
    """The model of the column ``text``, and the table ``word, count, class``."""

    def counted(batches):
        for batch in slices(batches, "text", 1 << 24):
            words, n = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words, "n": n.astype(np.int64)})

    counts = materialize(texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("count")))
    types, tokens, once = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") == 1)).first()
    top = counts.where(F.col("word") != END).orderBy(F.desc("count"), "word").limit(frequent).collect()
    classes = {r["word"]: i % CLASSES for i, r in enumerate(top)}
    top.sort(key=lambda r: r["word"])
    words = np.array([r["word"] for r in top], np.int64)
    model = ClassModel(
        words, np.array([r["count"] for r in top], np.int64), np.array([classes[w] for w in words.tolist()], np.int64),
        np.zeros((STATES, STATES)), np.zeros(STATES), tokens, types,
    )
    width = 2 * STATES

    def neighbours(places, states):
        before, after = np.r_[ENDS, states[:-1]], np.r_[states[1:], ENDS]
        cells = np.r_[places * width + before, places * width + STATES + after]
        return np.where(np.r_[places, places] >= 0, cells, len(words) * width)

    contexts = np.zeros((len(words), width))
    for _ in range(rounds if len(words) else 0):
        contexts = _sums(texts, model, len(words) * width, neighbours).reshape(-1, width)
        model.classes = exchange(contexts, model.classes)
    settled = texts.sparkSession.createDataFrame(pa.table({"word": model.words, "count": model.counts, "class": model.classes}))
    vocabulary = materialize(settled.union(_placed(texts, model, _fitting(contexts, model.classes))))

    sent = _most_frequent(vocabulary, most_sent).toArrow().sort_by("word")
    model.words, model.counts, model.classes = [sent.column(c).to_numpy() for c in ("word", "count", "class")]

    def moves(batches):
        total = np.zeros(STATES**2, np.int64)
        for batch in slices(batches, "states"):
            states, _, _ = _states(batch)
            total += np.bincount(np.r_[ENDS, states[:-1]] * STATES + states, minlength=STATES**2)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(STATES**2), "n": total})

    read = _read(texts.select(F.lit(None).cast("long").alias("doc_id"), "text"), model, vocabulary).select("states", "found")
    table = read.mapInArrow(moves, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(STATES**2)
    pairs[table.column("cell").to_numpy()] = table.column("n").to_numpy()
    pairs = pairs.reshape(STATES, STATES)
    model.sizes = pairs.sum(0)
    # a new word is about as likely as the words that were seen once
    likely = model.sizes + 1 + once * (np.arange(STATES) == OTHER)
    model.moves = np.log10((pairs + 5 * likely / likely.sum()) / (pairs.sum(1, keepdims=True) + 5))
    return model, vocabulary


def score(docs: DataFrame, model: ClassModel, vocabulary: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, unigram, score``: the tokens of each text
    with its end, those of the vocabulary, and the log10 probability under
    smoothed single words and under the model.

    Null and empty texts consist of their end alone. Null and repeated ids do
    no harm; further columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        model = sent.value
        for batch in slices(batches, "states"):
            states, joined, count = _states(batch)
            n = batch.column("n_tokens").to_numpy()
            first = np.cumsum(n) - n
            more = np.zeros((3, len(states)))
            more[:, joined] = count > 0, *model.logs(count, states[joined])
            more[2] += model.moves[np.r_[ENDS, states[:-1]], states]
            known, single, inside = np.add.reduceat(more, first, axis=1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": n, "n_known": batch.column("known").to_numpy() + known.astype(np.int64),
                "unigram": batch.column("single").to_numpy() + single, "score": batch.column("inside").to_numpy() + inside,
            })

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return _read(rows, model, vocabulary).mapInArrow(scored, "doc_id long, n_tokens long, n_known long, unigram double, score double")
