"""Byte-pair encoding of whole texts with a public vocabulary, and back.

The vocabulary file is one of the ``tokenizers`` library: lower-cased words
with an end mark, added tokens that are cut out of the text first. Words are
encoded many at a time: their symbols lie in one flat numpy array, a round
looks up the rank of all neighbouring pairs by binary search over the sorted
pair keys and merges the lowest pair of every word at once.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.words import slices

_NONE = np.int64(1) << 40


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """The tables of a vocabulary file, given as its JSON text."""

    def __init__(self, text: str):
        config = json.loads(text)
        model, added = config["model"], config["added_tokens"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.added = {token["content"]: token["id"] for token in added}
        self.pieces = {i: piece for piece, i in ids.items()} | {i: piece for piece, i in self.added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.word = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = _byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int64)
        self.last = np.array([ids[x + end] for x in letters], np.int64)
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int64), merged

    def words(self, text: str) -> list[str]:
        """The words of a text, normalised; added tokens stay as they are."""
        out = []
        for i, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if i % 2:
                out.append(part)
                continue
            if not part.isascii():
                # a capital sigma becomes the same letter wherever it stands
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            out += self.word.findall(part.lower())
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of each."""
        raw = [b"\0" if w in self.added else w.encode() for w in words]
        sizes = np.array([len(x) for x in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbol, owner = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbol[ends] = self.last[data[ends]]
        for i, w in enumerate(words):
            if w in self.added:
                symbol[ends[i]] = self.added[w]
        done = []
        while len(symbol):
            rank = np.full(len(symbol), _NONE)
            key = symbol[:-1] << 32 | symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (owner[1:] == owner[:-1])
            rank[:-1][known] = self.ranks[at[known]]
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(owner)]))
            ready = lowest == _NONE
            done.append((owner[ready], symbol[ready]))
            hit = np.flatnonzero((rank == lowest) & ~ready)
            # of hits in a row ("aaaa"), every second one starts a merge
            run = np.r_[True, np.diff(hit) != 1] if len(hit) else np.empty(0, bool)
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            keep = ~ready
            keep[hit + 1] = False
            symbol, owner = symbol[keep], owner[keep]
        if not done:
            return np.empty(0, np.int32), np.zeros(len(words), np.int64)
        owner, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbol[order].astype(np.int32), np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str | None]) -> pa.Array:
        """A list of ids for each text; none for an empty or null one."""
        index: dict[str, int] = {}
        used, counts = [], []
        for text in texts:
            words = self.words(text) if text else []
            used += [index.setdefault(w, len(index)) for w in words]
            counts.append(len(words))
        ids, sizes = self.encode_words(list(index))
        used = np.array(used, np.int64)
        lengths = sizes[used]
        upto = np.r_[0, np.cumsum(lengths)]
        start = (np.cumsum(sizes) - sizes)[used]
        flat = ids[np.repeat(start - upto[:-1], lengths) + np.arange(upto[-1])]
        offsets = upto[np.r_[0, np.cumsum(counts, dtype=np.int64)]]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: np.ndarray) -> str:
        """The pieces of the ids, added tokens included, with spaces between."""
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """The tables of a vocabulary, built once in each Python process."""
    return Vocabulary(text)


def encode(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids`` for each row of ``docs``.

    Null and empty texts have an empty list. Rows with null or repeated ids
    are encoded like any others; further columns are ignored. The file is read
    where the job is started and sent to the tasks (under 2 MB).
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches):
        table = vocabulary(sent.value)
        for batch in slices(batches, "text", 1 << 21):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), table.encode(batch.column("text").to_pylist())], ["doc_id", "token_ids"]
            )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id, n_tokens, token_bytes, decoded`` from ``doc_id, token_ids``;
    token_bytes holds the ids as little-endian 32-bit integers."""
    with open(vocabulary_file, encoding="utf-8") as f:
        sent = tokens.sparkSession.sparkContext.broadcast(f.read())

    def decoded(batches):
        table = vocabulary(sent.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                ids = [np.asarray(x.values, dtype="<u4") if x.is_valid else np.empty(0, "<u4") for x in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([table.decode(x) for x in ids], pa.string()),
                ], ["doc_id", "n_tokens", "token_bytes", "decoded"])

    return tokens.select("doc_id", "token_ids").mapInArrow(
        decoded, "doc_id long, n_tokens long, token_bytes binary, decoded string"
    )
