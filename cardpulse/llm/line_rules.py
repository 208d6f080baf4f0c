"""Clean texts line by line, then reject those that lose too much.

A line goes if it looks like navigation, is mostly symbols or shouting,
repeats itself or an earlier line, or is a fragment without a sentence end. A
text that loses more than a set share of its words in this way is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.words import SPACE, slices, windows, words_of

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WORD = re.compile(r"[^\x20\x09-\x0D]+")
WHITE = " \t\n\v\f\r"
ENDS = (".", "!", "?", ":", ";", '"', "'", ")", "»", "”", "…", "。", "！", "？")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """For each text: words, code points in words, symbols, lines equal to an
    earlier one, and words in three-word windows that the text repeats."""
    found = words_of(column)
    hashes, first = found.hashes(lower=False), found.first

    def per_text(flags: np.ndarray) -> np.ndarray:
        upto = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return np.diff(upto[found.texts])

    repeated = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        _, at, n = np.unique(windows(hashes[a:b], 3), return_inverse=True, return_counts=True)
        again = np.flatnonzero(n[at] > 1)
        repeated.append(len(np.unique(again[:, None] + np.arange(3))))
    lines = []
    for text in column.to_pylist():
        worded = [x for x in (text or "").split("\n") if x.strip(WHITE)]
        lines.append(len(worded) - len(set(worded)))
    return {
        "n_words": np.diff(first), "word_chars": per_text(((found.data & 0xC0) != 0x80) & ~SPACE[found.data]),
        "n_symbols": per_text(SYMBOLS[found.data]), "n_dup_lines": np.array(lines, np.int64), "n_repeat_words": np.array(repeated, np.int64),
    }


def line_fails(line: str, words: list[str]) -> bool:
    """Whether a line with at least one word is no running text."""
    marked = sum(1 for w in words if any(c in "#*$%&|<>{}=~^" for c in w))
    if 5 * marked > len(words):  # navigation bars, tables and symbol noise
        return True
    letters = sum(map(str.isalpha, line))
    if 2 * letters < len("".join(words)) or len(words) > 4 and 2 * sum(map(str.isupper, line)) > letters:
        return True
    if len(words) >= 10 and 4 * len(set(words)) < len(words):
        return True
    return len(words) < 4 and not line.rstrip(WHITE).endswith(ENDS)


def cleaned(text: str | None) -> tuple[str, int]:
    """The text without failing and repeated lines, and the words it lost."""
    kept, lost, seen = [], 0, set()
    for line in (text or "").split("\n"):
        words = WORD.findall(line)
        if words and (line in seen or line_fails(line, words)):
            lost += len(words)
        else:
            kept.append(line)
        seen.add(line)
    return "\n".join(kept), lost


def clean(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_lost: float = 0.4) -> DataFrame:
    """``doc_id``, the measures of the whole text, ``clean_text``, ``lost``
    (words in removed lines), ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or more than half of them repeated.
    ``kept``: not that, and at most ``most_lost`` of the words lost. Null and
    empty texts have no words and fail. Each row stands for itself, whatever
    its id; further columns are ignored.
    """

    def rows(batches):
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            found = measures(texts)
            clean_text, lost = zip(*map(cleaned, texts.to_pylist()))
            lost = np.array(lost, np.int64)
            failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            kept = ~failed & (lost <= most_lost * found["n_words"])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id")} | {k: pa.array(found[k], pa.int64()) for k in MEASURES}
                | {"clean_text": pa.array(clean_text, pa.string()), "lost": lost, "base_failed": failed, "kept": kept}
            )

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    fields = ", ".join(f"{k} long" for k in MEASURES)
    return texts.mapInArrow(rows, f"doc_id long, {fields}, clean_text string, lost long, base_failed boolean, kept boolean")
