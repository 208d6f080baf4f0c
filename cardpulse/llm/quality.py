"""A quality score by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics. Both classes are normal
distributions over them, with covariances shrunk towards their diagonal and
towards each other; a score compares the two log densities, which come from
Mahalanobis distances through Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.line_rules import measures
from cardpulse.llm.words import slices, words_of

SIZE = 11


def _class(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for a, b in ranges:
        out[a : b + 1] = True
    return out


UPPER, DIGIT, STOP, BREAK = _class((65, 90)), _class((48, 57)), _class((46, 46), (44, 44), (33, 33), (63, 63)), _class((10, 10))


def statistics(column: pa.Array) -> np.ndarray:
    """The transformed statistics of each text, a row for each."""
    found, base = words_of(column), measures(column)
    hashes = found.hashes(lower=True)
    n = base["n_words"].astype(float)
    chars = np.maximum(1.0, base["word_chars"])

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags[found.data], dtype=np.int64)][found.texts])

    distinct, common = np.zeros(len(n)), np.zeros(len(n))
    for i, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
        if b > a:
            counts = np.unique(hashes[a:b], return_counts=True)[1]
            distinct[i], common[i] = len(counts), counts.max()
    words = np.maximum(1.0, n)
    shares = [
        base["n_symbols"] / chars, base["n_repeat_words"] / words, count(UPPER) / chars, count(DIGIT) / chars,
        count(STOP) / words, base["n_dup_lines"] / (1.0 + count(BREAK)), common / words,
    ]
    columns = [np.log1p(n), chars / words, np.log1p(distinct) / np.log1p(words), np.log1p(count(BREAK)) / np.log(2 + n)]
    return np.column_stack(columns + [np.sqrt(x) for x in shares])


@dataclass
class Discriminant:
    """For each class its mean, inverse Cholesky factor and log density at the mean."""

    means: np.ndarray
    factors: np.ndarray
    peaks: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        logs = [p - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, p in zip(self.means, self.factors, self.peaks)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def describe(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the ``statistics`` of each row's text, to fit and score.

    Null texts count as empty ones, repeated rows stay, further columns are
    ignored, and an empty table gives an empty result.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            x = statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, SIZE, dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, statistics array<double>")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("statistics").flatten()).reshape(-1, SIZE)


def fit(labelled: DataFrame, shrink: float = 0.1, pool: float = 0.02) -> Discriminant:
    """Fit to ``statistics, label`` (0 or 1; null labels are left out).

    All labelled rows count, repeated ones each time: tasks return sums over
    their rows, which Spark adds up. A class without rows is a standard normal
    distribution.
    """

    def sums(batches):
        total = np.zeros((2, 1 + SIZE, 1 + SIZE))
        for batch in batches:
            label = np.asarray(batch.column("label"))
            x = np.column_stack([np.ones(len(label)), _matrix(batch)])
            for k in (0, 1):
                total[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size), pa.int32()), "value": total.ravel()})

    rows = labelled.where("label in (0, 1)").select("statistics", F.col("label").cast("int").alias("label"))
    total = np.zeros(2 * (1 + SIZE) ** 2)
    for r in rows.mapInArrow(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[r["cell"]] = r["value"]
    total = total.reshape(2, 1 + SIZE, 1 + SIZE)
    n = total[:, 0, 0]
    means = total[:, 0, 1:] / np.maximum(n, 1)[:, None]
    spread = [t[1:, 1:] / k - np.outer(m, m) if k else np.eye(SIZE) for t, k, m in zip(total, n, means)]
    pooled = (n[0] * spread[0] + n[1] * spread[1]) / n.sum() if n.sum() else np.eye(SIZE)
    factors, peaks = [], []
    for k in (0, 1):
        cov = (1 - pool) * spread[k] + pool * pooled
        cov = (1 - shrink) * cov + shrink * np.diag(np.diag(cov)) + 1e-5 * np.eye(SIZE)
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        peaks.append(np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(peaks))


def score(described: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score`` for each row of ``describe``."""
    sent = described.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            scores = sent.value.score(_matrix(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return described.select("doc_id", "statistics").mapInArrow(scored, "doc_id long, score double")
