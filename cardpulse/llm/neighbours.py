"""Nearest neighbours by inner product, from balanced posting lists.

A bounded sample is halved until the parts are small; their means are the
centroids of the lists. They are few enough to compare each vector with all of
them. Vectors near a boundary go to several lists. A query needs the nearest
lists that surely hold enough vectors, and reads all lists whose distance is
within a ratio of the last of these: in a tight cluster the nearest list alone
would leave out most neighbours.
Equal vectors are searched once, so copies add no work.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.session import materialize

SALTS = 64
BLOCK = 8192  # vectors of a list that one task compares


def halves(x: np.ndarray, size: int) -> list[np.ndarray]:
    """Parts of at most ``size`` rows, each cut at the median of its main
    direction; equal rows stay together."""
    parts, done = [np.arange(len(x))], []
    while parts:
        part = parts.pop()
        rows = x[part] - x[part].mean(0)
        if len(part) <= size or not np.abs(rows).max() > 1e-9:
            done.append(part)
            continue
        axis = rows[np.argmax((rows**2).sum(1))]
        for _ in range(8):  # power iteration
            axis = rows.T @ (rows @ axis)
            axis /= max(np.linalg.norm(axis), 1e-300)
        order = np.argsort(rows @ axis, kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return done


@dataclass
class Lists:
    """Centroids, and the norm that vectors are raised to."""

    centroids: np.ndarray
    norm: float

    @classmethod
    def fit(cls, sample: np.ndarray, norm: float, size: int) -> Lists:
        x = cls.raised(sample, norm)
        return cls(np.array([x[p].mean(0) for p in halves(x, size)]), norm)

    @staticmethod
    def raised(x: np.ndarray, norm: float) -> np.ndarray:
        """One more component gives all vectors the same norm, so that the
        largest inner product is the smallest distance."""
        return np.c_[x, np.sqrt(np.maximum(0.0, norm**2 - (x**2).sum(1)))] / norm

    def search(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each row, and their squared distances."""
        distance = (x**2).sum(1)[:, None] + (self.centroids**2).sum(1) - 2 * x @ self.centroids.T
        best = np.argsort(distance, 1, kind="stable")[:, :width]
        return best, np.maximum(0.0, np.take_along_axis(distance, best, 1))


def nearest(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *, every: int = 20, k: int = 20,
    sample_rows: int = 20_000, copies: int = 4, probes: int = 48, boundary: float = 1.15, reach: float = 1.6,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of every row
    whose id is divisible by ``every``, among all other rows.

    Ties go to the smaller id. Null, zero and non-finite vectors take no part,
    nor do rows without an id; a repeated row is one row. Centroids are fitted
    to about ``sample_rows`` vectors; all are indexed. A query reads up to
    ``probes`` lists, or more where there are many lists: neighbours of evenly
    spread vectors lie in ever more of them.
    """
    v = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v")).where("id is not null and v is not null")
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.where(fine).withColumn("key", F.xxhash64("v"))
    # the smallest ids of equal vectors, first within salted parts
    salted = Window.partitionBy("key", F.pmod("id", F.lit(SALTS))).orderBy("id")
    few = rows.dropDuplicates(["id", "key"]).withColumn("n", F.row_number().over(salted)).where(F.col("n") <= k + 1)
    few = few.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("id"))).where(F.col("n") <= k + 1)
    distinct = materialize(few.groupBy("key").agg(F.first("v").alias("v"), F.sort_array(F.collect_list("id")).alias("ids")))
    asked = materialize(rows.where(F.col("id") % every == 0).select("id", "key").distinct())
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    total, norm = distinct.agg(F.count("*"), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    part = distinct.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) <= min(1.0, sample_rows / total) * (1 << 20))
    sample = np.array([r["v"] for r in part.select("v").collect()] or [distinct.first()["v"]])
    size = max(16, int(len(sample) / (2 * total**0.5)))
    index = Lists.fit(sample, norm, size)
    probes = max(probes, int(3 * len(index.centroids) ** 0.5))
    sent = vectors.sparkSession.sparkContext.broadcast(index)

    def listed(width: int, ratio: float, held: np.ndarray | None = None):
        """The lists that vectors belong to, or that queries read, if ``held``
        has the size of each list."""

        def lists(batches):
            index, query = sent.value, held is not None
            for batch in batches:
                for i in range(0, batch.num_rows, 128):
                    part = batch.slice(i, 128)
                    x = np.array(part.column("v").to_pylist())
                    raised = np.c_[x / np.linalg.norm(x, axis=1)[:, None], np.zeros(len(x))] if query else index.raised(x, index.norm)
                    found, distance = index.search(raised, len(index.centroids) if query else width)
                    last = np.zeros(len(x), np.int64)
                    if query:  # a vector is in up to ``copies`` lists
                        last = np.minimum((np.cumsum(held[found], 1) < copies * (k + 1)).sum(1), found.shape[1] - 1)
                    near = distance <= ratio**2 * distance[np.arange(len(x)), last][:, None] + 1e-12
                    row, at = np.nonzero(near & (np.arange(found.shape[1]) < np.maximum(width, last + 1)[:, None]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[row, at], pa.int32()), part.column("key").take(pa.array(row)), part.column("v").take(pa.array(row))], ["list", "key", "v"]
                    )
        return lists

    entry = "list int, key long, v array<double>"
    postings = materialize(distinct.select("key", "v").mapInArrow(listed(copies, boundary), entry))
    held = np.zeros(len(index.centroids), np.int64)
    for row in postings.groupBy("list").count().collect():  # a row for each centroid at most
        held[row["list"]] = row["count"]
    blocks = postings.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    postings = postings.join(blocks, "list").withColumn("block", F.pmod("key", F.col("blocks")).cast("int"))
    queries = distinct.join(asked.select("key").distinct(), "key", "left_semi").select("key", "v").mapInArrow(listed(probes, reach, held), entry)
    queries = queries.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    queries, postings = materialize(queries.drop("blocks")), postings.drop("blocks")

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            x, keys = np.stack(right["v"]), right["key"].to_numpy()
            for i in range(0, len(left), 256):
                q = left.iloc[i : i + 256]
                scores = np.stack(q["v"]) @ x.T
                # ties at the edge stay in, since their ids decide
                least = np.partition(scores, -min(k + 1, len(x)), 1)[:, -min(k + 1, len(x))]
                row, at = np.nonzero(scores >= least[:, None] - 1e-12)
                out.append(pd.DataFrame({"q": q["key"].to_numpy()[row], "key": keys[at]}))
        return pd.concat(out) if out else pd.DataFrame({"q": pd.Series(dtype="int64"), "key": pd.Series(dtype="int64")})

    met = queries.groupBy("list", "block").cogroup(postings.groupBy("list", "block")).applyInPandas(compared, "q long, key long").distinct()
    of_query = distinct.select(F.col("key").alias("q"), F.col("v").alias("w"))
    score = F.aggregate(F.zip_with("v", "w", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    scored = met.join(distinct, "key").join(of_query, "q").select("q", score.alias("score"), F.explode("ids").alias("id"))
    order = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    top = scored.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    top = top.groupBy("q").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("found"))
    own = asked.join(top, asked["key"] == top["q"]).select(F.col("id").alias("query_id"), "found")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("x.id").alias("vec_id"), F.col("x.score").alias("score")
    )
