"""Neighbours against brute force: recall, exact scores and odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest

from cardpulse.llm.neighbours import nearest


def brute(rows, k=20, every=20):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        s = x @ x[i]
        out[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -s.round(12))) if j != i][:k]
    return out


def recall(found, expected):
    got = {}
    for r in found:
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    return np.mean([len(set(got.get(q, [])) & set(e)) / len(e) for q, e in expected.items()])


def test_recall(spark):
    table = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.1/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    assert recall(nearest(table).collect(), brute(rows)) >= 0.9


@pytest.mark.parametrize("n", [20_000, 200_000])
def test_recall_holds_as_evenly_spread_vectors_grow_in_number(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, 64 * n + 1, 64), pa.int32()), pa.array(x.ravel()))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": lists}))
    every = n // 100
    assert recall(nearest(table, every=every).collect(), brute(list(enumerate(x)), every=every)) >= 0.9


@pytest.mark.parametrize("n, clusters", [(600, 60), (2_000, 200), (20_000, 2_000)])
def test_tight_clusters_have_all_neighbours(spark, n, clusters):
    """Each cluster is smaller than the number of neighbours asked for."""
    rng = np.random.default_rng(n)
    x = rng.normal(size=(clusters, 16))[rng.integers(clusters, size=n)] + 0.01 * rng.normal(size=(n, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found, expected = nearest(table).collect(), brute(list(enumerate(x)))
    assert len(found) == 20 * len(expected)
    assert recall(found, expected) >= 0.9


def test_copies_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)] + [(i, [1.0, 2.0, 0.0, 0.5]) for i in range(60, 200)]
    odd = [(300, None), (320, [0.0] * 4), (340, [1.0, None, 0.0, 0.0]), (360, [float("nan")] * 4), (None, [1.0] * 4), rows[0]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, key int")
    found = nearest(table).collect()
    expected = brute(rows)
    assert {r["query_id"] for r in found} == set(expected) and len(found) == 20 * len(expected)
    assert recall(found, expected) >= 0.9
    copies = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == 100)
    assert [v for _, v in copies] == expected[100]
    assert nearest(table.limit(0)).count() == 0
