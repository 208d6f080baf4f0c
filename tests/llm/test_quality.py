"""The quality score against the plain formula of two normal densities. The
texts are made up."""

import math
import random

import numpy as np

from cardpulse.llm import quality


def text(draw, good):
    words = ["river", "stone", "Light", "over", "the", "quiet", "and", "moved"] if good else ["BUY", "now!!", "$$$", "click", "777", "#1"]
    return "\n".join(" ".join(draw.choices(words, k=draw.randint(4, 9))) + "." * good for _ in range(draw.randint(3, 12)))


def test_scores_equal_the_densities(spark):
    draw = random.Random(4)
    rows = [(i, text(draw, i % 3 > 0), int(i % 3 > 0), "x") for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, None, "x"), (901, "", None, "x"), rows[0]], "doc_id long, text string, label int, statistics string")
    described = quality.describe(docs).cache()
    labels = docs.select("doc_id", "label").distinct()
    model = quality.fit(described.join(labels.where("doc_id % 4 <> 2"), "doc_id"))
    scores = {r.doc_id: r.score for r in quality.score(described, model).collect()}
    assert len(scores) == 242 and scores[900] == scores[901] and quality.score(described, model).count() == 243

    known = {r.doc_id: np.array(r.statistics) for r in described.collect()}
    sample = [(known[i], y) for i, _, y, _ in [*rows, rows[0]] if i % 4 != 2]
    spreads = [np.cov(np.array([x for x, y in sample if y == k]).T, bias=True) for k in (0, 1)]
    sizes = [sum(y == k for _, y in sample) for k in (0, 1)]
    pooled = sum(n * s for n, s in zip(sizes, spreads)) / sum(sizes)
    logs = []
    for k in (0, 1):
        cov = 0.98 * spreads[k] + 0.02 * pooled
        cov = 0.9 * cov + 0.1 * np.diag(np.diag(cov)) + 1e-5 * np.eye(quality.SIZE)
        mean = np.mean([x for x, y in sample if y == k], axis=0)
        prior = math.log((sizes[k] + 1) / (sum(sizes) + 2))
        logs.append({i: prior - 0.5 * (x - mean) @ np.linalg.solve(cov, x - mean) - 0.5 * np.linalg.slogdet(cov)[1] for i, x in known.items()})
    for i in known:
        assert math.isclose(scores[i], 1 / (1 + math.exp(min(500, max(-500, logs[0][i] - logs[1][i])))), rel_tol=1e-5, abs_tol=1e-6)
    held = [(scores[i] >= 0.5) == bool(y) for i, _, y, _ in rows if i % 4 == 2]
    assert sum(held) / len(held) > 0.95


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, label int")
    described = quality.describe(docs)
    model = quality.fit(described.selectExpr("statistics", "1 as label"))
    assert quality.score(described, model).count() == 0
