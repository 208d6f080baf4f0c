"""Restoring disguised words, and held-out accuracy. The texts are made up."""

import random

import numpy as np

from cardpulse.llm import toxicity

WORDS = "river stone garden window paper silver morning letter bridge candle".split()

MORE = [a + b for a in WORDS for b in WORDS]


def corpus(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        words, bad = rng.choices(MORE, k=40), int(i % 4 == 0)
        if bad:
            words[rng.randrange(40)] = rng.choice(["idiot", "moron"]) if seed == 1 else rng.choice(["1d1ot", "m0r0n", "idiooot", "idiot,"])
        rows.append((i, " ".join(words), bad))
    return rows


def test_disguised_words_are_found(spark):
    known = spark.createDataFrame(corpus(400, 1), "doc_id long, text string, toxic int")
    model, risks = toxicity.fitted(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    rows = corpus(200, 2)
    new = spark.createDataFrame(rows + [(None, None, 0), (7, "", 0), (7, "", 0), (8, "z" * 100_000, 0)], "doc_id long, text string, score int")
    scores = toxicity.score(new, model, risks).collect()
    found = [r["score"] >= 0.5 for r in scores]
    assert sum(f for f, r in zip(found, rows) if r[2]) >= 45, [r[1] for f, r in zip(found, rows) if r[2] and not f]
    assert not any(f for f, r in zip(found, rows) if not r[2]) and not any(found[200:])
    kept = toxicity.without_toxic(new, model, risks)
    assert kept.columns == new.columns and kept.count() == 204 - sum(found)
    assert toxicity.score(new.limit(0), model, risks).count() == 0


def test_spaced_words(spark):
    docs = spark.createDataFrame([(" ".join(WORDS + ["idiot"]),)], "text string")
    channel = toxicity.Channel(toxicity.character_model(docs))
    assert toxicity.restored_words(["i d i o t", None, "plain words"], channel) == [["idiot"], [], ["plain", "words"]]


def test_tokens_are_read_once(monkeypatch):
    read = []
    restore = toxicity.Channel.restore
    monkeypatch.setattr(toxicity.Channel, "restore", lambda self, words: read.extend(words) or restore(self, words))
    scorer = toxicity.Scorer(np.zeros((27, 27)), {"badword": 0.9, "plain": 0.3})
    # made-up disguised words
    texts = ["some b4dword here", "plain text", None, "", "B4dword plain"]
    assert scorer.worst(texts).to_pylist() == scorer.worst(texts).to_pylist() == [0.9, 0.3, 0.0, 0.0, 0.9]
    assert read == ["b4dword"]
    scorer.MOST_KEPT = 0
    assert scorer.worst(["new plain", "b4dword"]).to_pylist() == [0.3, 0.9]
    assert "new" not in scorer.known
