"""The class model: exact single-word sums, and word order that counts."""

import math
import random
from collections import Counter

import pytest

from cardpulse.llm import class_model


def test_scores(spark):
    rng = random.Random(4)
    nouns, verbs = [f"n{i}" for i in range(20)], [f"v{i}" for i in range(20)]
    texts = [" ".join(rng.choice(k) for _ in range(20) for k in (nouns, verbs)) for _ in range(200)] + ["", None, "Solo"]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    model, vocabulary = class_model.fit(train)
    counts = Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (n, v)
    odd = [(1, "N1 v2 n3 v4"), (2, "n1 n3 v2 v4"), (3, None), (3, ""), (None, "unseen solo"), (5, "w " * 50_000)]
    rows = class_model.score(spark.createDataFrame([(*r, 0) for r in odd], "doc_id long, text string, score int"), model, vocabulary).collect()
    assert len(rows) == len(odd)

    def expected(text):
        words = [*(text or "").lower().split(), None]
        return len(words), sum(w in counts for w in words), pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))

    by_id = {r["doc_id"]: r for r in rows}
    for k, text in odd:
        assert tuple(by_id[k])[1:4] == expected(text)
    assert by_id[1]["score"] > by_id[2]["score"] + 1
    empty, words = class_model.fit(train.limit(0))
    assert class_model.score(spark.createDataFrame(odd, "doc_id long, text string"), empty, words).count() == len(odd)


def test_rare_words_have_classes(spark):
    rng = random.Random(5)
    nouns, verbs = [f"n{i}" for i in range(60)], [f"v{i}" for i in range(60)]
    texts = [" ".join(rng.choice(k) for _ in range(20) for k in (nouns, verbs)) for _ in range(200)]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = Counter(w for t in texts for w in t.split())
    rare = [w for w, _ in counts.most_common()[60:]]
    n, v = [w for w in rare if w[0] == "n"][:10], [w for w in rare if w[0] == "v"][:10]
    docs = spark.createDataFrame([(1, " ".join(w for p in zip(n, v) for w in p)), (2, " ".join(n + v)), (3, "new " + texts[0])], "doc_id long, text string")
    found = []
    for sent in (20, 1 << 18):  # words that are joined have the same part as those sent to tasks
        model, vocabulary = class_model.fit(train, frequent=20, most_sent=sent)
        assert sorted(r["count"] for r in vocabulary.where("class between 0 and 31").collect()) == sorted(counts.values())
        assert model.sizes.sum() == sum(counts.values()) + len(texts)
        found.append({r["doc_id"]: tuple(r)[1:] for r in class_model.score(docs, model, vocabulary).collect()})
    assert found[0][1][-1] > found[0][2][-1] + 3
    assert all(found[0][k] == pytest.approx(found[1][k]) for k in (1, 2, 3))
