"""Groups of similar texts against all pairs of their shingle sets."""

import random

import pytest

from cardpulse.llm.jaccard_join import similar_groups


def expected(rows):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (k, _) in enumerate(rows):
        least[find(i)] = min(k, least.get(find(i), k))
    return sorted((k, len(sets[i]), least[find(i)]) for i, (k, _) in enumerate(rows))


@pytest.mark.parametrize("crowd", [1, 3, 64])
def test_groups_equal_all_pairs(spark, crowd):
    rng = random.Random(crowd)
    common = [rng.choice("abcdefgh") for _ in range(30)]
    texts = ["", None, " ", "One", "one", "one two", "a b c d e", "A b  c\td E", "x " * 400]
    for _ in range(25):
        base = (common[: rng.randrange(31)] if rng.random() < 0.7 else []) + [str(rng.randrange(50)) for _ in range(rng.randrange(1, 60))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = str(rng.randrange(50))
            texts.append(" ".join(copy[: rng.randrange(len(copy) - len(copy) // 8, len(copy) + 1)]))
    rows = list(enumerate(texts)) + [(12, texts[12])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, similar_groups(docs, crowd=crowd).collect())) == expected(rows)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted(map(str, similar_groups(docs).select("component_id").collect())) == ["Row(component_id=4)"] * 2 + ["Row(component_id=None)"]
    assert similar_groups(docs.limit(0)).count() == 0
