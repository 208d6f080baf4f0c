"""Near copies compared with all pairs; the texts are made up."""

import random

from cardpulse.llm import lsh_forest


def by_all_pairs(rows, size=2, percent=80):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        k = min(size, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in ids)


def edited(draw, words, n):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


def test_equals_all_pairs(spark):
    draw = random.Random(8)
    rows, vocabulary = [], [f"w{i}" for i in range(400)]
    for _ in range(60):  # pairs on both sides of the threshold
        base = draw.choices(vocabulary, k=draw.choice([3, 12, 60, 250]))
        rows += [base, edited(draw, base, draw.choice([0, 1, len(base) // 20, len(base) // 10]))]
    crowd = draw.choices(vocabulary, k=120)
    rows += [edited(draw, crowd, 2) for _ in range(300)]
    texts = [" ".join(x) for x in rows] + [None, "", " \n", "One", "one", "Two words", "two  WORDS", rows[0][0]]
    docs = spark.createDataFrame([(i * 3, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, node string, a string")
    found = lsh_forest.near_copies(docs.repartition(7)).collect()
    assert sorted(tuple(r) for r in found) == by_all_pairs([(i * 3, t) for i, t in enumerate(texts)])


def test_copies_linked_with_their_original_alone(spark):
    """Edits that all differ leave the copies too far from each other."""
    draw = random.Random(5)
    original = [f"w{i}" for i in range(200)]

    def edited_apart(n):
        words = list(original)
        for i in draw.sample(range(0, 200, 4), n):
            words[i] = f"new{draw.randrange(10**9)}"
        return " ".join(words)

    texts = [edited_apart(10) for _ in range(1200)] + [" ".join(original)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert lsh_forest.near_copies(docs).where("component_id = 0").count() == len(texts)


def test_few_pairs_are_compared_in_a_crowd(spark, monkeypatch):
    """Most texts are linked with the original. Others have more edits and are
    linked with nothing, or with a text that has many of the same edits."""
    draw = random.Random(3)
    original = [f"w{i}" for i in range(200)]

    def edited_at(places, words=original):
        return [f"new{draw.randrange(10**9)}" if i in places else w for i, w in enumerate(words)]

    rows = [original] + [edited_at(draw.sample(range(0, 200, 4), 9)) for _ in range(500)]
    rows += [edited_at(draw.sample(range(0, 200, 4), 14)) for _ in range(100)]
    rows += [edited_at(draw.sample(range(2, 200, 4), 7), words) for words in rows[1:21]]
    compared, alike = [], lsh_forest._alike

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return alike(pairs, sets, percent)

    monkeypatch.setattr(lsh_forest, "_alike", counted)
    texts = [(i, " ".join(words)) for i, words in enumerate(rows)]
    found = lsh_forest.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == by_all_pairs(texts)
    assert sum(compared) < 5 * len(rows)


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d"), (None, "x y z"), (5, "a b c d"), (5, "a b c d"), (7, "q"), (7, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in lsh_forest.near_copies(docs).collect()), key=str)
    assert found == sorted(
        [(None, 3, 5, False), (None, 2, None, True), (5, 3, 5, True), (5, 3, 5, True), (7, 1, 7, True), (7, 2, 7, True)], key=str)
    assert lsh_forest.near_copies(docs.limit(0)).count() == 0
