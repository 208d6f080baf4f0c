"""Collocations compared with plain counting; the texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cardpulse.llm import collocations as C


def by_counting(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", plain):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(words[i : i + k] for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covers = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        rows = []
        for p, a in found.items():
            if p not in covers:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


# few suffixes a group make frequent words and pairs longer prefixes
@pytest.mark.parametrize("group_suffixes", [40, 400, 1 << 20])
def test_equals_plain_counting(spark, group_suffixes):
    draw = random.Random(3)
    names = ["New", "york", "city", "é", "the", "THE", "of", "a", "bb", "ccc", " x"]
    rows = []
    for i in range(150):
        words = draw.choices(names, [5, 5, 4, 2, 9, 3, 8, 6, 2, 1, 1], k=draw.randint(0, 40))
        text = "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "."]) for w in words)
        rows.append((text, draw.choice(["en", "en", "en", "fr", None])))
    rows += [(None, "en"), ("", None), (" .,\n", "de"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, w1 int").repartition(5)
    found = C.collocations(docs, least=4, most=25, group_suffixes=group_suffixes).collect()
    assert sorted(tuple(r) for r in found) == by_counting(rows, 4, 25)


def test_empty_table_and_large_counts(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert C.collocations(empty).count() == 0
    a, left, right = 10**14 + 7, 3 * 10**14 + 1, 2 * 10**14 + 9
    row = spark.range(1).selectExpr(f"{a}L as a", f"{left}L as l", f"{right}L as r").select(C._score("a", "l", "r").alias("s")).first()
    assert row["s"] == 10**6 * a * a // (left * right)
