"""Licences of files: notices matched to templates, then inherited by folder.

Every line is compared with short licence notices by the cosine of their
TF-IDF weights. A file without a notice of its own takes that of the licence
file in its nearest ancestor folder. Only Spark's own functions are used.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
# common licence notices by SPDX identifier
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def weights(templates: dict[str, str]) -> tuple[dict[str, float], dict[str, dict[str, float]]]:
    """The IDF of each term among the templates, and unit vectors of these."""
    terms = {k: re.findall(TERM, t.lower()) for k, t in templates.items()}
    every = {x for t in terms.values() for x in t}
    idf = {x: math.log((1 + len(terms)) / (1 + sum(x in t for t in terms.values()))) + 1 for x in sorted(every)}
    vectors = {k: {x: t.count(x) * idf[x] for x in sorted(set(t))} for k, t in terms.items()}
    norms = {k: math.sqrt(sum(w * w for w in v.values())) for k, v in vectors.items()}
    return idf, {k: {x: w / norms[k] for x, w in v.items()} for k, v in vectors.items()}


def notice(text: Column, templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> Column:
    """The best match of any line, ``score, licence``, or null below ``least``."""
    idf, vectors = weights(templates)
    unseen = math.log(1 + len(templates)) + 1

    def table(values: dict[str, float]) -> Column:
        return F.create_map(*[F.lit(x) for item in values.items() for x in item])

    def matched(line: Column) -> Column:
        terms = F.regexp_extract_all(F.lower(line), F.lit(TERM), F.lit(0))
        counts = F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("t"), F.size(F.filter(terms, lambda x: x == t)).alias("n")))
        weighted = F.transform(counts, lambda c: F.struct(c["t"].alias("t"), (c["n"] * F.coalesce(F.try_element_at(table(idf), c["t"]), F.lit(unseen))).alias("w")))

        def total(value) -> Column:
            return F.aggregate(weighted, F.lit(0.0), lambda a, c: a + value(c))

        norm = F.sqrt(total(lambda c: c["w"] * c["w"]))
        scores = [
            F.struct((total(lambda c, v=v: c["w"] * F.coalesce(F.try_element_at(table(v), c["t"]), F.lit(0.0))) / norm).alias("score"), F.lit(k).alias("licence"))
            for k, v in vectors.items()
        ]
        return F.array_max(F.array(*scores))

    # a line longer than this many characters shares too little with any notice
    longest = 12 * max(map(len, templates.values()))
    lines = F.filter(F.split(text, "\n"), lambda x: (F.length(x) <= longest) & x.rlike(r"(?i)licen[cs]e"))
    best = F.array_max(F.transform(lines, matched))
    return F.when(best["score"] >= least, best)


def scan(files: DataFrame, path_column: str = "path", text_column: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """``path, own, score, licence, inherited_from`` for each row of ``files``,
    after its ``carried`` columns.

    ``own`` is the licence that the text itself states. Without one,
    ``licence`` comes from the licence file in the nearest folder upwards
    (the best match, if there are several). Null texts state nothing, and a
    null path inherits nothing; repeated rows are judged one by one.
    """
    row = F.struct(F.lit(True).alias("_"), *carried).alias("row")
    found = files.select(row, F.col(path_column).alias("path"), notice(F.col(text_column).cast("string")).alias("best"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    found = found.select("row", "path", folder.alias("folder"), F.col("best.score").alias("score"), F.col("best.licence").alias("own"))
    given = found.where(F.col("path").rlike(LICENCE_FILE) & F.col("own").isNotNull())
    given = given.groupBy(F.col("folder").alias("above")).agg(F.max_by("own", F.struct("score", "own")).alias("passed_on"))
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    steps = found.select("folder").where("folder is not null").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = steps.join(given, "above").groupBy("folder").agg(F.max_by(F.struct("above", "passed_on"), F.length("above")).alias("from"))
    return found.join(nearest, "folder", "left").select(
        *[F.col("row")[name].alias(name) for name in carried], "path", "own", "score", F.coalesce("own", "from.passed_on").alias("licence"),
        F.when(F.col("own").isNull(), F.col("from.above")).alias("inherited_from"),
    )
