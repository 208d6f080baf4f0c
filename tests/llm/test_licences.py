"""Licence notices and their inheritance, on made-up files."""

from cardpulse.llm import licences


def test_scan(spark):
    files = [
        ("a/LICENSE", "x\nReleased under the MIT License."), ("a/b/c/one.txt", "plain text"), ("a/b/two.txt", None),
        ("a/b/c/COPYING", "Licensed under CC BY-NC 4.0."), ("d/three.txt", "A license to drive a car is needed here"),
        ("d/four.txt", "This work is licensed under the GNU General Public License, version 3."), (None, ""), ("top", "Licensed under the Apache License, Version 2.0."),
        ("a/b/two.txt", None), ("ab/five.txt", "w " * 50_000),
    ]
    table = spark.createDataFrame([(*f, 1.0) for f in files], "path string, text string, score double")
    got = sorted((str(r["path"]), r["licence"], r["inherited_from"]) for r in licences.scan(table).collect())
    assert got == sorted([
        ("a/LICENSE", "MIT", None), ("a/b/c/one.txt", "CC-BY-NC-4.0", "a/b/c"), ("a/b/two.txt", "MIT", "a"), ("a/b/two.txt", "MIT", "a"),
        ("a/b/c/COPYING", "CC-BY-NC-4.0", None), ("d/three.txt", None, None), ("d/four.txt", "GPL-3.0", None), ("None", None, None),
        ("top", "Apache-2.0", None), ("ab/five.txt", None, None),
    ], key=lambda x: x)
    assert licences.scan(table.limit(0)).count() == 0


def test_further_columns_are_carried_along(spark):
    files = spark.createDataFrame([(5, "a/LICENSE", "Released under the MIT License", 2.0), (6, "a/LICENSE", "plain", 3.0)], "id long, path string, text string, folder double")
    found = licences.scan(files, carried=("id", "folder"))
    assert found.columns == ["id", "folder", "path", "own", "score", "licence", "inherited_from"]
    assert sorted((r["id"], r["folder"], r["own"]) for r in found.collect()) == [(5, 2.0, "MIT"), (6, 3.0, None)]
