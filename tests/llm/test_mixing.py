"""Mixing against its targets, and the knapsack against all subsets."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardpulse.llm import mixing


@settings(max_examples=150, deadline=None)
@given(sizes=st.lists(st.integers(1, 12), min_size=1, max_size=9), part=st.floats(0, 1))
def test_small_budgets_are_met_as_well_as_they_can_be(sizes, part):
    lengths, counts = np.unique(sizes, return_counts=True)
    budget = round(part * sum(sizes))
    taken = mixing.fit(lengths.astype(np.int64), counts.astype(np.int64), budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    near = min(abs(sum(s) - budget) for n in range(len(sizes) + 1) for s in itertools.combinations(sizes, n))
    # the proportional share comes first, so a best subset may be out of reach
    assert abs((taken * lengths).sum() - budget) <= max(near, lengths.max() // 2 + 1)


def test_targets_reshare_what_is_over():
    goals = mixing.targets({"a": 10, "b": 1000, None: 90}, (3, 1, 2), 1.5, 2)
    assert goals["a"] == 20 and goals[None] == 180 and goals["b"] == 1650 - 200
    assert mixing.targets({}, (3,), 1.5, 2) == {} and mixing.targets({"a": 0}, (3,), 1.5, 2) == {"a": 0}


def test_table_with_odd_rows(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 37)), ["a", "b", None, "c"][i % 4], 0) for i in range(2000)]
    rows += [(None, None, "a", 0), (5, "", None, 0), (7, "x y", "a", 0), (7, "x y", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    first = mixing.mix(docs, ["doc_id", "source", "size"]).collect()
    again = mixing.mix(docs.repartition(7), ["doc_id", "source", "size"]).collect()
    assert len(first) == len(rows) and sorted(map(str, first)) == sorted(map(str, again))
    for source in (*"abc", None):
        of = [r for r in first if r["row"]["source"] == source]
        assert sum(r["size"] for r in of) == of[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in of) - of[0]["target"]) <= 1
        assert max(r["copies"] for r in of) <= 2
    assert mixing.mix(docs.limit(0), ["doc_id"]).count() == 0


def test_documents_are_not_shuffled_or_sorted(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 37 as int)) as text", "'a' as source")
    plan = mixing.mix(docs, docs.columns)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan and "Window" not in plan


def test_some_of_many_equal_rows(spark):
    rows = [(1, "x y z", "a")] * 100 + [(2, "v w", "b")] * 100
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).collect()
    assert len(mixed) == 200
    for source in (1, 2):
        of = [r for r in mixed if r["row"]["doc_id"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in of) - of[0]["target"]) <= 1.5
        assert {r["copies"] for r in of} <= {0, 1, 2}
