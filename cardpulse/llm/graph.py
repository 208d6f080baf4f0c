"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns a, b).

    Each round maps a node to its smallest neighbour, or to itself, and draws
    the edges anew between what their ends map to. Edges inside one node go;
    when none are left, the nodes of a component share one root. The tables
    never leave Spark, and a star of any size takes two rounds.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = materialize(
            both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("least")).select("old", F.least("old", "least").alias("new"))
        )
        labels = materialize(
            labels.join(parent, labels["root"] == parent["old"], "left").select("node", F.coalesce("new", "root").alias("root"))
        )
        edges = edges.join(parent, edges["a"] == parent["old"]).select(F.col("new").alias("a"), "b")
        edges = edges.join(parent, edges["b"] == parent["old"]).select("a", F.col("new").alias("b"))
        edges = materialize(edges.where("a <> b").distinct())
    return labels
