"""Near copies found through a MinHash LSH forest.

Each distinct set of shingles gets a row of minimum hashes. A tree of the
forest is one order of all sets, sorted by ``DEPTH`` of these hashes, another
part of them for each tree. The sets next to one in an order have the longest
common prefix with it, so they are its candidates: where few sets are alike, a
single common hash is enough to meet, and where many are, it takes as many as
it needs to tell them apart. No region is ever paired with itself.

Candidates whose sketches are too different go. The others are confirmed on
the whole sets: first the few best ones of each set, then only those that are
not linked by then.

In a crowd of copies of one text, whose edits all differ, a set may be linked
with the original alone, and that is rarely next to it. So sets that agree in
one of ``BANDS`` parts of their hashes meet once more, if they are in different
groups by then: each with the most linked set among them, their hub. A set that
stays outside the hub's group can only be linked with one that differs from the
hub in the same shingles, so it meets those it shares rare differences with.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.graph import components
from cardpulse.llm.words import shingle_sets, slices, words_of
from cardpulse.session import materialize

TREES, DEPTH = 10, 8
HASHES = 128  # of which the trees use TREES * DEPTH; the sketch has a byte of each
NEAR = 4  # neighbours on each side of a set in each tree
BEST = 3  # candidates of a set that are confirmed before all others
# The share of equal sketch bytes may fall this much below the similarity: three
# and a half standard deviations for a similarity of 0.8.
SLACK = 0.125
BANDS = 20  # parts of the trees' hashes; sets at a similarity of 0.8 agree in one with 99.997 percent
ORDERED = 256  # sets of a crowd whose shingles are counted, to put rare ones first

_FACTORS = np.random.default_rng(11).integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


def _minimums(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([(short[i : i + 4096, None] * _FACTORS).min(axis=0) for i in range(0, len(short), 4096)], axis=0)


def _key(shingles: np.ndarray) -> int:
    """One number for a set; sets with the same number count as equal."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _described(texts: DataFrame, words: int) -> DataFrame:
    """id, size and key of every text's set; labels and sketch once a task."""

    def run(batches):
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            out = {"id": batch.column("id"), "n": [], "node": [], "labels": [], "sketch": []}
            for x in shingle_sets(words_of(batch.column("text")), words):
                key = _key(x) if len(x) else None
                least = _minimums(x) if len(x) and key not in seen else None
                seen.add(key)
                out["n"].append(len(x))
                out["node"].append(key)
                out["labels"].append(None if least is None else least[: TREES * DEPTH].astype(">u4").tobytes())
                out["sketch"].append(None if least is None else least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("id", pa.int64()), ("n", pa.int64()), ("node", pa.int64()), ("labels", pa.binary()), ("sketch", pa.binary())
            ]))

    return materialize(texts.mapInArrow(run, "id long, n long, node long, labels binary, sketch binary"))


def _fixed(column: pa.Array, kind, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _neighbours(percent: int):
    """Pairs of sets that are close in a sorted order and have like sketches."""

    def run(batches):
        before = None
        for batch in batches:
            rows = (
                batch.column("tree").to_numpy(), _fixed(batch.column("label"), ">u4", DEPTH)[:, 0], batch.column("node").to_numpy(),
                batch.column("n").to_numpy(), _fixed(batch.column("sketch"), np.uint8, HASHES),
            )
            old = 0 if before is None else len(before[0])
            if old:
                rows = tuple(np.concatenate(x) for x in zip(before, rows))
            tree, first, node, n, sketch = rows
            a, b = [], []
            for gap in range(1, NEAR + 1):
                j = np.arange(max(gap, old), len(tree))
                i = j - gap
                fits = (tree[i] == tree[j]) & (first[i] == first[j]) & (node[i] != node[j])
                fits &= 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
                a.append(i[fits])
                b.append(j[fits])
            a, b = np.concatenate(a), np.concatenate(b)
            alike = (sketch[a] == sketch[b]).sum(axis=1)
            keep = alike >= (percent / 100 - SLACK) * HASHES
            a, b, alike = a[keep], b[keep], alike[keep]
            yield pa.RecordBatch.from_pydict({
                "a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b]), "alike": alike.astype(np.int32),
            })
            before = tuple(x[-NEAR:] for x in rows)

    return run


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    sets = nodes.where("labels is not null").dropDuplicates(["node"])
    width = 4 * DEPTH
    forest = sets.select(
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "labels", "node", "n", "sketch"
    ).select("tree", F.expr(f"substring(labels, tree * {width} + 1, {width})").alias("label"), "node", "n", "sketch")
    order = ["tree", "label", "node"]
    near = forest.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(percent), "a long, b long, alike int")
    return materialize(near.groupBy("a", "b").agg(F.first("alike").alias("alike")))


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and sketches allow them to be similar."""

    def run(batches):
        for batch in batches:
            equal = (_fixed(batch.column("x"), np.uint8, HASHES) == _fixed(batch.column("y"), np.uint8, HASHES)).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(equal >= (percent / 100 - SLACK) * HASHES))

    x = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("y"))
    sized = pairs.join(x, "a").join(y, "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return sized.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _rooted(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the root of each node's group; a node without links is its own."""
    return rows.join(groups.select("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are not in one group yet."""
    of_a = groups.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    of_b = groups.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
    joined = pairs.select("a", "b").join(of_a, "a", "left").join(of_b, "b", "left")
    return joined.where(~F.coalesce(F.col("root_a") == F.col("root_b"), F.lit(False))).select("a", "b")


def _crowded(sets: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets of different groups that agree in a band: band, node and the most
    linked set of the band, its ``hub``."""
    width = 4 * TREES * DEPTH // BANDS
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    rows = _rooted(sets.select("node", "labels"), groups).join(degrees, "node", "left").select(
        "node", "root", F.coalesce("degree", F.lit(0)).alias("degree"), "labels", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("i")
    ).select("node", "root", "degree", F.xxhash64("i", F.expr(f"substring(labels, i * {width} + 1, {width})")).alias("band"))
    hubs = rows.groupBy("band").agg(
        F.min("root").alias("r1"), F.max("root").alias("r2"), F.max(F.struct("degree", "node")).alias("hub")
    ).where("r1 <> r2").select("band", F.col("hub.node").alias("hub"))
    return materialize(rows.select("band", "node").join(hubs, "band"))


def _side_by_side(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``pairs`` with the texts ``x`` and ``y`` of their sets ``a`` and ``b``."""
    pairs = materialize(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    where = nodes.join(wanted, "node").groupBy("node").agg(F.min("id").alias("id")).select("node", F.coalesce("id", F.lit(-1)).alias("at"))
    # an id that is null or repeated has several texts, of which one has the set
    found = texts.join(where, F.coalesce(texts["id"], F.lit(-1)) == where["at"]).select("node", "text")

    def own(batches):
        for batch in slices(batches, "text"):
            sets = shingle_sets(words_of(batch.column("text")), words)
            same = [len(x) > 0 and _key(x) == node for node, x in zip(batch.column("node").to_pylist(), sets)]
            yield batch.filter(pa.array(same, pa.bool_()))

    members = materialize(found.mapInArrow(own, "node long, text binary").dropDuplicates(["node"]))
    x = members.select(F.col("node").alias("a"), F.col("text").alias("x"))
    y = members.select(F.col("node").alias("b"), F.col("text").alias("y"))
    return pairs.join(x, "a").join(y, "b")


def _sets_of(batches, words: int):
    """Batches of pairs, each with the sets of its texts ``x`` and ``y``."""
    for batch in slices(slices(batches, "x"), "y"):
        yield batch, zip(*[shingle_sets(words_of(batch.column(c)), words) for c in ("x", "y")])


def _confirmed(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""

    def similar(batches):
        for batch, sets in _sets_of(batches, words):
            keep = []
            for x, y in sets:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = _side_by_side(pairs.select("a", "b"), texts, nodes, words)
    return materialize(both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"))


def _differing(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """For each set ``a`` of a crowd and its hub ``b`` the shingles that only
    one of them has, and how many of these to index and how many to look up,
    whatever order all sets of the hub put them in.

    Two sets of n and m shingles are linked when at most r * (n + m) are in one
    of them alone. So they share all their differences from the hub but for
    that many. If one is not linked with the hub, they even share more than
    half of those of the other one, but for r times what this has more than the
    hub. Twice what two sets must share is the sum of what they ``owe``, here
    in units of 1 / (100 + percent).
    """
    less, more = 100 - percent, 100 + percent

    def run(batches):
        for batch, sets in _sets_of(batches, words):
            found, indexed, sought, owe = [], [], [], []
            for x, hub in sets:
                found.append(np.setxor1d(x, hub, assume_unique=True).astype(np.int64))
                n = len(found[-1])
                shared = n - less * (len(x) + 100 * len(x) // percent) // more
                half = (more * n - less * (len(x) - len(hub))) // (2 * more) + 1
                indexed.append(n + 1 - max(1, half, shared))
                sought.append(n + 1 - max(1, shared))
                owe.append(more * n - less * len(x))
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("a"), "hub": batch.column("b"), "root": batch.column("root"), "outside": batch.column("outside"),
                "shingles": pa.array(found, pa.list_(pa.int64())), "indexed": pa.array(indexed, pa.int32()), "sought": pa.array(sought, pa.int32()),
                "owe": pa.array(owe, pa.int64()),
            })

    both = _side_by_side(pairs, texts, nodes, words).select("a", "b", "root", "outside", "x", "y")
    return materialize(both.mapInArrow(
        run, "node long, hub long, root long, outside boolean, shingles array<long>, indexed int, sought int, owe long"
    ))


def _rare_first(batches):
    """The first shingles of each set's differences: those that are not among
    the frequent ones of its hub, then these, the most frequent one last."""
    for batch in batches:
        found = []
        for shingles, often in zip(batch.column("shingles"), batch.column("often")):
            x, often = shingles.values.to_numpy(), often.values.to_numpy() if often.is_valid else np.empty(0, np.int64)
            rank = np.zeros(len(x), np.int64)
            _, at, place = np.intersect1d(x, often, assume_unique=True, return_indices=True)
            rank[at] = place + 1
            found.append(x[np.lexsort((x, rank))])
        first = {c: [x[:n] for x, n in zip(found, batch.column(c).to_pylist())] for c in ("indexed", "sought")}
        yield pa.RecordBatch.from_pydict(
            {c: batch.column(c) for c in ("node", "hub", "root", "outside", "owe")} | {"n": pa.array([len(x) for x in found], pa.int32())} | {c: pa.array(x, pa.list_(pa.int64())) for c, x in first.items()}
        )


def _outside(crowds: DataFrame, groups: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The sets outside their hub's group, each with the sets of other groups
    that may be linked with it, as they share rare differences from the hub."""
    heads = _rooted(crowds.select(F.col("hub").alias("node")).distinct(), groups).select(F.col("node").alias("hub"), F.col("root").alias("head"))
    members = materialize(_rooted(crowds.select("hub", "node").distinct(), groups).join(heads, "hub").where("node <> hub"))
    members = members.join(members.where("root <> head").select("hub").distinct(), "hub", "left_semi")
    pairs = members.select(F.col("node").alias("a"), F.col("hub").alias("b"), "root", (F.col("root") != F.col("head")).alias("outside"))
    found = _differing(pairs, texts, nodes, words, percent)

    # any order finds all pairs; about ORDERED sets of a crowd tell which shingles are frequent in it
    every = found.groupBy("hub").agg(F.ceil(F.count("*") / F.lit(ORDERED)).alias("every"))
    some = found.join(every, "hub").where(F.pmod(F.xxhash64("node"), "every") == 0)
    often = some.select("hub", F.explode("shingles").alias("shingle")).groupBy("hub", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    often = often.groupBy("hub").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("often")).select("hub", "often.shingle")
    first = materialize(found.join(often.withColumnRenamed("shingle", "often"), "hub", "left").select(
        "node", "hub", "root", "outside", "owe", "shingles", "indexed", "sought", "often"
    ).mapInArrow(_rare_first, "node long, hub long, root long, outside boolean, owe long, n int, indexed array<long>, sought array<long>"))

    members = first.select("hub", "node", "root", "owe", "n", F.posexplode("indexed").alias("at", "shingle"))
    others = first.where("outside").select("hub", "node", "root", "owe", "n", F.posexplode("sought").alias("at", "shingle"))
    others = others.select("hub", "shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "owe", "n", "at")])
    # from the first shingle that two sets share, both must have enough left
    left = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    enough = 2 * (100 + percent) * left >= F.col("owe") + F.col("other_owe")
    met = members.join(others, ["hub", "shingle"]).where(enough & (F.col("root") != F.col("other_root")))
    return met.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, words: int = 2, percent: int = 80,
) -> DataFrame:
    """Group the texts of ``docs`` by links of similar sets of word windows.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (the smallest id that links reach, its own
    included) and ``kept``, true for that smallest one. Every link is
    confirmed. A pair at the threshold is found with a probability of more than
    99.9 percent, also in a crowd of sets that are nearly as close to both. A-Z
    count as a-z. A text of fewer words than a shingle is one shingle of all its
    words; null and empty texts have none and are linked with nothing. Rows with a
    null id take part, and are kept if nothing with an id is linked to them.
    Repeated rows are copies like any others, further columns are ignored, and
    an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    described = _described(texts, words)
    nodes = described.select("id", "n", "node")
    pairs = _candidates(described, percent)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"), "a", "b", "alike")
    best = Window.partitionBy("node").orderBy(F.col("alike").desc(), "a", "b")  # bounded by TREES and NEAR
    first = ends.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BEST).select("a", "b").distinct()
    links = _confirmed(first, texts, nodes, words, percent)
    groups = components(links)
    rest = _apart(pairs, groups).join(first, ["a", "b"], "left_anti")
    links = materialize(links.union(_confirmed(rest, texts, nodes, words, percent)))
    groups = components(links)

    sets = materialize(described.where("labels is not null").dropDuplicates(["node"]).select("node", "n", "labels", "sketch"))
    tried, crowds = pairs.select("a", "b"), _crowded(sets, links, groups)
    central = crowds.where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    central = materialize(_alike(_apart(central, groups).join(tried, ["a", "b"], "left_anti"), sets, percent))
    links = materialize(links.union(_confirmed(central, texts, nodes, words, percent)))
    groups = components(links)
    others = _outside(crowds, groups, texts, nodes, words, percent).join(tried.union(central), ["a", "b"], "left_anti")
    groups = components(links.union(_confirmed(_alike(others, sets, percent), texts, nodes, words, percent)))

    linked = nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = linked.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return linked.join(least, "root", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
