"""Texts that share most of their word windows, linked and grouped.

Two texts are linked when the Jaccard similarity of their sets of distinct
five-word windows (shingles) is at least a threshold. The join is exact. It
works on the distinct sets, so copies cost nothing, in these steps:

1. Shingles in more than ``crowd`` sets are frequent. All sets are put in one
   order: rare shingles by hash, then frequent ones by hash.
2. A set that may miss ``e`` shingles of a partner shares one with it among
   the first ``e + 1``. Those are indexed, if they are rare, one by one.
3. A set without so many rare shingles extends its prefix into the frequent
   ones, which fall into classes by hash. With one more shingle for each
   class, a partner must share two of some class, so pairs of shingles of one
   class are indexed: a pair is in far fewer sets than either of its halves.
4. Sets that meet in the index are candidates. What two sets with enough rare
   shingles share there bounds what they can share at all, which drops most;
   the others are verified on the whole sets.

Only the groups matter in the end, so a node is first verified against one
partner, and then only against candidates that are not yet in its group. No
group of the index is ever paired with itself when it holds many sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.graph import components
from cardpulse.llm.words import mix, shingle_sets, slices, words_of
from cardpulse.session import materialize

MOST_FREQUENT = 1 << 21  # frequent shingles that are sent to every task: 16 MB
BUCKET_BYTES = 1 << 23
# the order of a crowd's sets: first those with the fewest shingles that are not frequent
CENTRAL = "struct(size_a - most_a as own, size_a, a)"


class Threshold:
    """A similarity of ``percent`` in whole numbers, so that ties are exact."""

    def __init__(self, percent: int):
        self.percent = percent

    def least_shared(self, n):
        """What a set of n shares with a partner, at least."""
        return -(-self.percent * n // 100)

    def shared(self, total):
        """What two sets of ``total`` shingles together share, at least."""
        return -(-self.percent * total // (100 + self.percent))


def _key(shingles: np.ndarray) -> int:
    """One number for a set; sets with the same number count as equal."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The sets of a task's texts with their keys, each distinct set once."""
    seen: set[int] = set()
    for batch in slices(batches, "text"):
        out = []
        for x in shingle_sets(words_of(batch.column("text")), size):
            if len(x) and (key := _key(x)) not in seen:
                seen.add(key)
                out.append((key, x))
        if out:
            yield out


def _dealt(bits: int, order_by: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows of packed arrays, one for each range of the hashes ``order_by``.
    The rest of a hash, 32 bits of it, is column ``low``."""
    order = np.argsort(order_by)
    by = order_by[order]
    bucket = (by >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(by), np.int64)
    low = ((by << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
    packed = {"low": low} | {name: values[order] for name, values in columns.items()}
    return pa.RecordBatch.from_pydict(
        {"bucket": pa.array(bucket[cuts[:-1]], pa.int64())}
        | {name: pa.array([v[a:b].tobytes() for a, b in spans], pa.binary()) for name, v in packed.items()}
    )


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)


def _prefixes(x: np.ndarray, frequent: np.ndarray, bits: int, t: Threshold) -> tuple[np.ndarray, np.ndarray, int]:
    """The rare shingles to index, all frequent ones, and how many more of
    these the prefix needs (0 if the rare ones do)."""
    if len(frequent):
        token = x >> np.uint64(32 - bits)
        at = np.minimum(np.searchsorted(frequent, token), len(frequent) - 1)
        often = frequent[at] == token
    else:
        often = np.zeros(len(x), bool)
    most = len(x) - t.least_shared(len(x)) + 1
    rare = x[~often]
    return rare[:most], x[often], max(0, most - len(rare))


def _combinations(often: np.ndarray, missing: int, size: int, t: Threshold) -> np.ndarray:
    """Keys of pairs of frequent shingles of one class.

    The number of classes follows the size of the larger set of a pair, so a
    set is indexed for its own size and for the largest partner it can have.
    """
    out = []
    for band in {max(0, n.bit_length() - 5) for n in (size, 100 * size // t.percent)}:
        of = (often & np.uint64((1 << band) - 1)).astype(np.int64)
        new = np.zeros(len(of), np.int64)
        new[np.unique(of, return_index=True)[1]] = 1
        enough = np.flatnonzero(np.arange(1, len(of) + 1) - np.cumsum(new) >= missing)
        p = int(enough[0]) + 1 if len(enough) else len(of)
        order = np.argsort(of[:p], kind="stable")
        kept, of = often[:p][order], of[:p][order]
        for gap in range(1, p):  # pairs that lie so far apart within a class
            same = of[gap:] == of[:-gap]
            if not same.any():
                break
            out.append(mix(kept[:-gap][same] * np.uint64(3) + mix(kept[gap:][same] + np.uint64(band))))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _pairs(table: pa.Table, crowd: int, t: Threshold) -> pa.Table:
    """Candidates among the sets of one range of shingles, with the number of
    shingles they share here; from a shingle of too many sets, its members."""
    low, node, size = _joined(table, "low", np.uint32), _joined(table, "node", np.int64), _joined(table, "size", np.int32)
    order = np.lexsort((node, low))
    low, node, size = low[order], node[order], size[order]
    once = np.r_[True, (low[1:] != low[:-1]) | (node[1:] != node[:-1])]
    low, node, size = low[once], node[once], size[once]
    few, size = size < 0, np.abs(size)
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    count = np.diff(np.r_[first, len(low)])
    left, right = [], []
    for n in np.unique(count[(count > 1) & (count <= 2 * crowd)]).tolist():
        i, j = np.triu_indices(n, 1)
        for starts in np.array_split(first[count == n], 1 + (count == n).sum() * len(i) // 1_000_000):
            a, b = (starts[:, None] + i).ravel(), (starts[:, None] + j).ravel()
            small, large = np.minimum(size[a], size[b]).astype(np.int64), np.maximum(size[a], size[b]).astype(np.int64)
            fits = 100 * small >= t.percent * large
            left.append(a[fits])
            right.append(b[fits])
    a = np.concatenate(left) if left else np.empty(0, np.int64)
    b = np.concatenate(right) if right else np.empty(0, np.int64)
    order = np.lexsort((node[b], node[a]))
    a, b = a[order], b[order]
    cut = np.flatnonzero(np.r_[True, (node[a][1:] != node[a][:-1]) | (node[b][1:] != node[b][:-1])]) if len(a) else a
    shared = np.diff(np.r_[cut, len(a)]).astype(np.int32)
    a, b = a[cut], b[cut]
    many = np.repeat(count > 2 * crowd, count)
    crowded = pa.table({
        "a": node[many], "b": pa.nulls(int(many.sum()), pa.int64()), "size_a": size[many],
        "size_b": pa.nulls(int(many.sum()), pa.int32()), "shared": pa.nulls(int(many.sum()), pa.int32()),
        "few": pa.nulls(int(many.sum()), pa.bool_()),
        "signature": low[many].astype(np.int64) + (table.column("bucket")[0].as_py() << 32 if len(low) else 0),
    })
    found = pa.table({
        "a": node[a], "b": node[b], "size_a": size[a], "size_b": size[b], "shared": shared, "few": few[a] & few[b],
        "signature": pa.nulls(len(a), pa.int64()),
    })
    return pa.concat_tables([found, crowded])


def _frequent(texts: DataFrame, size: int, bits: int, crowd: int) -> np.ndarray:
    """Shingles in more than ``crowd`` sets, as sorted hash prefixes. If they
    are too many to send around, only the more frequent ones: the order of
    shingles is free, it only has to be the same for all sets."""

    def count(batches):
        for sets in _sets(batches, size):
            tokens, n = np.unique(np.concatenate([x for _, x in sets]), return_counts=True)
            yield _dealt(bits, tokens, n=n.astype(np.int32))

    def sums(table: pa.Table) -> pa.Table:
        low, n = _joined(table, "low", np.uint32), _joined(table, "n", np.int32)
        order = np.argsort(low)
        low, n = low[order], n[order]
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        total = np.add.reduceat(n.astype(np.int64), first)
        keep = total > crowd
        return pa.table({"token": low[first][keep].astype(np.int64) + (table.column("bucket")[0].as_py() << 32), "n": total[keep]})

    counted = texts.select("text").mapInArrow(count, "bucket long, low binary, n binary")
    found = materialize(counted.groupBy("bucket").applyInArrow(sums, "token long, n long"))
    least = crowd
    while found.where(F.col("n") > least).count() > MOST_FREQUENT:
        least *= 2
    tokens = found.where(F.col("n") > least).select("token").toArrow().column("token").to_numpy()
    return np.sort(tokens.astype(np.uint64))


def _verified(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, t: Threshold) -> DataFrame:
    """The pairs (a, b) of ``pairs`` that are similar, by their whole sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    where = nodes.join(wanted, "node").groupBy("node").agg(F.min("id").alias("id"))
    where = where.select(F.col("node").alias("want"), F.coalesce("id", F.lit(-1)).alias("at"))

    def sets(batches):
        for batch in slices(batches, "text"):
            want = batch.column("want").to_pylist()
            found = {k: x for k, x in zip(want, shingle_sets(words_of(batch.column("text")), size)) if len(x) and _key(x) == k}
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(list(found), pa.int64()), "members": pa.array([x.tobytes() for x in found.values()], pa.binary())
            })

    def similar(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= t.percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    members = (
        texts.join(where, F.coalesce(texts["id"], F.lit(-1)) == where["at"])
        .select("want", "text").mapInArrow(sets, "node long, members binary")
        .groupBy("node").agg(F.first("members").alias("members"))
    )
    members = materialize(members)
    x = members.select(F.col("node").alias("a"), F.col("members").alias("x"))
    y = members.select(F.col("node").alias("b"), F.col("members").alias("y"))
    return materialize(pairs.select("a", "b").join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are not in one group yet."""
    of_a = groups.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    of_b = groups.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
    joined = pairs.join(of_a, "a", "left").join(of_b, "b", "left")
    return joined.where(~F.coalesce(F.col("root_a") == F.col("root_b"), F.lit(False))).select("a", "b")


def _able(crowds: DataFrame, percent: int) -> DataFrame:
    """The crowds without members that share too little with them to be similar
    to any set of the crowd, even to its smallest one."""
    least = crowds.groupBy("signature").agg(F.min("size_a").alias("least"), F.count("*").alias("n")).where("n > 1")
    partner = F.greatest("least", F.ceil(F.lit(percent) * F.col("size_a") / F.lit(100)))
    able = F.lit(100 + percent) * F.col("most_a") >= F.lit(percent) * (F.col("size_a") + partner)
    return crowds.join(least.drop("n"), "signature").where(able).drop("least")


def _crowded_pairs(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    """In every crowd, its members outside the group of its most central
    member, each with all members of other groups."""
    own = groups.select(F.col("node").alias("a"), "root")
    members = materialize(crowds.join(own, "a", "left").select("signature", "a", F.coalesce("root", "a").alias("root"), "size_a", "most_a"))
    head = members.groupBy("signature").agg(
        F.min_by("root", F.expr(CENTRAL)).alias("head"), F.min("root").alias("r1"), F.max("root").alias("r2")
    )
    head = head.where("r1 <> r2").select("signature", "head")
    split = members.join(head, "signature")
    outside = split.where("root <> head").select("signature", *[F.col(c).alias(f"{c[:-1]}b") for c in ("size_a", "most_a")],
                                                 F.col("a").alias("b"), F.col("root").alias("root_b"))
    met = split.join(outside, "signature").where("root <> root_b and (root = head or a < b)")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "size_a", "size_b", "most_a", "most_b")


def similar_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
    words: int = 5, percent: int = 75, crowd: int = 64,
) -> DataFrame:
    """Group the texts of ``docs`` by links of similar shingle sets.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size
    of its set) and ``component_id``, the smallest id that links reach, its own
    included. A-Z count as a-z. A text of fewer words than a shingle is one
    shingle of all its words; null and empty texts have none and are linked
    with nothing. Rows with a null id take part; their own id counts as
    missing. Repeated rows are copies like any others; further columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    t = Threshold(percent)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    amount = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (amount // BUCKET_BYTES).bit_length())
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent(texts, words, bits, crowd))

    def described(batches):
        for batch in slices(batches, "text"):
            sizes, keys, common, combined = [], [], [], []
            for x in shingle_sets(words_of(batch.column("text")), words):
                sizes.append(len(x))
                keys.append(_key(x) if len(x) else None)
                rare, often, missing = _prefixes(x, frequent.value, bits, t)
                common.append(len(often))
                combined.append(np.r_[mix(rare), _combinations(often, missing, len(x), t)].astype(np.int64) if missing else None)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_shingles": pa.array(sizes, pa.int64()),
                "node": pa.array(keys, pa.int64()), "common": pa.array(common, pa.int32()),
                "combined": pa.array(combined, pa.list_(pa.int64())),
            })

    def indexed(batches):
        for sets in _sets(batches, words):
            found = [_prefixes(x, frequent.value, bits, t) for _, x in sets]
            rare = [x for x, _, _ in found]
            n = [len(x) for x in rare]
            # a negative size marks a set with too few rare shingles
            sizes = [-len(x) if missing else len(x) for (_, x), (_, _, missing) in zip(sets, found)]
            if sum(n):
                yield _dealt(
                    bits, np.concatenate(rare), node=np.repeat(np.array([k for k, _ in sets], np.int64), n),
                    size=np.repeat(np.array(sizes, np.int32), n),
                )

    nodes = materialize(texts.mapInArrow(described, "id long, n_shingles long, node long, common int, combined array<long>"))
    single = texts.select("text").mapInArrow(indexed, "bucket long, low binary, node binary, size binary")
    met = materialize(single.groupBy("bucket").applyInArrow(
        lambda table: _pairs(table, crowd, t), "a long, b long, size_a int, size_b int, shared int, few boolean, signature long"
    ))
    total, larger = F.col("size_a") + F.col("size_b"), F.greatest("size_a", "size_b")
    shared = F.ceil(F.lit(percent) * total / F.lit(100 + percent)) - F.ceil(F.lit(percent) * larger / F.lit(100)) + 1
    pairs = materialize(
        met.where("b is not null").groupBy("a", "b")
        .agg(*[F.first(c).alias(c) for c in ("size_a", "size_b", "few")], F.sum("shared").alias("shared"))
        .where(F.col("few") | (F.col("shared") >= shared)).select("a", "b", "shared")
    )
    # sets that meet in a combination and share no rare shingle can share their
    # frequent ones at most; those that meet in a rare one can share all
    crowds = materialize(met.where("b is null").select("signature", "a", "size_a", F.col("size_a").alias("most_a")).union(
        nodes.where("combined is not null")
        .select(F.explode("combined").alias("signature"), F.col("node").alias("a"), F.col("n_shingles").cast("int"), "common")
    ).distinct())
    crowds = materialize(_able(crowds, percent))

    # the set of a crowd with the fewest shingles of its own is the likeliest original of the others
    heads = crowds.groupBy("signature").agg(F.min(F.expr(CENTRAL)).alias("head"), F.count("*").alias("n")).where("n > 1")
    first = pairs.groupBy("b").agg(F.max_by("a", "shared").alias("a")).select("a", "b").union(
        crowds.join(heads.select("signature", "head"), "signature").where("a <> head.a")
        .groupBy(F.col("a").alias("b")).agg(F.min("head").alias("head")).select("head.a", "b")
    ).distinct()
    links = _verified(materialize(first), texts, nodes, words, t)
    groups = components(links)
    fits = F.lit(100 + percent) * F.least("most_a", "most_b") >= F.lit(percent) * total
    rest = _apart(pairs, groups).union(_crowded_pairs(crowds, groups).where(fits).select("a", "b")).distinct()
    groups = components(links.union(_verified(materialize(rest), texts, nodes, words, t)))

    linked = nodes.select("id", "n_shingles", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = linked.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return linked.join(least, "root", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
