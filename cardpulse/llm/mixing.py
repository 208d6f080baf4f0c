"""Mix sources to target weights, to the word.

Documents are counted by source and exact length. A source's target is met by
whole passes over it and a part of one more; for that part a proportional
share of every length is taken, and a bounded knapsack over the documents left
fills the rest of the budget. Which documents of a length are taken is drawn
by a seeded hash, their ticket: those up to a last one are taken. Only tickets
are sorted; the documents themselves stay where they are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024  # into which the documents of one source and length are dealt
ROOM = 1 << 16  # words that are left to the knapsack


def targets(sizes: dict, weights: tuple[float, ...], share: float, most: float) -> dict:
    """Words to take from each source (None: documents without a source).

    Sources in order of their names, None last, have the weights in turn and
    share ``share`` times all words. None gets over ``most`` times its size;
    what is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, out, left = share * sum(sizes.values()), {}, list(order)
    while left:
        total = sum(weight[s] for s in left)
        over = [s for s in left if budget * weight[s] / total > most * sizes[s]]
        if not over:
            return out | {s: budget * weight[s] / total for s in left}
        out |= {s: float(most * sizes[s]) for s in over}
        budget -= sum(most * sizes[s] for s in over)
        left = [s for s in left if s not in over]
    return out


def fit(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come as
    near to ``budget`` as the knapsack finds."""
    total = int((lengths * counts).sum())
    taken = np.floor(counts * min(1.0, budget / max(1, total))).astype(np.int64)
    rest = budget - int((lengths * taken).sum())
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        n = min(int(counts[i] - taken[i]), max(0, rest - ROOM) // int(lengths[i]))
        taken[i] += n
        rest -= n * int(lengths[i])
    if rest <= 0:
        return taken
    # sums up to twice the rest: one just above may be nearer than one below
    reached = np.zeros(2 * rest + 1, bool)
    reached[0] = True
    by = np.full(2 * rest + 1, -1, np.int32)
    items = []
    for i in order[::-1]:
        left, n = min(int(counts[i] - taken[i]), 2 * rest // int(lengths[i])), 1
        while left > 0 and not reached[rest]:
            n = min(n, left)
            weight = n * int(lengths[i])
            new = np.flatnonzero(reached[: len(reached) - weight] & ~reached[weight:]) + weight
            by[new] = len(items)
            reached[new] = True
            items.append((i, n, weight))
            left, n = left - n, 2 * n
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - rest))])
    while at:
        i, n, weight = items[by[at]]
        taken[i] += n
        at -= weight
    return taken


def _last_tickets(tickets: DataFrame, counted: DataFrame, plan: DataFrame, group: list[str]) -> DataFrame:
    """For each source and length the last ticket taken, in order of bucket and
    ticket, how many rows are ``equal`` in it and how many of these are ``taken``."""
    before = F.sum("n").over(Window.partitionBy(*group).orderBy("bucket")) - F.col("n")
    bucket = counted.withColumn("before", before).join(plan, group).where("before < chosen and chosen <= before + n")
    bucket = bucket.select(*group, "bucket", (F.col("chosen") - F.col("before")).alias("quota"))
    equal = tickets.join(bucket, [*group, "bucket"]).groupBy(*group, "bucket", "quota", "ticket").agg(F.count("*").alias("equal"))
    ahead = F.sum("equal").over(Window.partitionBy(*group).orderBy("ticket")) - F.col("equal")
    return materialize(
        equal.withColumn("taken", F.col("quota") - ahead).where("taken > 0")
        .withColumn("taken", F.least("taken", "equal")).groupBy(*group)
        .agg(F.max(F.struct("ticket", "bucket", "equal", "taken")).alias("last"))
        .select(*group, F.col("last.bucket").alias("last_bucket"), F.col("last.ticket").alias("last_ticket"), "last.equal", "last.taken")
    )


def mix(
    docs: DataFrame, keep: list[str], *, source_column: str = "source", text_column: str = "text", seed: int = 17,
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``row`` (a struct of the columns ``keep``), ``size`` (words),
    ``source_size``, ``target`` (words of its source) and ``copies``. Null and
    empty texts have size 0 and are never taken; documents without a source
    are a source of their own; repeated rows are documents of their own. An
    empty table gives an empty result. One row for each source is held by the
    program that starts the job; a task of the knapsack holds one row for each
    distinct length of a source.
    """
    spark = docs.sparkSession
    text = F.col(text_column).cast("string")
    sized = docs.select(
        F.struct(*keep).alias("row"), F.coalesce(F.col(source_column), F.lit("")).alias("source"),
        F.col(source_column).isNull().alias("nameless"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), *[c for c in keep if docs.schema[c].dataType.typeName() != "map"]).alias("ticket"),
    ).withColumn("bucket", F.pmod("ticket", F.lit(BUCKETS)))
    group = ["source", "nameless", "size"]
    tickets = materialize(sized.select(*group, "bucket", "ticket"))
    counted = materialize(tickets.groupBy(*group, "bucket").agg(F.count("*").alias("n")))
    sizes = {
        None if r["nameless"] else r["source"]: r["words"]
        for r in counted.groupBy("source", "nameless").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()
    }
    goals = [
        (s or "", s is None, sizes[s], float(t), min(int(most), int(t // sizes[s])) if sizes[s] else 0)
        for s, t in targets(sizes, weights, share, most).items()
    ]
    goals = F.broadcast(spark.createDataFrame(goals, "source string, nameless boolean, source_size long, target double, passes int"))

    def chosen(of: pd.DataFrame) -> pd.DataFrame:
        budget = int(round(of["target"].iloc[0] - of["passes"].iloc[0] * of["source_size"].iloc[0]))
        of = of.sort_values("size")
        of["chosen"] = fit(of["size"].to_numpy(), of["documents"].to_numpy(), budget)
        return of[[*group, "chosen"]]

    by_length = counted.where("size > 0").groupBy(*group).agg(F.sum("n").alias("documents")).join(goals, ["source", "nameless"])
    plan = by_length.groupBy("source", "nameless").applyInPandas(chosen, "source string, nameless boolean, size long, chosen long")
    last = _last_tickets(tickets, counted, plan, group)
    dealt = sized.join(last, group, "left").join(goals, ["source", "nameless"]).withColumn("place", F.lit(1))
    if not last.where("taken < equal").isEmpty():  # equal rows of which only some are taken
        torn = F.coalesce((F.col("ticket") == F.col("last_ticket")) & (F.col("taken") < F.col("equal")), F.lit(False))
        place = F.row_number().over(Window.partitionBy(*group).orderBy("ticket"))
        dealt = dealt.where(~torn).union(dealt.where(torn).withColumn("place", place))
    within = F.struct("bucket", "ticket") < F.struct("last_bucket", "last_ticket")
    extra = within | ((F.col("ticket") == F.col("last_ticket")) & (F.col("place") <= F.col("taken")))
    extra = F.coalesce(F.col("last_ticket").isNotNull() & extra, F.lit(False)).cast("int")
    return dealt.select("row", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("passes") + extra).otherwise(0).alias("copies"))
