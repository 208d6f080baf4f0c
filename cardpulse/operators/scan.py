"""Running (prefix) aggregates in arrival order that stay parallel under skew.

A window partitioned by card or by topic partition would put a hot card, or
a whole partition, into one task. Instead the rows of every group are cut
into chunks of ``chunk_rows`` consecutive offsets:

1. a window per (group, chunk) gives the aggregate of the earlier rows of the
   same chunk; chunks of one group go to different tasks;
2. a grouped aggregate, combined map-side, gives one total per chunk, and a
   window over those totals gives what earlier chunks carry in;
3. a join on (group, chunk) with that carry table, which leaves out the first
   chunk of each group, completes each row.

Supported kinds are associative: ``max`` (of any orderable value, structs
included, nulls ignored), ``sum`` and ``count``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_scan_chunk"


@dataclass(frozen=True)
class Running:
    name: str
    kind: str  # "max", "sum" or "count"
    value: Column | None = None


def _agg(kind: str, value: Column | None) -> Column:
    if kind == "max":
        return F.max(value)
    if kind == "sum":
        return F.try_sum(value)
    if kind == "count":
        return F.count(F.lit(1)) if value is None else F.count(value)
    raise ValueError(kind)


def _reagg(kind: str, col: Column) -> Column:
    return F.max(col) if kind == "max" else F.try_sum(col)


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, inner)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
    return F.when(carry.isNull(), inner).when(inner.isNull(), carry).otherwise(carry + inner)


def running(
    df: DataFrame,
    by: list[str],
    order: str,
    specs: list[Running],
    *,
    inclusive: bool,
    chunk_rows: int,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add one column per spec: the aggregate over the group's rows before
    (``inclusive=False``) or up to and including (``inclusive=True``) each
    row, in ascending ``order`` (a long column, e.g. the offset)."""
    tiebreak = tiebreak or []
    upper = Window.currentRow if inclusive else -1
    # plain equality keeps the join on the window's own partitioning; a null
    # group key never matches a carried value, so such a group is one chunk
    known = reduce(and_, [F.col(c).isNotNull() for c in by])
    chunked = df.withColumn(
        CHUNK, F.when(known, F.expr(f"`{order}` div {int(chunk_rows)}")).otherwise(F.lit(0).cast("long"))
    )
    # rows that arrive partitioned by the group alone would satisfy the window
    # as they are and leave a hot group in one task
    dealt = chunked.repartition(*by, CHUNK)
    w_in = (
        Window.partitionBy(*by, CHUNK)
        .orderBy(order, *tiebreak)
        .rowsBetween(Window.unboundedPreceding, upper)
    )
    with_inner = dealt.select(
        "*", *[_agg(s.kind, s.value).over(w_in).alias(f"_in_{s.name}") for s in specs]
    )
    totals = chunked.groupBy(*by, CHUNK).agg(
        *[_agg(s.kind, s.value).alias(f"_tot_{s.name}") for s in specs]
    )
    w_chunks = Window.partitionBy(*by).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *[F.col(c).alias(f"_c_{c}") for c in by],
        F.col(CHUNK).alias("_c_chunk"),
        F.count(F.lit(1)).over(w_chunks).alias("_earlier"),
        *[_reagg(s.kind, F.col(f"_tot_{s.name}")).over(w_chunks).alias(f"_carry_{s.name}") for s in specs],
    ).where("_earlier > 0")
    cond = [with_inner[c] == carry[f"_c_{c}"] for c in by] + [
        with_inner[CHUNK] == carry["_c_chunk"]
    ]
    joined = with_inner.join(carry, on=cond, how="left")
    out_cols = [c for c in df.columns]
    return joined.select(
        *[joined[c] for c in out_cols],
        *[_combine(s.kind, F.col(f"_carry_{s.name}"), F.col(f"_in_{s.name}")).alias(s.name) for s in specs],
    )


def positions(df: DataFrame, group: str, order: list[Column | str]) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in its group under
    ``order``, without putting a group into one task.

    A global range-partitioned sort places rows; within a sort partition the
    generated id counts rows, and a small table of per-(group, partition)
    counts gives how many rows of the group earlier partitions hold.
    """
    from cardpulse.session import materialize

    ordered = df.orderBy(F.col(group), *order)
    # written once: the ids depend on the physical partitions, which must be
    # the same for the counts and for the rows
    tagged = materialize(ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_row"),
    ))
    spans = tagged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col(group).alias("_g"), F.col("_pid").alias("_gp"), "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"),
    )
    joined = tagged.join(spans, on=[tagged[group] == spans["_g"], tagged["_pid"] == spans["_gp"]])
    return joined.select(
        *[tagged[c] for c in df.columns],
        (F.col("_before") + F.col("_row") - F.col("_first")).alias("_pos"),
    )


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with ``rank``.

    Exact in two steps: the top ``k`` within (group, hash bucket of the row)
    and then within the group among those candidates, so no task ranks a
    whole large group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.drop("_salt", "_r").withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)
