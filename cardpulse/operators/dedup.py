"""De-duplication of re-sent transactions.

Within one (card_id, tx_id) pair, in arrival order, the first row is kept and
a later row is kept only when its record time is more than the retention
after the most recent kept row. The kept rows of a pair therefore step
forward by more than the retention each time, so a pair keeps few rows even
when it has very many copies.

The job never collects a pair into one task: one grouped aggregate (combined
map-side) gives each pair its size and first row, which settles every pair
with a single row and every first copy. The copies that remain are resolved
by a frontier loop: each round, one aggregate per pair finds the first copy
after the current kept row that is more than the retention later. The number
of rounds is the longest chain of kept copies, bounded by the time span over
the retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.session import checkpoint_root, materialize

PAIR = ["card_id", "tx_id"]


def _after(pos_offset, pos_partition, ref_offset, ref_partition):
    return (pos_offset > ref_offset) | ((pos_offset == ref_offset) & (pos_partition > ref_partition))


def dedup_transactions(valid: DataFrame, rules: Rules = DEFAULT_RULES, *, materialized: bool = False) -> DataFrame:
    """Valid rows kept by de-duplication, with all their columns.

    ``materialized`` says the input is already a written table; otherwise it
    is checkpointed first, since the job reads it more than once.
    """
    spark: SparkSession = valid.sparkSession
    checkpoint_root(spark)
    retention = int(rules.dedup_retention_ms)
    rows = (valid if materialized else materialize(valid)).withColumn("_ms", F.unix_millis("record_ts"))
    first = F.min(F.struct(F.col("offset").alias("o"), F.col("partition").alias("p"), F.col("_ms").alias("t")))
    stats = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("_n"), first.alias("_first"), F.max("_ms").alias("_last_ms")
    )
    # few pairs come more than once; only these are joined with the rows
    repeated = materialize(stats.where("_n > 1"))
    tagged = rows.join(repeated.select(*PAIR, "_first"), on=PAIR, how="left").select(*rows.columns, "_first")
    is_first = (F.col("offset") == F.col("_first.o")) & (F.col("partition") == F.col("_first.p"))
    direct = tagged.where(F.col("_first").isNull() | is_first).drop("_first")
    # pairs with a copy more than the retention after their first row: the
    # only ones that can keep more than one row (usually very few)
    frontier = materialize(
        repeated.where(F.col("_last_ms") > F.col("_first.t") + retention)
        .select(*PAIR, F.col("_first.o").alias("fo"), F.col("_first.p").alias("fp"), F.col("_first.t").alias("ft"))
    )
    if frontier.isEmpty():
        return direct.drop("_ms")
    later = materialize(
        rows.join(frontier, on=PAIR)
        .where(_after(F.col("offset"), F.col("partition"), F.col("fo"), F.col("fp")) & (F.col("_ms") > F.col("ft") + retention))
        .drop("fo", "fp", "ft")
    )
    kept_later = None
    while not frontier.isEmpty():
        cand = later.join(frontier, on=PAIR, how="inner").where(
            _after(F.col("offset"), F.col("partition"), F.col("fo"), F.col("fp"))
            & (F.col("_ms") > F.col("ft") + retention)
        )
        step = cand.groupBy(*PAIR).agg(
            F.min(F.struct(F.col("offset").alias("o"), F.col("partition").alias("p"), F.col("_ms").alias("t"))).alias("s")
        ).select(*PAIR, F.col("s.o").alias("fo"), F.col("s.p").alias("fp"), F.col("s.t").alias("ft"))
        frontier = materialize(step)
        kept_later = frontier if kept_later is None else kept_later.unionByName(frontier)
    result = direct
    if kept_later is not None:
        extra = later.join(
            kept_later.select(*PAIR, F.col("fo").alias("offset"), F.col("fp").alias("partition")),
            on=[*PAIR, "offset", "partition"],
            how="left_semi",
        )
        result = result.unionByName(extra)
    return result.drop("_ms")
