"""Velocity rule: many distinct payments of one card in a tumbling minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.functions.timefmt import instant_text
from cardpulse.operators.scan import Running, running
from cardpulse.operators.windows import max_record_ms, with_lateness

MINUTE_MS = 60_000


def closed_minute_counts(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Non-late counts per (card_id, minute) for windows that have closed.
    Columns: card_id, _ws, _we (ms), count."""
    d = with_lateness(dedup, MINUTE_MS, rules)
    horizon = max_record_ms(dedup)
    return (
        d.where(~F.col("_late"))
        .groupBy("card_id", "_ws", "_we")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("_we") + rules.grace_ms <= horizon)
    )


def velocity_alerts(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One alert per closed card-minute with at least the threshold count."""
    return alerts_from_counts(closed_minute_counts(dedup, rules), rules)


def alerts_from_counts(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Alerts from the counts of closed minutes (card_id, _ws, _we, count)."""
    return counts.where(F.col("count") >= rules.velocity_min_count).select(
        F.lit("velocity_attack").alias("type"),
        "card_id",
        F.col("count").cast("long").alias("count"),
        instant_text(F.col("_ws")).alias("window_start"),
        instant_text(F.col("_we")).alias("window_end"),
    )


def velocity_threshold_sweep(dedup: DataFrame, rules: Rules = DEFAULT_RULES, low: int = 2, high: int = 10) -> DataFrame:
    """Alerts and alerted cards each count threshold in [low, high] would give."""
    c = closed_minute_counts(dedup, rules)
    # each closed window counts for every threshold it reaches
    # windows below the lowest threshold reach none (sequence would count down)
    reached = c.where(F.col("count") >= low).select(
        "card_id",
        F.explode(F.sequence(F.lit(low), F.least(F.col("count").cast("int"), F.lit(high)))).alias("threshold"),
    )
    per_threshold = reached.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("card_id").alias("cards")
    )
    spark = dedup.sparkSession
    grid = spark.range(low, high + 1).select(F.col("id").cast("int").alias("threshold"))
    return (
        grid.join(F.broadcast(per_threshold), on="threshold", how="left")
        .select(
            "threshold",
            F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
            F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        )
    )


def velocity_sliding_bursts(dedup: DataFrame, rules: Rules = DEFAULT_RULES, span_ms: int = 60_000) -> DataFrame:
    """Rows that open a burst: at least the threshold of the card's rows in
    [record_ts, record_ts + span).

    The count at time t is (rows before t + span) - (rows before t). Both come
    from running sums over the card's distinct record times (one row per
    time, so chunks of times bound every window): the first by probing, for
    each time t, the last distinct time at or before t + span - 1.
    """
    ms = F.unix_millis("record_ts")
    per_time = dedup.groupBy("card_id", ms.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    cum = running(per_time, ["card_id"], "_t", [Running("_before", "sum", F.col("_n"))],
                  inclusive=False, chunk_rows=rules.scan_chunk_rows)
    cum = cum.withColumn("_before", F.coalesce("_before", F.lit(0))).withColumn("_upto", F.col("_before") + F.col("_n"))
    data = cum.select("card_id", "_t", F.lit(0).alias("_kind"), F.col("_t").alias("_src"), "_upto")
    probes = cum.select("card_id", (F.col("_t") + span_ms - 1).alias("_t"), F.lit(1).alias("_kind"),
                        F.col("_t").alias("_src"), F.lit(None).cast("long").alias("_upto"))
    seen = running(
        data.unionByName(probes), ["card_id"], "_t",
        [Running("_last", "max", F.when(F.col("_kind") == 0, F.struct(F.col("_t"), F.col("_upto"))))],
        inclusive=True, chunk_rows=rules.scan_chunk_rows, tiebreak=["_kind"],
    ).where(F.col("_kind") == 1).select("card_id", F.col("_src").alias("_t"), F.col("_last._upto").alias("_within"))
    counts = cum.join(seen, ["card_id", "_t"]).select(
        "card_id", "_t", (F.col("_within") - F.col("_before")).alias("count")
    ).where(F.col("count") >= rules.velocity_min_count)
    rows = dedup.select("partition", "offset", "card_id", "record_ts", ms.alias("_t"))
    return rows.join(counts, ["card_id", "_t"]).select(
        "partition", "offset", "card_id", F.col("record_ts").alias("burst_start"), F.col("count").cast("long")
    )
