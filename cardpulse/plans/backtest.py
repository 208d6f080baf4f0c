"""The monitor over recorded topic dumps, every folder by itself in one job.

The ids of cards and merchants carry their folder while the rules run, and a
folder stands in for the topic partition. So no history, id, clock or catalogue
entry passes from one folder to another, and all folders share the same scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.operators import amount as AM
from cardpulse.operators import dedup as D
from cardpulse.operators import merchants as M
from cardpulse.operators import travel as T
from cardpulse.operators import validation as V
from cardpulse.operators import velocity as VE
from cardpulse.operators.windows import with_lateness
from cardpulse.plans.pipeline import MonitorOutputs, keyed_records
from cardpulse.session import configure, materialize
from cardpulse.sources import dumps as DU
from cardpulse.sources import tables as S

TRANSACTIONS, CATALOG = "card.transactions", "merchant.catalog"
MARK = "\x00"  # no folder name has it


def _own(name: str) -> Column:
    return F.concat("folder", F.lit(MARK), name).alias(name)


def _restored(rows: DataFrame, name: str) -> DataFrame:
    """The folder as a column again, and the id as it was."""
    at = F.instr(F.col(name), MARK)
    return rows.withColumn("folder", F.left(name, at - 1)).withColumn(name, F.substring(F.col(name), at + 1, F.length(name)))


def _closed(windows: DataFrame, rows: DataFrame, key: str, rules: Rules) -> DataFrame:
    """Windows that the largest record time of their folder has closed."""
    ends = rows.groupBy(F.col("partition").alias("_folder")).agg(F.max(F.unix_millis("record_ts")).alias("_last"))
    marked = windows.withColumn("_folder", F.substring_index(key, MARK, 1))
    return marked.join(ends, "_folder").where(F.col("_we") + rules.grace_ms <= F.col("_last")).drop("_folder", "_last")


def run_backtest(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All outputs of the monitor for each folder of replayed records
    (``folder, seq, topic, key, value, record_ts``): folder, output,
    record_key, payload."""
    records = materialize(records.where(F.col("topic").isin(TRANSACTIONS, CATALOG)).select(
        "folder", "topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"), "key", "value", "record_ts"))
    checked = materialize(V.checked_messages(records.where(F.col("topic") == TRANSACTIONS), carry=("folder",)))
    own = {"card_id": _own("card_id"), "merchant_id": _own("merchant_id"), "partition": F.col("folder").alias("partition")}
    valid = materialize(checked.where("reason is null").select(*[own.get(c, c) for c in V.VALID_COLUMNS]))
    decoded = M.merchant_record_decode(records.where(F.col("topic") == CATALOG).withColumn("key", _own("key")))

    kept = materialize(D.dedup_transactions(valid, rules, materialized=True))
    counts = with_lateness(kept, VE.MINUTE_MS, rules).where("not _late").groupBy("card_id", "_ws", "_we").agg(F.count(F.lit(1)).alias("count"))
    windows = M.window_parts(with_lateness(valid, rules.merchant_window_ms, rules).where("not _late"))
    stats = M.stats_from_windows(
        M.window_totals(_closed(windows, valid, "merchant_id", rules)), M.catalog_changes(decoded, rules), rules)
    return keyed_records(MonitorOutputs(
        dead_letters=checked.where("reason is not null").select("folder", "key", "reason", F.col("value").alias("raw")),
        velocity=_restored(VE.alerts_from_counts(_closed(counts, kept, "card_id", rules), rules), "card_id"),
        travel=_restored(T.impossible_travel_alerts(valid, rules), "card_id"),
        amount=_restored(AM.big_ticket_alerts(valid, rules), "card_id"),
        merchant_stats=_restored(stats, "merchant_id"),
    ), carry=("folder",))


def recorded_feed_backtest(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    configure(spark)
    return run_backtest(DU.topic_replay(S.dump_lines(spark, root), rules), rules)
