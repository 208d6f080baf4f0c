"""Windows of a running stream that stay correct when rows arrive late.

A window closes by the largest record time of all topic partitions, but
whether a row is late depends on its own partition. So rows of a partition
that is behind still count after the window has been published, and the
published row has to follow. The store keeps, for each batch,

* how far every partition's clock has come,
* partial sums per window over the rows that are not late, and
* the published row of every window that the batch closes or may change,

and the newest published row of a window counts. A batch reads only windows
from the earliest one on that it touches. All steps are Spark aggregates over
the batch and those windows; no partition, card or merchant is held in one
task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.operators import dedup as D
from cardpulse.operators import merchants as M
from cardpulse.operators import velocity as VE
from cardpulse.operators.windows import with_lateness
from cardpulse.session import materialize
from cardpulse.streaming.tables import BatchTable

VELOCITY_SCHEMA = "type string, card_id string, count long, window_start string, window_end string"
STATS_SCHEMA = (
    "type string, merchant_id string, name string, category string, city string, volume long, "
    "total_amount double, declined_rate double, suspect boolean, window_start string, window_end string"
)
COUNTS_SCHEMA = "type string, count long"


@dataclass(frozen=True)
class WindowRule:
    """What a store counts: ``parts`` of the rows of windows, how parts of one
    window are ``merged``, and the rows ``published`` for closed windows, of
    which those that meet ``alert`` count as alerts of ``type``."""

    type: str
    key: str
    size_ms: int
    parts_schema: str
    parts: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame], DataFrame]
    schema: str
    published: Callable[[DataFrame], DataFrame]
    alert: str = "true"


class WindowStore:
    def __init__(self, spark: SparkSession, folder: str, rule: WindowRule, rules: Rules = DEFAULT_RULES):
        self.rule, self.rules = rule, rules
        self.clocks = BatchTable(spark, f"{folder}/clocks", "partition int, clock_ms long")
        self.parts = BatchTable(spark, f"{folder}/parts", f"{rule.key} string, _ws long, _we long, {rule.parts_schema}")
        self.rows = BatchTable(spark, f"{folder}/rows", f"_ws long, {rule.schema}")
        self.counts = BatchTable(spark, f"{folder}/counts", COUNTS_SCHEMA)

    def current(self) -> DataFrame:
        """The published row of each window."""
        return self._published().drop("_ws")

    def _published(self, upto: int | None = None, start: int | None = None) -> DataFrame:
        since = "true" if start is None else f"_ws >= {start}"
        return self.rows.latest([self.rule.key, "window_start"], upto, since)

    def update(self, rows: DataFrame, batch_id: int, changed_ms: int | None = None) -> None:
        """Count a batch of rows (``partition``, ``offset``, ``record_ts`` and
        what the rule reads). ``changed_ms`` is the earliest record time of
        other input of the rule that came with the batch."""
        size, grace = self.rule.size_ms, self.rules.grace_ms
        before = self.clocks.read(batch_id - 1).groupBy("partition").agg(F.max("clock_ms").alias("clock_ms"))
        timed = with_lateness(rows, size, self.rules, before)
        self.parts.write(self.rule.parts(timed.where(~F.col("_late"))), batch_id)
        self.clocks.write(rows.groupBy("partition").agg(F.max(F.unix_millis("record_ts")).alias("clock_ms")), batch_id)

        closed = before.agg(F.max("clock_ms")).first()[0]
        now = self.clocks.read(batch_id).agg(F.max("clock_ms")).first()[0]
        touched = self.parts.read(batch_id).where(F.col("batch_id") == batch_id).agg(F.min("_ws")).first()[0]
        starts = [t - grace - size for t in (closed, changed_ms) if t is not None]
        starts += [] if touched is None else [touched]
        if now is None or not starts:
            return
        start = min(starts)
        windows = self.rule.merged(self.parts.read(batch_id).where(F.col("_ws") >= start)).where(F.col("_we") + grace <= now)
        self.rows.write(self.rule.published(windows), batch_id)
        self._count(batch_id, start)

    def _count(self, batch_id: int, start: int) -> None:
        """The number of alerts changes by what the batch published anew."""
        total = self.counts.latest(["type"], batch_id - 1).first()
        old = self._published(batch_id - 1, start).where(self.rule.alert).count()
        new = self._published(batch_id, start).where(self.rule.alert).count()
        found = (total["count"] if total else 0) - old + new
        one = self.counts.spark.range(1)
        self.counts.write(one.select(F.lit(self.rule.type).alias("type"), F.lit(found).alias("count")), batch_id)


def _with_start(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_ws", F.unix_millis(F.to_timestamp("window_start")))


class VelocityWindows:
    """Velocity alerts: de-duplicated payments per card and minute."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        self.kept = BatchTable(
            spark, f"{folder}/kept", "partition int, offset long, record_ts timestamp, card_id string, tx_id string"
        )
        self.store = WindowStore(spark, folder, WindowRule(
            "velocity_attack", "card_id", VE.MINUTE_MS, "count long",
            lambda rows: rows.groupBy("card_id", "_ws", "_we").agg(F.count(F.lit(1)).alias("count")),
            lambda parts: parts.groupBy("card_id", "_ws", "_we").agg(F.sum("count").alias("count")),
            VELOCITY_SCHEMA, lambda windows: _with_start(VE.alerts_from_counts(windows, rules)),
        ), rules)

    def update(self, valid: DataFrame, batch_id: int) -> None:
        """A repeated id counts or not by the last copy kept, so the batch is
        de-duplicated together with the kept copies of its own ids."""
        columns = self.kept.schema.names
        rows = materialize(valid.select(*columns))
        least = rows.agg(F.min(F.unix_millis("record_ts"))).first()[0]
        if least is not None:
            since = F.timestamp_millis(F.lit(least - self.rules.dedup_retention_ms))
            earlier = self.kept.read(batch_id - 1).where(F.col("record_ts") >= since)
            earlier = earlier.join(rows.select(*D.PAIR).distinct(), D.PAIR, "left_semi").select(*columns, F.lit(False).alias("_new"))
            rows = D.dedup_transactions(rows.withColumn("_new", F.lit(True)).unionByName(earlier), self.rules).where("_new")
        self.kept.write(rows, batch_id)
        self.store.update(self.kept.read(batch_id).where(F.col("batch_id") == batch_id), batch_id)


class MerchantWindows:
    """Merchant statistics, with the catalogue as it stood when they closed."""

    def __init__(self, spark: SparkSession, folder: str, catalog: Callable[[], DataFrame], rules: Rules = DEFAULT_RULES):
        def published(windows: DataFrame) -> DataFrame:
            windows = materialize(M.window_totals(windows))
            used = windows.select(F.col("merchant_id").alias("key")).distinct()
            changes = M.catalog_changes(catalog().join(used, "key", "left_semi"), rules)
            return _with_start(M.stats_from_windows(windows, changes, rules))

        self.store = WindowStore(spark, folder, WindowRule(
            "merchant_outage", "merchant_id", rules.merchant_window_ms,
            f"volume long, _sum_dec {M.MONEY}, _n_dec long, _sum_dbl double, declined long",
            M.window_parts, M.merged_parts, STATS_SCHEMA, published, "suspect",
        ), rules)

    def update(self, valid: DataFrame, batch_id: int, changed_ms: int | None) -> None:
        self.store.update(materialize(valid), batch_id, changed_ms)
