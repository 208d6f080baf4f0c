"""The whole monitor as long-running queries over both topics.

``start`` begins all of them with one call; each has its own checkpoint, so a
stopped monitor goes on where it was when it is started again on the same
folder. Messages are validated once: the checked messages are a table, and the
rules read it as a stream.

=================  ====================================================
table              rows
=================  ====================================================
dlq                rejected messages with their reason
alerts.velocity    velocity alerts, one for each card and closed minute
alerts.geo         impossible-travel alerts
alerts.amount      large-amount alerts
merchant.stats     one row for each merchant and closed window
alert_counts       alerts stored so far, by type
=================  ====================================================

The tables can be read at any time. Rows of windows are replaced when payments
of a slower topic partition or catalogue records arrive later.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.operators import merchants as M
from cardpulse.operators import validation as V
from cardpulse.plans.pipeline import MonitorOutputs, keyed_records
from cardpulse.streaming import jobs as J
from cardpulse.streaming.tables import BatchTable, make_folder
from cardpulse.streaming.windows import COUNTS_SCHEMA, MerchantWindows, VelocityWindows

MESSAGES_SCHEMA = (
    "partition int, offset long, record_ts timestamp, key string, reason string, raw string, "
    "tx_id string, card_id string, merchant_id string, merchant_name string, category string, amount double, "
    "currency string, city string, lat double, lon double, status string, timestamp string, event_ts timestamp"
)
CATALOG_SCHEMA = (
    "partition int, offset long, key string, record_ts timestamp, status string, "
    "merchant_id string, name string, category string, city string"
)
VELOCITY, TRAVEL, AMOUNT, MERCHANTS = "alerts.velocity", "alerts.geo", "alerts.amount", "merchant.stats"
RULES = (TRAVEL, AMOUNT, VELOCITY, MERCHANTS)


class Monitor:
    """The monitor's queries and tables under one folder. ``outputs`` names
    the rules to run; messages are always checked."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, outputs: tuple[str, ...] = RULES):
        self.spark, self.folder, self.rules, self.outputs = spark, folder.rstrip("/"), rules, outputs
        self.queries: dict[str, StreamingQuery] = {}
        self.velocity = VelocityWindows(spark, f"{self.folder}/{VELOCITY}", rules)
        self.merchants = MerchantWindows(spark, f"{self.folder}/{MERCHANTS}", self._catalog, rules)
        self.alerts = {
            name: BatchTable(spark, f"{self.folder}/{name}/rows", schema)
            for name, schema in ((TRAVEL, J.TRAVEL_SCHEMA), (AMOUNT, J.AMOUNT_SCHEMA))
        }
        self.counts = {
            VELOCITY: self.velocity.store.counts, MERCHANTS: self.merchants.store.counts,
            **{name: BatchTable(spark, f"{self.folder}/{name}/counts", COUNTS_SCHEMA) for name in self.alerts},
        }

    # -- queries ---------------------------------------------------------------

    def start(self, transactions: DataFrame, merchant_records: DataFrame | None = None, **trigger) -> None:
        """Run all queries until ``stop``. ``transactions`` and
        ``merchant_records`` are streams of record envelopes; ``trigger`` is as
        for a stream writer (as soon as there is input, if left out)."""
        self._append("messages", self._checked(transactions), trigger)
        if merchant_records is not None:
            self._append("catalog", M.merchant_record_decode(merchant_records), trigger)
        valid = self._stream("messages", MESSAGES_SCHEMA).where("reason is null")
        if TRAVEL in self.outputs:
            self._each(TRAVEL, J.travel_alerts(valid, self.rules), self._store_alerts(TRAVEL), trigger)
        if AMOUNT in self.outputs:
            self._each(AMOUNT, J.amount_alerts(valid, self.rules), self._store_alerts(AMOUNT), trigger)
        if VELOCITY in self.outputs:
            self._each(VELOCITY, valid, self.velocity.update, trigger)
        if MERCHANTS in self.outputs:
            payments = valid.select("partition", "offset", "record_ts", "merchant_id", "amount", "status", F.lit(True).alias("paid"))
            changes = self._stream("catalog", CATALOG_SCHEMA).select("record_ts", F.lit(False).alias("paid"))
            self._each(MERCHANTS, payments.unionByName(changes, allowMissingColumns=True), self._store_windows, trigger)

    def catch_up(self) -> None:
        """Wait until everything available now has gone through all queries."""
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self, patience: float = 60) -> None:
        """Stop all queries, each between two batches if one ends within
        ``patience`` seconds. A batch cut short is repeated at the next start."""
        for query in self.queries.values():
            until = time.monotonic() + patience
            while query.isActive and query.status["isTriggerActive"] and time.monotonic() < until:
                time.sleep(0.05)
            query.stop()
        self.queries.clear()

    def _writer(self, name: str, rows: DataFrame, trigger: dict):
        writer = rows.writeStream.queryName(f"{name} {self.folder}").option("checkpointLocation", f"{self.folder}/_checkpoints/{name}")
        return writer.trigger(**trigger) if trigger else writer

    def _append(self, name: str, rows: DataFrame, trigger: dict) -> None:
        path = make_folder(self.spark, f"{self.folder}/{name}")
        self.queries[name] = self._writer(name, rows, trigger).format("parquet").option("path", path).start()

    def _each(self, name: str, rows: DataFrame, store, trigger: dict) -> None:
        self.queries[name] = self._writer(name, rows, trigger).foreachBatch(store).start()

    def _checked(self, transactions: DataFrame) -> DataFrame:
        typed = [c for c in V.VALID_COLUMNS if c not in ("partition", "offset", "record_ts")]
        return V.checked_messages(transactions).select(
            "partition", "offset", "record_ts", "key", "reason",
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw"),
            *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in typed],
        )

    def _store_alerts(self, name: str):
        table, counts = self.alerts[name], self.counts[name]

        def store(batch: DataFrame, batch_id: int) -> None:
            table.write(batch, batch_id)
            # the type is one for all alerts of a rule
            now = table.read(batch_id).where(F.col("batch_id") == batch_id).groupBy("type").agg(F.count(F.lit(1)).alias("count"))
            total = counts.latest(["type"], batch_id - 1).unionByName(now).groupBy("type").agg(F.sum("count").alias("count"))
            counts.write(total, batch_id)

        return store

    def _store_windows(self, batch: DataFrame, batch_id: int) -> None:
        changed = batch.where("not paid").agg(F.min(F.unix_millis("record_ts"))).first()[0]
        self.merchants.update(batch.where("paid").drop("paid"), batch_id, changed)

    # -- tables ----------------------------------------------------------------

    def _stream(self, name: str, schema: str) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(make_folder(self.spark, f"{self.folder}/{name}"))

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(make_folder(self.spark, f"{self.folder}/{name}"))

    def _catalog(self) -> DataFrame:
        return self._table("catalog", CATALOG_SCHEMA)

    def messages(self) -> DataFrame:
        """Every message with its reason, or the fields of a valid payment."""
        return self._table("messages", MESSAGES_SCHEMA)

    def tables(self) -> MonitorOutputs:
        return MonitorOutputs(
            dead_letters=self.messages().where("reason is not null").select("partition", "offset", "key", "reason", "raw"),
            velocity=self.velocity.store.current(),
            travel=self.alerts[TRAVEL].read().drop("batch_id"),
            amount=self.alerts[AMOUNT].read().drop("batch_id"),
            merchant_stats=self.merchants.store.current(),
        )

    def alert_counts(self) -> DataFrame:
        """type and count of the stored alerts; types without any are left out."""
        return reduce(DataFrame.unionByName, [t.latest(["type"]) for t in self.counts.values()]).where("count > 0")

    def stored_records(self) -> DataFrame:
        """All six tables as keyed JSON records: output, record_key, payload."""
        counts = self.alert_counts().select(
            F.lit("alert_counts").alias("output"), F.col("type").alias("record_key"), F.to_json(F.struct("type", "count")).alias("payload")
        )
        return keyed_records(self.tables()).unionByName(counts)
