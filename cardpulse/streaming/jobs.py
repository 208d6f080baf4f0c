"""Streaming jobs. Each writes through a checkpoint, so a stopped query
resumes where it stopped without losing or repeating output.

Sinks are either the file sink (exactly-once through its own log) or
``foreachBatch`` writing each micro-batch to a folder named by its batch id
and replacing it, so a batch replayed after a failure overwrites itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.operators import amount as AM
from cardpulse.operators import travel as T
from cardpulse.operators import validation as V
from cardpulse.plans import upserts as U
from cardpulse.streaming import state as ST


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def copy_stream(source: DataFrame, out: str) -> None:
    """The envelope stream as received, appended to a Parquet table."""
    run_available(source.writeStream.format("parquet").option("path", f"{out}/data"), f"{out}/_checkpoint")


def ingest(source: DataFrame, out: str) -> None:
    """Validate each micro-batch into routes, valid rows and dead letters."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = V.checked_messages(batch).persist()
        for name, df in (
            ("routes", V.ingest_routes(checked)),
            ("valid", V.valid_transactions(checked)),
            ("dead_letters", V.dead_letters(checked)),
        ):
            df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
        checked.unpersist()

    run_available(source.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")


def read_batches(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out}/{name}").drop("batch_id")


def _valid_stream(source: DataFrame) -> DataFrame:
    return V.valid_transactions(V.checked_messages(source))


def travel_alert_stream(source: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impossible-travel alerts of a stream of raw messages."""
    return travel_alerts(_valid_stream(source), rules)


def travel_alerts(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Impossible-travel alerts as valid payments arrive; each card's stored
    position is kept as state without expiry."""
    v = valid.select(
        "partition", "offset", "card_id", "city", "lat", "lon",
        F.unix_millis("event_ts").alias("event_ms"), "timestamp", ST.shard(),
    )
    track = v.groupBy("shard").applyInPandasWithState(
        ST.travel_positions, ST.TRAVEL_OUT, ST.TRAVEL_STATE, "append", GroupStateTimeout.NoTimeout
    )
    prev = F.when(F.col("prev_ms").isNotNull(), F.struct(
        F.col("prev_ms").alias("ms"), F.col("prev_city").alias("city"),
        F.col("prev_lat").alias("lat"), F.col("prev_lon").alias("lon"),
    ))
    return T.travel_alerts_from_hops(T.hops_from_track(track.withColumn("_prev", prev), rules))


def amount_alert_stream(source: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Large-amount alerts of a stream of raw messages."""
    return amount_alerts(_valid_stream(source), rules)


def amount_alerts(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Large-amount alerts as valid payments arrive; each card's count and
    exact sum are kept as state without expiry."""
    v = valid.select(*ST.AMOUNT_IN, ST.shard())
    hist = v.groupBy("shard").applyInPandasWithState(
        ST.amount_history, ST.AMOUNT_OUT, ST.AMOUNT_STATE, "append", GroupStateTimeout.NoTimeout
    )
    hist = hist.withColumn("prior_mean", F.when(F.col("prior_count") > 0, F.col("prior_sum") / F.col("prior_count")))
    return AM.alerts_from_history(hist, rules)


def append_to_table(stream: DataFrame, out: str) -> None:
    run_available(stream.writeStream.format("parquet").outputMode("append").option("path", f"{out}/data"), f"{out}/_checkpoint")


def catalog_upserts(source: DataFrame, out: str) -> None:
    """Keep the merchant catalogue table current: each micro-batch is merged
    (update, insert, delete on tombstones); unreadable records change nothing."""
    spark = source.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        U.merge_catalog(spark, f"{out}/table", batch)

    run_available(source.writeStream.foreachBatch(merge), f"{out}/_checkpoint")


TRAVEL_SCHEMA = (
    "type string, card_id string, from_city string, to_city string, distance_km double, minutes double, "
    "from_ts string, to_ts string"
)
AMOUNT_SCHEMA = "type string, card_id string, amount double, average double, ratio double, tx_id string, timestamp string"
