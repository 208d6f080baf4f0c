"""Merging batches into stored tables on a key.

Without a transactional table format, a merge writes a new version of the
table: the rows the batch does not touch, plus the batch's effect. Versions
are folders ``v00000``, ``v00001``, ... under the table folder, and a reader
takes the newest complete one (it has ``_SUCCESS``). Re-applying a batch
gives the same table, so a replay after a failure is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import merchants as M
from cardpulse.operators import validation as V


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Complete versions of a table, through the Hadoop file system API so
    that any shared file system works."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    done = [n for n in names if n[:1] == "v" and n[1:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS"))]
    return sorted(done, key=lambda n: int(n[1:]))


def read_current(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    versions = _versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/{versions[-1]}")


def _commit(df: DataFrame, folder: str) -> str:
    versions = _versions(df.sparkSession, folder)
    nxt = int(versions[-1][1:]) + 1 if versions else 0
    path = f"{folder}/v{nxt:05d}"
    df.write.mode("overwrite").parquet(path)
    return path


TX_SCHEMA = (
    "partition int, offset long, record_ts timestamp, tx_id string, card_id string, merchant_id string, "
    "merchant_name string, category string, amount double, currency string, city string, lat double, "
    "lon double, status string, timestamp string, event_ts timestamp"
)
CATALOG_SCHEMA = "merchant_id string, name string, category string, city string"


def merge_transactions(spark: SparkSession, folder: str, batch: DataFrame) -> DataFrame:
    """Validate a batch of raw envelopes and merge its valid rows on
    (partition, offset): existing keys stay as they are, new keys are added."""
    current = read_current(spark, folder, TX_SCHEMA)
    incoming = V.valid_transactions(V.checked_messages(batch)).dropDuplicates(["partition", "offset"])
    new = incoming.join(current.select("partition", "offset"), on=["partition", "offset"], how="left_anti")
    path = _commit(current.unionByName(new), folder)
    return spark.read.parquet(path)


def merge_catalog(spark: SparkSession, folder: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of merchant records: per key the batch's latest readable
    record or tombstone updates, inserts or deletes the stored row."""
    current = read_current(spark, folder, CATALOG_SCHEMA)
    decoded = M.merchant_record_decode(batch).where(F.col("status") != "unreadable")
    entry = F.struct(F.col("offset").alias("o"), F.col("partition").alias("p"), "status", "name", "category", "city")
    latest = decoded.groupBy("key").agg(F.max(entry).alias("e"))
    keep = current.join(latest.select(F.col("key").alias("merchant_id")), on="merchant_id", how="left_anti")
    upserts = latest.where(F.col("e.status") == "ok").select(
        F.col("key").alias("merchant_id"), F.col("e.name").alias("name"),
        F.col("e.category").alias("category"), F.col("e.city").alias("city"),
    )
    path = _commit(keep.unionByName(upserts), folder)
    return spark.read.parquet(path)
