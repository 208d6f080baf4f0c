"""Streaming sources that give the record-envelope schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.sources.tables import ENVELOPE_COLUMNS, ENVELOPE_DDL


def kafka_envelopes(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic from its earliest offsets, as envelopes. Needs the
    Spark Kafka connector on the class path."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("record_ts"),
    )


def file_envelopes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope files (Parquet) arriving in a folder; each micro-batch takes
    whole files, so a partition's offsets stay in order across batches when
    files are written in offset order."""
    reader = spark.readStream.schema(ENVELOPE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*ENVELOPE_COLUMNS)


def append_records(records: DataFrame, folder: str) -> None:
    """Add records to a topic that is kept as files. Every task writes the
    records it reads, and the whole append appears at once under its own name,
    so a stream over ``folder/*`` that takes all files it finds never gets a
    partition's later records in an earlier batch."""
    spark = records.sparkSession
    name = uuid.uuid4().hex
    pending = f"{folder}/.{name}"
    records.select(*ENVELOPE_COLUMNS).write.parquet(pending)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(pending).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.rename(path(pending), path(f"{folder}/{name}")):
        raise OSError(f"could not publish {pending}")
