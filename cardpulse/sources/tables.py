"""Readers for the raw input tables.

Each reader selects its columns by name, so the Parquet scan reads only those
columns and later filters reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "value", "record_ts"]
ENVELOPE_DDL = (
    "topic string, partition int, offset long, key string, value string, record_ts timestamp"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_envelopes(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A topic stored as record envelopes (one row per Kafka record)."""
    return spark.read.parquet(table_path(root, name)).select(*ENVELOPE_COLUMNS)


def tx_records(spark: SparkSession, root: str) -> DataFrame:
    """The transaction topic: JSON payments keyed by card."""
    return read_envelopes(spark, root, "tx_records")


def merchant_records(spark: SparkSession, root: str) -> DataFrame:
    """The compacted merchant-catalogue topic; a null value deletes the key."""
    return read_envelopes(spark, root, "merchant_records")


def dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of topic dump files: path, line_no, line."""
    return spark.read.parquet(table_path(root, "dump_lines")).select("path", "line_no", "line")


def incident_log(spark: SparkSession, root: str) -> DataFrame:
    """Console output of the traffic simulator: line_no, line."""
    return spark.read.parquet(table_path(root, "incident_log")).select("line_no", "line")
