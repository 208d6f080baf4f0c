"""Prepare documents for training: clean, unique, without secrets, mixed and
encoded. Every stage is stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import bpe, jaccard_join, mixing, secrets, toxicity
from cardpulse.llm.queries import word_vocabulary
from cardpulse.session import materialize, scratch_dir
from cardpulse.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model of all labels."""
    model, risks = toxicity.fitted(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.without_toxic(docs, model, risks)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows get numbers of their
    own, so null and repeated ids do no harm."""
    number = "row_" + "_".join(docs.columns)
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()))
    copies = jaccard_join.similar_groups(rows, id_column=number).where("doc_id <> component_id")
    return rows.join(copies.select(F.col("doc_id").alias(number)), number, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    spans = "spans_" + "_".join(docs.columns)
    found = secrets.with_spans(docs, secrets.train(secrets.samples(docs)), spans)
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mixing.mix(docs, docs.columns).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
