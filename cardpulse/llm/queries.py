"""The operators over the tables of a folder, with the settings for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import (
    bpe, class_model, collocations, jaccard_join, line_rules, lsh_forest, mixing, neighbours, quality, secrets, toxicity,
)
from cardpulse.session import materialize
from cardpulse.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def word_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the size of their shingle set and the smallest id of
    their group of near copies."""
    return jaccard_join.similar_groups(_table(spark, root, "documents"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mixed = mixing.mix(_table(spark, root, "documents"), ["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokens = bpe.encode(_table(spark, root, "documents"), word_vocabulary())
    return bpe.decode(tokens, word_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("token_bytes", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def _fold(of: int) -> Column:
    """A fixed fold of a document, from its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of)), F.lit(-1))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labels."""
    docs = _table(spark, root, "documents")
    model, risks = toxicity.fitted(docs, _table(spark, root, "labels").where(_fold(5) != 0))
    return toxicity.score(docs, model, risks).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The places of secrets in each document, and a digest of the known kinds."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = secrets.with_spans(docs, secrets.train(secrets.samples(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document's lines and words, and whether it is kept."""
    cleaned = line_rules.clean(_table(spark, root, "documents"))
    return cleaned.select("doc_id", *line_rules.MEASURES, "base_failed", "kept", "lost")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is, learned from three quarters of the labels."""
    described = materialize(quality.describe(_table(spark, root, "documents")))
    marks = _table(spark, root, "labels").where(_fold(4) != 2).groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = quality.fit(described.join(marks, "doc_id"))
    return quality.score(described, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest others of every twentieth embedding by inner product."""
    return neighbours.nearest(_table(spark, root, "embeddings"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The probability of each document, by a model of six sevenths of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model, vocabulary = class_model.fit(docs.where(_fold(7) != 2).select("text"))
    return class_model.score(docs, model, vocabulary).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram").alias("base_score"), "score",
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents stay when one of each group of near copies is kept."""
    return lsh_forest.near_copies(_table(spark, root, "documents"))
