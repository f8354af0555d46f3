"""Each corpus operator applied to its whole table: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (
    byte_bpe, exact_search, filter_audit, language_id, licence_scan, near_duplicates, packing, quality_rules, repeated_passages, secret_scan, source_mix, toxicity,
)
from ordermill.llm.tables import documents


def _fold(n: int) -> Column:
    """Which of ``n`` parts a document falls in, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector against all others."""
    return exact_search.top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    languages = language_id.learn(docs.where(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    return language_id.predict(docs, languages, {"held_out": held_out})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(documents(spark, folder)).drop("source", "text_key", "frequent")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What the weighted mix takes from every document."""
    return source_mix.mix_report(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder)).drop("text_key")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and lines that are known licence texts."""
    return licence_scan.licences(documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded bytes of every document."""
    return byte_bpe.round_trip(documents(spark, folder), byte_bpe.read_ranks())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in every document, false positives removed."""
    docs = documents(spark, folder)
    return secret_scan.secrets(docs, secret_scan.Forest.trained(docs))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_fold(4) != 2).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model, {"held_out": F.coalesce(_fold(4) == 2, F.lit(False))})


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    return repeated_passages.without_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order, per language, and what good or toxic text goes with it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    judged = filter_audit.text_failures(documents(spark, folder)).join(labels, "doc_id", "left")
    return filter_audit.audit(judged, "ABCDE", ["good", "toxic"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of each piece."""
    pieces = packing.pack(documents(spark, folder), byte_bpe.read_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
