"""From raw documents to a tokenised training mix: filter, de-duplicate, mask secrets, mix, encode.

Each stage takes (spark, docs, folder) and returns a table.  It is written as Parquet before the
next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import byte_bpe, near_duplicates, quality_rules, secret_scan, source_mix
from ordermill.llm.tables import documents, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each_group(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets masked."""
    return secret_scan.redacted(docs, secret_scan.Forest.trained(docs))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return source_mix.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``source`` and the token ids of every document."""
    return byte_bpe.encode(docs.select("doc_id", "source", "text"), byte_bpe.read_ranks()).select("row.doc_id", "row.source", "tokens")


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("source_mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
